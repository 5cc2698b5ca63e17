"""Predict which customers will order again within a few weeks."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import record
from orderlake.functions.dates import as_date, date_literal
from orderlake.models.classifier import (
    Classifier,
    ScoringResult,
    evaluate_and_save_metrics,
)
from orderlake.sources.scratch import materialize

HORIZON = timedelta(days=28)


def train_and_score(
    orders: DataFrame, cutoff: date | str, model_path: str, horizon: timedelta = HORIZON
) -> ScoringResult:
    """Predict the repeat-order probability of each customer who ordered before `cutoff`.

    The model is trained on a snapshot from one `horizon` earlier, so all training labels predate
    the cutoff. Later orders are used only for `ordered_again` and evaluation.
    `model_path` must not exist yet.
    """
    cutoff = as_date(cutoff)
    customers = materialize(
        orders.groupBy("customer_id")
        .agg(
            _customer_state_at_cutoff(cutoff - horizon, horizon).alias("then"),
            _customer_state_at_cutoff(cutoff, horizon).alias("now"),
        )
        .where(F.col("now.prior_orders") > 0)
    )
    training = customers.select("then.*").where(F.col("prior_orders") > 0)
    classifier = Classifier.fit(training, _features(), "ordered_again")
    classifier.save(f"{model_path}/classifier")

    scored = customers.select("customer_id", "now.*").select(
        "customer_id",
        "prior_orders",
        "recency_days",
        "ordered_again",
        classifier.score(_features()).alias("score"),
    )
    return ScoringResult(
        scored, evaluate_and_save_metrics(scored, "ordered_again", model_path)
    )


def _customer_state_at_cutoff(cutoff: date, horizon: timedelta) -> Column:
    """Aggregate a customer's features as of `cutoff` and the `ordered_again` label into a struct."""
    age_days = F.datediff(date_literal(cutoff), F.to_date("order_date"))
    return record(
        prior_orders=F.count_if(age_days > 0),
        recent_orders=F.count_if(age_days.between(1, horizon.days)),
        recency_days=F.min(F.when(age_days > 0, age_days)),
        tenure_days=F.max(F.when(age_days > 0, age_days)),
        ordered_again=F.count_if(age_days.between(1 - horizon.days, 0)) > 0,
    )


def _features() -> list[Column]:
    """Build log-scaled features. Days are capped at 365 so a 1970 date cannot dominate the fit."""
    capped_days = [
        F.least(name, F.lit(365)) for name in ("recency_days", "tenure_days")
    ]
    return [
        F.log1p(feature) for feature in ("prior_orders", "recent_orders", *capped_days)
    ]
