"""Score order amounts for likely data entry errors, using data steward reviews as labels."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import date_literal
from orderlake.models.classifier import (
    Classifier,
    ScoringResult,
    evaluate_and_save_metrics,
)
from orderlake.models.prices import log_amount, log_price_ratio, median_product_prices
from orderlake.operators.joins import lookup_join
from orderlake.sources.parquet import create_table
from orderlake.sources.scratch import materialize

TRAIN = "TRAIN"
TEST = "TEST"
UNLABELLED = "UNLABELLED"


@dataclass(frozen=True)
class WrongAmountModel:
    """Median product prices and a classifier trained on each order's deviation from them."""

    prices: DataFrame
    classifier: Classifier

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WrongAmountModel":
        return cls(
            spark.read.parquet(f"{path}/prices"), Classifier.load(f"{path}/classifier")
        )

    def score(self, orders: DataFrame) -> DataFrame:
        """Return the orders with a finite, positive amount, adding a `score` from 0 to 1."""
        enriched = lookup_join(
            _filter_scorable(orders), self.prices, "product_id", "left"
        )
        score = self.classifier.score(_features(self.prices))
        return enriched.select(*orders.columns, score.alias("score"))


def train_and_score(
    orders: DataFrame, reviews: DataFrame, test_start: date | str, model_path: str
) -> ScoringResult:
    """Train on reviews dated before `test_start`, save the model, and score all scorable orders.

    Later reviews are used only for evaluation. `model_path` must not exist yet.
    """
    split = F.when(F.col("reviewed_on") < date_literal(test_start), TRAIN).otherwise(
        TEST
    )
    labels = reviews.where(F.col("is_wrong").isNotNull()).select(
        "order_id", split.alias("split"), F.col("is_wrong").alias("label")
    )
    amounts = _filter_scorable(orders).select("order_id", "product_id", "order_amount")
    labelled = materialize(
        amounts.join(labels, "order_id", "left").fillna({"split": UNLABELLED})
    )

    prices = create_table(median_product_prices(labelled), f"{model_path}/prices")
    training = lookup_join(
        labelled.where(F.col("split") == TRAIN), prices, "product_id"
    )
    classifier = Classifier.fit(training, _features(prices), "label")
    classifier.save(f"{model_path}/classifier")

    scored = WrongAmountModel(prices, classifier).score(labelled)
    auc = evaluate_and_save_metrics(
        scored.where(F.col("split") == TEST), "label", model_path
    )
    return ScoringResult(scored.select("order_id", "split", "label", "score"), auc)


def _filter_scorable(orders: DataFrame) -> DataFrame:
    return orders.where(log_amount().isNotNull())


def _features(prices: DataFrame) -> list[Column]:
    """Build features from an order's deviation from the product and global median prices.

    Deviations below and above the product price are separate features: a misplaced decimal point
    shifts the amount by a power of ten either way, while a multi-item order only raises it, and by
    less. Rare products lack a reliable median, so the global deviation is weighted by rarity.
    """
    global_median = prices.agg(F.median("usual_magnitude")).first()[0] or 0.0
    log_ratio = F.zeroifnull(log_price_ratio())
    below, above = (
        F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0)) for x in (-log_ratio, log_ratio)
    )
    rarity = 1 / F.coalesce("product_orders", F.lit(1))
    global_deviation = F.abs(log_amount() - global_median)
    return [
        below,
        below * below,
        above,
        above * above,
        rarity,
        rarity * global_deviation,
    ]
