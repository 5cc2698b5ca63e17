"""Unsupervised anomaly detection for orders.

An order's score is a sum of surprisals, -ln(probability), one per feature. Probabilities are
smoothed counts over all orders, so no iteration or sampling is needed. The largest term is
reported as the main reason for the score.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import record
from orderlake.functions.numbers import round_score
from orderlake.models.prices import log_amount, log_price_ratio, median_product_prices
from orderlake.operators.joins import lookup_join, salted_join
from orderlake.operators.ranks import with_descending_rank
from orderlake.sources.scratch import materialize, materialized

_OUTPUT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_amount",
    "order_date",
    "region",
)

# Smoothing pseudo-count: at this many other orders, customer history and global prior weigh equally.
_PRIOR_ORDERS = 3

# Most products sell rarely, so product rarity is down-weighted to keep it from dominating the score.
_PRODUCT_WEIGHT = 0.25

# The log10 deviation from the product's median price that adds 1 to the score.
_PRICE_GAP_SCALE = 0.15


def rank_anomalies(orders: DataFrame) -> DataFrame:
    """Return every order with its `anomaly_score`, `main_reason` and 1-based `anomaly_rank`."""
    with materialized(orders.select(*_OUTPUT_COLUMNS)) as snapshot:
        scored = materialize(_score(snapshot.withColumn("hour", F.hour("order_date"))))
    return with_descending_rank(scored, "anomaly_score", "anomaly_rank")


def _score(orders: DataFrame) -> DataFrame:
    order_count, mean, variance = orders.agg(
        F.count("*"), F.zeroifnull(F.avg(log_amount())), F.var_pop(log_amount())
    ).first()

    enriched = salted_join(
        orders, _build_customer_profiles(orders), ["customer_id", "region"]
    )
    enriched = lookup_join(
        enriched, materialize(median_product_prices(orders)), "product_id"
    )
    enriched = lookup_join(
        enriched, materialize(_count_by_region_hour(orders)), ["region", "hour"]
    )

    terms = _surprisals(order_count, mean, variance or 1.0)
    reasons = [record(size=F.col(name), reason=F.lit(name)) for name in terms]
    return enriched.withColumns(terms).select(
        *_OUTPUT_COLUMNS,
        round_score(sum(map(F.col, terms)), 4).alias("anomaly_score"),
        F.greatest(*reasons)["reason"].alias("main_reason"),
    )


def _count_by_region_hour(orders: DataFrame) -> DataFrame:
    counts = orders.groupBy("region", "hour").agg(F.count("*").alias("hour_orders"))
    region_total = F.sum("hour_orders").over(Window.partitionBy("region"))
    return counts.withColumn("region_orders", region_total)


def _build_customer_profiles(orders: DataFrame) -> DataFrame:
    customer_window = Window.partitionBy("customer_id")
    by_region = orders.groupBy("customer_id", "region").agg(
        F.count("*").alias("orders_here"),
        F.count(log_amount()).alias("amounts"),
        F.sum(log_amount()).alias("magnitudes"),
    )
    return by_region.withColumns(
        {
            "customer_orders": F.sum("orders_here").over(customer_window),
            "amounts": F.sum("amounts").over(customer_window),
            "magnitudes": F.sum("magnitudes").over(customer_window),
        }
    )


def _surprisals(order_count: int, mean: float, variance: float) -> dict[str, Column]:
    """Return the score terms keyed by reason, using leave-one-out customer statistics."""
    region_prior = F.col("region_orders") / order_count
    region_share = (F.col("orders_here") - 1 + _PRIOR_ORDERS * region_prior) / (
        F.col("customer_orders") - 1 + _PRIOR_ORDERS
    )
    customer_mean = (F.col("magnitudes") - log_amount() + _PRIOR_ORDERS * mean) / (
        F.col("amounts") - 1 + _PRIOR_ORDERS
    )
    # Treat a missing or non-positive amount as being off by a factor of ten.
    price_deviation = F.coalesce(F.abs(log_price_ratio()), F.lit(1.0))
    return {
        "AMOUNT_FOR_PRODUCT": price_deviation / _PRICE_GAP_SCALE,
        "AMOUNT_FOR_CUSTOMER": F.zeroifnull(
            (log_amount() - customer_mean) ** 2 / (2 * variance)
        ),
        "RARE_PRODUCT": -F.ln(F.col("product_orders") / order_count) * _PRODUCT_WEIGHT,
        "REGION_FOR_CUSTOMER": -F.ln(region_share),
        "HOUR_FOR_REGION": -F.ln(
            F.col("hour_orders") / (F.col("region_orders") / 24 + 1)
        ),
    }
