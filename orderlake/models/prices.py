"""Compare order amounts with median product prices on a log10 scale."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.numbers import is_finite
from orderlake.operators.ranks import FREQUENCY, histogram


def log_amount() -> Column:
    """Return log10 of the order amount, or null unless the amount is finite and positive."""
    return F.when(is_finite("order_amount"), F.log10("order_amount"))


def median_product_prices(orders: DataFrame) -> DataFrame:
    """Compute `product_orders` and the median log10 amount, `usual_magnitude`, for each product.

    Null product ids form one group. The median comes from a histogram with a bin width of 0.01,
    which stays bounded in size for high-volume products and, unlike a sketch, is deterministic.
    """
    bins = histogram(
        orders.withColumn("step", F.rint(log_amount() * 100)), "product_id", "step"
    )
    return bins.groupBy("product_id").agg(
        F.sum(FREQUENCY).alias("product_orders"),
        (F.percentile("step", 0.5, F.col(FREQUENCY)) / 100).alias("usual_magnitude"),
    )


def log_price_ratio() -> Column:
    """Return log10(amount / median price) for orders joined to `median_product_prices`."""
    return log_amount() - F.col("usual_magnitude")
