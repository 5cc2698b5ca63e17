"""Gold-layer data marts. `orders` always has one row per order, as returned by `latest_orders`."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import record
from orderlake.functions.dates import month_start, timestamp_literal
from orderlake.functions.numbers import average_money, to_money, total
from orderlake.functions.order_rules import is_completed, is_sale
from orderlake.operators.ranks import with_descending_rank
from orderlake.operators.timeline import VERSION, version_boundaries, with_version
from orderlake.sources.scratch import materialize


def sales(orders: DataFrame) -> DataFrame:
    """Return the completed orders with a valid amount.

    `order_date` is truncated to a date, and `revenue` is the amount, exact to the cent.
    """
    return orders.where(is_sale()).withColumns(
        {"order_date": F.to_date("order_date"), "revenue": to_money("order_amount")}
    )


def sales_totals() -> list[Column]:
    """Return the aggregates for sales: exact `revenue` and the row count, `total_orders`."""
    return [F.sum("revenue").alias("revenue"), F.count("*").alias("total_orders")]


def revenue_metrics() -> list[Column]:
    """Return the published metric columns derived from `sales_totals`."""
    avg_order_value = average_money(F.col("revenue"), F.col("total_orders"))
    return [
        F.col("revenue").cast("double").alias("total_revenue"),
        F.col("total_orders"),
        avg_order_value.cast("double").alias("avg_order_value"),
    ]


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Compute revenue, sales count and average order value per day and region."""
    return (
        sales(orders)
        .groupBy("order_date", "region")
        .agg(*sales_totals(), F.max("_silver_processed_at").alias("_last_updated"))
        .select("order_date", "region", *revenue_metrics(), "_last_updated")
    )


def lifetime_revenue(valid_only: bool = False) -> Column:
    """Sum the finite amounts of completed orders, including DQ-flagged ones unless `valid_only`."""
    return total(
        F.when(is_sale() if valid_only else is_completed(), to_money("order_amount"))
    )


def customer_metrics(orders: DataFrame, valid_only: bool = False) -> DataFrame:
    """Compute lifetime revenue, order counts, first/last order and favourite region per customer.

    All metrics are rolled up from one aggregation by customer and region, so the favourite region
    needs neither a second scan of the orders nor a join.
    """
    by_region = orders.groupBy("customer_id", "region").agg(
        lifetime_revenue(valid_only).alias("revenue"),
        F.count("*").alias("region_order_count"),
        F.count_if(is_completed()).alias("completed"),
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
    )
    return by_region.groupBy("customer_id").agg(
        F.sum("revenue").cast("double").alias("total_lifetime_revenue"),
        F.sum("region_order_count").alias("total_orders"),
        F.sum("completed").alias("completed_orders"),
        F.min("first").alias("first_order_date"),
        F.max("last").alias("last_order_date"),
        F.min(_default_region_sort_key())["region"].alias("favourite_region"),
    )


def customer_summary(
    orders: DataFrame, run_time: datetime | str, valid_only: bool = False
) -> DataFrame:
    """Return `customer_metrics` with `_last_updated` set to `run_time`."""
    return customer_metrics(orders, valid_only).withColumn(
        "_last_updated", timestamp_literal(run_time)
    )


def customer_region_mix(orders: DataFrame) -> DataFrame:
    """Rank each customer's regions by order count. Rank 1 is the favourite region."""
    rank_window = Window.partitionBy("customer_id").orderBy(_default_region_sort_key())
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    order_count = F.col("region_order_count")
    max_count = F.max(order_count).over(full_window)
    second_count = F.nth_value(order_count, 2).over(full_window)
    region_counts = orders.groupBy("customer_id", "region").agg(
        F.count("*").alias("region_order_count")
    )
    return region_counts.withColumns(
        {
            "order_share": order_count / F.sum(order_count).over(full_window),
            "region_rank": F.row_number().over(rank_window),
            "tied_for_first": (order_count == max_count)
            & order_count.eqNullSafe(second_count),
        }
    )


def customer_360(orders: DataFrame, dimension: DataFrame) -> DataFrame:
    """Combine each customer's current attributes, history and order metrics, ranked by revenue."""
    version = F.struct("valid_from", "valid_to", "customer_name", "city", "segment")
    profiles = (
        dimension.groupBy("customer_id", "city")
        .agg(
            F.max(F.when(F.col("is_current"), version)).alias("current"),
            F.min("valid_from").alias("since"),
        )
        .groupBy("customer_id")
        .agg(
            F.max("current").alias("current"),
            F.min("since").alias("known_since"),
            F.count("city").alias("cities"),
        )
    )
    order_metrics = orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.max("order_date").alias("last_order_date"),
        lifetime_revenue().alias("revenue"),
    )
    customers = profiles.join(order_metrics, "customer_id", "full").select(
        "customer_id",
        "current.customer_name",
        "current.city",
        "current.segment",
        "known_since",
        F.zeroifnull("cities").alias("city_count"),
        F.zeroifnull("orders").alias("total_orders"),
        "last_order_date",
        F.zeroifnull("revenue").cast("double").alias("total_lifetime_revenue"),
    )
    return with_descending_rank(
        materialize(customers), "total_lifetime_revenue", "revenue_rank"
    )


def revenue_by_city(orders: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute monthly sales by the customer's city as of the order date.

    Sales are pre-aggregated by customer and day, so even a hot key such as a marketplace account
    contributes only one row per day.
    """
    daily_sales = (
        sales(orders).groupBy("customer_id", "order_date").agg(*sales_totals())
    )
    boundaries = version_boundaries(dimension, "customer_id", ["customer_name", "city"])
    enriched = with_version(daily_sales, "order_date", boundaries, "customer_id")
    return enriched.groupBy(
        month_start("order_date").alias("order_month"),
        F.col(VERSION).isNotNull().alias("matched"),
        F.col(VERSION)["city"].alias("city"),
    ).agg(
        F.sum("revenue").cast("double").alias("total_revenue"),
        F.sum("total_orders").alias("total_orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


def region_sort_key(region: Column, order_count: Column) -> Column:
    """Build a sort key for a customer's regions: order count descending, then name, nulls last."""
    return record(fewer_orders=-order_count, unnamed=region.isNull(), region=region)


def _default_region_sort_key() -> Column:
    return region_sort_key(F.col("region"), F.col("region_order_count"))
