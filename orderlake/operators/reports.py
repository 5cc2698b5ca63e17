"""Dashboard and audit reports.

`orders` has one row per order, as returned by `latest_orders`; `silver` contains every version.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import hash_prefixed_key, record
from orderlake.functions.dates import date_literal, month_index, month_start
from orderlake.functions.numbers import is_finite, to_money, total
from orderlake.functions.order_rules import CANCELLED, PENDING, is_completed, is_sale
from orderlake.operators.joins import lookup_join
from orderlake.operators.latest import latest_orders, version_ranking
from orderlake.operators.marts import sales, sales_totals
from orderlake.operators.ranks import with_predecessor
from orderlake.operators.series import Calendar, revenue_series
from orderlake.schemas import INGESTION_DATE
from orderlake.sources.scratch import materialize


def revenue_trend(orders: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute daily revenue per region with rolling 7-day, month-to-date and week-over-week metrics."""
    region_window = Window.partitionBy("region").orderBy("order_date")
    week_window = region_window.rowsBetween(-6, Window.currentRow)
    month_window = Window.partitionBy("region", month_start("order_date")).orderBy(
        "order_date"
    )
    revenue = F.col("revenue")
    revenue_lag_7d = F.lag("revenue", 7).over(region_window)
    revenue_7d = _to_double(F.sum(revenue).over(week_window))
    week_change_pct = F.try_divide(
        _to_double(revenue - revenue_lag_7d) * 100, _to_double(revenue_lag_7d)
    )
    return revenue_series(orders, calendar).select(
        "order_date",
        "region",
        _to_double(revenue).alias("total_revenue"),
        revenue_7d.alias("revenue_7d"),
        F.try_divide(revenue_7d, F.sum("total_orders").over(week_window)).alias(
            "avg_order_value_7d"
        ),
        _to_double(F.sum(revenue).over(month_window)).alias("revenue_month_to_date"),
        week_change_pct.alias("week_change_pct"),
    )


def revenue_rollup(orders: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and exact distinct customers by month and region, with subtotals."""
    count_exprs = {
        "all_orders": F.count("*"),
        "cancelled_orders": F.count_if(F.col("order_status") == CANCELLED),
        "pending_orders": F.count_if(F.col("order_status") == PENDING),
        "sale_orders": F.count_if(is_sale()),
    }
    # Pre-aggregate by customer, because the cube expands each input row into four.
    per_customer = orders.groupBy(
        month_start("order_date").alias("order_month"), "region", "customer_id"
    ).agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.sum(F.when(is_sale(), to_money("order_amount"))).alias("revenue"),
    )
    levels = F.lit(["MONTH_REGION", "MONTH", "REGION", "TOTAL"])
    return (
        per_customer.cube("order_month", "region")
        .agg(
            levels[F.grouping_id().cast("int")].alias("level"),
            *(F.sum(name).alias(name) for name in count_exprs),
            _to_double(total("revenue")).alias("total_revenue"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .select(
            "level", "order_month", "region", *count_exprs, "total_revenue", "customers"
        )
    )


def top_products(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by revenue per month and region, with their revenue share.

    The group total comes from the same aggregation and is ranked ahead of its products. This lets
    the limit apply before the shuffle, so no task ever holds all products of a group.
    """
    group_cols = ["order_month", "region"]
    aggregated = (
        sales(orders)
        .where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
        .withColumn("order_month", month_start("order_date"))
        .groupingSets(
            [[*group_cols, "product_id"], group_cols], *group_cols, "product_id"
        )
        .agg(*sales_totals())
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.col("product_id").isNotNull(), F.desc("revenue"), "product_id"
    )
    group_revenue = F.first("revenue").over(
        Window.partitionBy(*group_cols).orderBy("_place")
    )
    return (
        aggregated.withColumn("_place", F.row_number().over(rank_window))
        .where(F.col("_place") <= top_n + 1)
        .select(
            *group_cols,
            (F.col("_place") - 1).alias("product_rank"),
            "product_id",
            _to_double(F.col("revenue")).alias("total_revenue"),
            "total_orders",
            F.try_divide(_to_double(F.col("revenue")), _to_double(group_revenue)).alias(
                "revenue_share"
            ),
        )
        .where(F.col("product_rank") > 0)
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by month of first purchase."""
    monthly_activity = (
        sales(orders)
        .where(F.col("order_date").isNotNull())
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = month_index("month") - month_index("cohort_month")
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_activity.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (F.col("active_customers") / cohort_size).alias("retention"),
            _to_double(F.col("revenue")).alias("total_revenue"),
        )
    )


def reconciliation(silver: DataFrame) -> DataFrame:
    """Reconcile monthly revenue from all completed silver rows to both gold tables, step by step."""
    all_versions = silver.withColumn("is_order", F.lit(False))
    orders = latest_orders(silver).withColumn("is_order", F.lit(True))
    is_order = F.col("is_order")
    is_amount_valid = F.col("_dq_amount_valid")

    def sum_revenue(condition: Column) -> Column:
        return total(F.when(condition, to_money("order_amount")))

    silver_revenue = sum_revenue(~is_order)
    summary_revenue = sum_revenue(is_order)
    daily_revenue = sum_revenue(is_order & is_amount_valid)
    return (
        all_versions.unionByName(orders)
        .where(is_completed() & is_finite("order_amount"))
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            _to_double(silver_revenue).alias("silver_revenue"),
            (F.count_if(~is_order) - F.count_if(is_order)).alias("superseded_rows"),
            _to_double(silver_revenue - summary_revenue).alias("superseded_revenue"),
            _to_double(summary_revenue).alias("summary_revenue"),
            F.count_if(is_order & ~is_amount_valid).alias("flagged_orders"),
            _to_double(summary_revenue - daily_revenue).alias("flagged_revenue"),
            _to_double(daily_revenue).alias("daily_revenue"),
        )
    )


def restatements(silver: DataFrame, cutoff_date: date | str) -> DataFrame:
    """Return the daily metrics reported as of `cutoff_date` that late-arriving rows have changed.

    A single aggregation finds each order's latest version both at the cutoff and now.
    """
    cutoff = date_literal(cutoff_date)
    version = record(
        rank=F.struct(*version_ranking(silver)),
        region=F.col("region"),
        amount=F.when(is_sale(), F.col("order_amount")),
    )
    snapshots = (
        silver.groupBy(*hash_prefixed_key("order_id"))
        .agg(
            F.max(F.when(F.col(INGESTION_DATE) <= cutoff, version)).alias("reported"),
            F.max(version).alias("current"),
        )
        .unpivot([], ["reported", "current"], "view", "version")
        .select(
            (F.col("view") == "current").alias("is_current"),
            F.to_date("version.rank.order_date").alias("order_date"),
            "version.region",
            "version.amount",
        )
        .where(F.col("amount").isNotNull() & (F.col("order_date") <= cutoff))
    )
    is_current = F.col("is_current")
    reported_revenue = total(F.when(~is_current, to_money("amount")))
    current_revenue = total(F.when(is_current, to_money("amount")))
    counts_match = F.col("reported_orders") == F.col("current_orders")
    return (
        snapshots.groupBy("order_date", "region")
        .agg(
            _to_double(reported_revenue).alias("reported_revenue"),
            F.count_if(~is_current).alias("reported_orders"),
            _to_double(current_revenue).alias("current_revenue"),
            F.count_if(is_current).alias("current_orders"),
            _to_double(current_revenue - reported_revenue).alias("revenue_change"),
        )
        .where((F.col("revenue_change") != 0) | ~counts_match)
    )


def revenue_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of the daily revenue table side by side, using 0 for missing groups."""
    group_cols = ["order_date", "region"]
    before_metrics, after_metrics = (
        snapshot.select(
            *group_cols,
            F.col("total_revenue").alias(f"revenue_{suffix}"),
            F.col("total_orders").alias(f"orders_{suffix}"),
        )
        for snapshot, suffix in ((before, "before"), (after, "after"))
    )
    combined = before_metrics.unionByName(after_metrics, allowMissingColumns=True)
    return combined.groupBy(*group_cols).agg(
        *(total(name).alias(name) for name in combined.columns[2:])
    )


def revenue_impact(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the days and regions whose sales would change if `incoming` were added to `existing`.

    Only orders present in `incoming` are ranked, once with the new versions and once without.
    """
    fact_cols = ["order_amount", "order_status", "region", "_dq_amount_valid"]
    version = F.struct(*dict.fromkeys([*version_ranking(existing), *fact_cols]))
    matched = lookup_join(
        existing, materialize(incoming.select("order_id").distinct()), "order_id"
    )
    latest_versions = (
        matched.withColumn("is_loaded", F.lit(True))
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy(*hash_prefixed_key("order_id"))
        .agg(
            F.max(F.when(F.col("is_loaded"), version))
            .withField("sign", F.lit(-1))
            .alias("before"),
            F.max(version).withField("sign", F.lit(1)).alias("after"),
        )
    )
    return (
        sales(latest_versions.select(F.inline(F.array("before", "after"))))
        .groupBy("order_date", "region")
        .agg(
            F.sum(F.col("revenue") * F.col("sign"))
            .cast("double")
            .alias("revenue_change"),
            F.sum("sign").alias("orders_change"),
        )
        .where((F.col("revenue_change") != 0) | (F.col("orders_change") != 0))
    )


def status_transitions(silver: DataFrame) -> DataFrame:
    """Summarize order status transitions between consecutive loads and their duration in days."""
    state_cols = ["order_status", "order_date", INGESTION_DATE]
    versions = silver.select("order_id", "seq", *state_cols)
    with_previous = with_predecessor(
        versions, "order_id", INGESTION_DATE, "seq", F.struct(*state_cols)
    )
    previous = F.col("previous")
    wait_days = F.datediff(INGESTION_DATE, previous[INGESTION_DATE])
    is_stale = F.coalesce(
        F.col("order_date") < previous["order_date"], previous["order_date"].isNotNull()
    )
    return (
        with_previous.where(
            previous.isNotNull()
            & ~previous["order_status"].eqNullSafe(F.col("order_status"))
        )
        .groupBy(
            previous["order_status"].alias("from_status"),
            F.col("order_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("order_id").alias("order_count"),
            F.avg(wait_days).alias("avg_wait_days"),
            F.max(wait_days).alias("max_wait_days"),
            F.count_if(is_stale).alias("stale_transitions"),
        )
    )


def _to_double(value: Column) -> Column:
    return value.cast("double")
