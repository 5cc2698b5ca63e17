"""Forecast daily revenue with a linear trend and day-of-week seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import date_literal
from orderlake.operators.series import Calendar, revenue_series

# With two full weeks every weekday occurs twice, so each contributes to the slope.
_MIN_TRAINING_DAYS = 14


def forecast_revenue(
    orders: DataFrame, training_period: Calendar, days_ahead: int = 14
) -> DataFrame:
    """Forecast each region's revenue for the `days_ahead` days after the training period.

    With one intercept per weekday, the least-squares fit has a closed form: the slope is pooled
    from the deviations around each weekday's means, and each weekday's line passes through those
    means. This allows all regions to be fitted in a single aggregation.
    """
    day_offset = F.datediff("order_date", date_literal(training_period.last))
    revenue = F.col("revenue").cast("double")
    weekday_stats = (
        revenue_series(orders, training_period)
        .where(F.lit(training_period.length >= _MIN_TRAINING_DAYS))
        .groupBy("region", F.pmod(day_offset, 7).alias("weekday"))
        .agg(
            F.avg(day_offset).alias("mean_day"),
            F.avg(revenue).alias("mean_revenue"),
            F.regr_sxy(revenue, day_offset).alias("covariation"),
            F.regr_sxx(revenue, day_offset).alias("variation"),
        )
    )
    region_window = Window.partitionBy("region")
    slope = F.sum("covariation").over(region_window) / F.sum("variation").over(
        region_window
    )
    weekday_offsets = F.sequence(F.col("weekday") - 7, F.lit(days_ahead), F.lit(7))
    forecast = F.col("mean_revenue") + F.col("daily_trend") * (
        F.col("ahead") - F.col("mean_day")
    )
    return (
        weekday_stats.withColumn("daily_trend", slope)
        .withColumn("ahead", F.explode(weekday_offsets))
        .where(F.col("ahead") > 0)
        .select(
            "region",
            F.date_add(date_literal(training_period.last), "ahead").alias(
                "forecast_date"
            ),
            forecast.alias("forecast_revenue"),
            "daily_trend",
        )
    )
