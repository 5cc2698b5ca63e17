"""Queries that train and apply models on silver orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.models import repeat_orders, wrong_amounts
from orderlake.models.forecast import forecast_revenue
from orderlake.models.segments import Segments, compute_rfm_features
from orderlake.models.unusual_orders import rank_anomalies
from orderlake.operators.series import Calendar, ingestion_calendar
from orderlake.queries.tables import load, load_orders
from orderlake.sources.scratch import materialize, create_scratch_folder


def dq_wrong_amount_model(
    spark: SparkSession, data_dir: str, test_from: date | str = date(2025, 4, 1)
) -> DataFrame:
    """Score each order by the likelihood that its amount is a data entry error."""
    orders_df = load_orders(spark, data_dir)
    reviews_df = load(spark, data_dir, "amount_reviews")
    return wrong_amounts.train_and_score(
        orders_df, reviews_df, test_from, _create_model_path(spark)
    ).rows


def dq_unsupervised_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank orders by anomaly score and report the most anomalous feature of each."""
    return rank_anomalies(load_orders(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks of revenue per region.

    The last ingestion date may be incomplete, so it is forecast rather than used for training.
    """
    training_calendar = _load_calendar(spark, data_dir).without_last_day()
    return forecast_revenue(load_orders(spark, data_dir), training_calendar)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each purchasing customer to one of five segments by recency, frequency and revenue."""
    as_of_date = _load_calendar(spark, data_dir).last
    rfm_df = materialize(compute_rfm_features(load_orders(spark, data_dir), as_of_date))
    model = Segments.fit(rfm_df)
    model.save(spark, _create_model_path(spark))
    return model.assign(rfm_df)


def customer_repeat_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of ordering in the last four weeks from earlier data."""
    cutoff = _load_calendar(spark, data_dir).last - repeat_orders.HORIZON
    orders_df = load_orders(spark, data_dir)
    return repeat_orders.train_and_score(
        orders_df, cutoff, _create_model_path(spark)
    ).rows


def _load_calendar(spark: SparkSession, data_dir: str) -> Calendar:
    return ingestion_calendar(load(spark, data_dir, "silver_orders"))


def _create_model_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark)}/model"
