"""Tests for model accuracy on holdout data and for data leakage."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlake.models import repeat_orders, wrong_amounts
from orderlake.models.segments import RFM_FEATURES, Segments
from orderlake.models.unusual_orders import rank_anomalies
from orderlake.queries import models
from orderlake.queries.tables import load, load_orders
from tests.build import make_df, make_order, make_silver_df
from tests.helpers import rows, run_sql

APRIL = date(2025, 4, 1)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC, the probability that a positive outscores a negative, from the rank sum."""
    is_positive = labels.astype(bool)
    n_pos = is_positive.sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~is_positive).sum()
    )


def collect_scores_by_key(key_column, scored_df):
    return dict(rows(scored_df, key_column, "score"))


def test_wrong_amount_model_meets_holdout_auc_threshold(spark, medium_dir):
    scored_pdf = models.dq_wrong_amount_model(spark, medium_dir).toPandas()
    holdout_pdf = scored_pdf[scored_pdf.split == "TEST"]
    assert scored_pdf.score.between(0, 1).all()
    assert compute_roc_auc(holdout_pdf.score, holdout_pdf.label) >= 0.92


def test_holdout_labels_do_not_leak_into_saved_model(spark, small_dir, tmp_path):
    orders_df = load_orders(spark, small_dir)
    reviews_df = load(spark, small_dir, "amount_reviews")
    flipped_df = reviews_df.withColumn(
        "is_wrong", F.col("is_wrong") != (F.col("reviewed_on") >= APRIL)
    )
    baseline_result = wrong_amounts.train_and_score(
        orders_df, reviews_df, APRIL, f"{tmp_path}/honest"
    )
    flipped_result = wrong_amounts.train_and_score(
        orders_df, flipped_df, APRIL, f"{tmp_path}/misled"
    )

    loaded_model = wrong_amounts.WrongAmountModel.load(spark, f"{tmp_path}/misled")
    expected = pytest.approx(
        collect_scores_by_key("order_id", baseline_result.rows), abs=1e-7
    )
    assert collect_scores_by_key("order_id", loaded_model.score(orders_df)) == expected
    holdout_pdf = baseline_result.rows.where("split = 'TEST'").toPandas()
    exact_auc = compute_roc_auc(holdout_pdf.score, holdout_pdf.label)
    assert baseline_result.held_out_auc == pytest.approx(exact_auc, abs=0.01)
    assert rows(spark.read.parquet(f"{tmp_path}/honest/quality")) == [
        (baseline_result.held_out_auc,)
    ]
    assert flipped_result.held_out_auc == pytest.approx(
        1 - baseline_result.held_out_auc
    )


def test_single_class_labels_produce_constant_scores(spark, awkward_dir, tmp_path):
    single_class_df = load(spark, awkward_dir, "amount_reviews").withColumn(
        "is_wrong", F.lit(False)
    )
    orders_df = load_orders(spark, awkward_dir)
    result = wrong_amounts.train_and_score(
        orders_df, single_class_df, APRIL, f"{tmp_path}/model"
    )
    assert set(collect_scores_by_key("order_id", result.rows).values()) == {0.5}
    assert result.held_out_auc is None


def test_repeat_order_model_meets_holdout_auc_threshold(spark, medium_dir):
    scored_pdf = models.customer_repeat_model(spark, medium_dir).toPandas()
    assert scored_pdf.score.between(0, 1).all()
    assert compute_roc_auc(scored_pdf.score, scored_pdf.ordered_again) >= 0.78


def test_orders_after_cutoff_do_not_leak_into_scores(spark, small_dir, tmp_path):
    orders_df = load_orders(spark, small_dir)
    full_result = repeat_orders.train_and_score(
        orders_df, APRIL, f"{tmp_path}/everything"
    )
    pre_cutoff_df = orders_df.where(F.to_date("order_date") < APRIL)
    pre_cutoff_result = repeat_orders.train_and_score(
        pre_cutoff_df, APRIL, f"{tmp_path}/blind"
    )
    expected = pytest.approx(
        collect_scores_by_key("customer_id", full_result.rows), abs=1e-7
    )
    assert collect_scores_by_key("customer_id", pre_cutoff_result.rows) == expected


def test_segments_are_compact_and_customers_map_to_nearest_centroid(spark, medium_dir):
    customers_pdf = models.customer_segments(spark, medium_dir).toPandas()
    log_features = np.log1p(customers_pdf[list(RFM_FEATURES)].to_numpy(float))
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )

    assert set(customers_pdf.segment) == set(range(5))
    centroids = np.array(
        [
            scaled_features[customers_pdf.segment == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == customers_pdf.segment).mean() >= 0.98
    assert ((scaled_features - centroids[customers_pdf.segment]) ** 2).sum() <= 0.3 * (
        scaled_features**2
    ).sum()


def test_segments_round_trip_through_save_and_load(spark, tmp_path):
    rfm_df = make_df(
        spark,
        [(days, 1, 10.0 * days) for days in (1, 2, 50, 60)],
        "recency_days int, sale_orders long, revenue double",
    )
    segments = Segments.fit(rfm_df, count=2)
    segments.save(spark, str(tmp_path))
    assert Segments.load(spark, str(tmp_path)) == segments
    assert [row[-1] for row in rows(segments.assign(rfm_df))] == [0, 0, 1, 1]


def test_injected_anomalies_rank_first_with_expected_reasons(spark):
    normal_orders = [
        make_order(
            n, f"O{n}", customer_id=f"C{n % 2}", region=["NORTH", "SOUTH"][n % 2]
        )
        | {"product_id": f"P{n % 3}", "order_amount": 10.0 ** (n % 3)}
        for n in range(600)
    ]
    anomalies = [
        normal_orders[0] | {"order_id": "dear", "order_amount": 100.0},
        normal_orders[0] | {"order_id": "abroad", "region": "SOUTH"},
        normal_orders[0]
        | {"order_id": "nightly", "order_date": datetime(2025, 5, 1, 3)},
    ]
    top_ranked_df = rank_anomalies(
        make_silver_df(spark, *normal_orders, *anomalies)
    ).where("anomaly_rank <= 3")
    assert rows(top_ranked_df, "order_id", "main_reason") == [
        ("abroad", "REGION_FOR_CUSTOMER"),
        ("dear", "AMOUNT_FOR_PRODUCT"),
        ("nightly", "HOUR_FOR_REGION"),
    ]


def test_unsupervised_ranking_agrees_with_unseen_labels(spark, medium_dir):
    ranked_pdf = models.dq_unsupervised_anomalies(spark, medium_dir).toPandas()
    reviewed_pdf = ranked_pdf.merge(
        run_sql("FROM amount_reviews", medium_dir).to_pandas().dropna()
    )
    assert (
        ranked_pdf.order_id.is_unique
        and len(ranked_pdf) == load_orders(spark, medium_dir).count()
    )
    assert compute_roc_auc(reviewed_pdf.anomaly_score, reviewed_pdf.is_wrong) >= 0.9
