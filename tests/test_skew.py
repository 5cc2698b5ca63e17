"""Test that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import functions as F

from orderlake.operators import joins, skew
from orderlake.operators.joins import is_broadcastable, lookup_join
from orderlake.operators.latest import WINNER, get_superseded_rows
from orderlake.operators.skew import HotKeys
from orderlake.operators.timeline import as_of_join
from orderlake.queries import quality, silver
from orderlake.sources.scratch import materialize
from tests.helpers import rows

ROW_COUNT = 30_000


@pytest.fixture(autouse=True)
def like_a_cluster(configure, monkeypatch):
    """Simulate a cluster by using many small partitions and disabling broadcast joins."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.files.maxPartitionBytes", "8k")
    configure("spark.sql.shuffle.partitions", "16")


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where key 0 has a third of the rows and all other keys are unique."""
    return spark.range(ROW_COUNT, numPartitions=16).select(
        "id",
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"),
        F.lit("2025-05-01").cast("date").alias("day"),
    )


def collect_and_assert_balanced(df):
    """Collect rows sorted by id, asserting that each partition has fewer than ROW_COUNT / 6 rows."""
    result_pdf = df.withColumn("task", F.spark_partition_id()).toPandas()
    assert result_pdf.task.value_counts().max() < ROW_COUNT / 6
    return result_pdf.sort_values("id", ignore_index=True)


def test_detects_only_hot_keys(facts):
    hot_keys = HotKeys.find(facts, "key")
    assert rows(facts.where(hot_keys.is_hot()).select("key").distinct()) == [(0,)]
    assert not HotKeys.find(facts, "id")
    assert not HotKeys.find(facts.limit(0), "key")


def test_salts_all_hot_keys_regardless_of_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "shuffle_partitions", lambda _: 20_000)
    keys_df = spark.range(2_000_000, numPartitions=8).select(
        (F.col("id") % 400).alias("key")
    )
    hot_keys = HotKeys.find(keys_df, "key")
    salt_counts_df = (
        hot_keys.replicate(spark.range(400).toDF("key")).groupBy("key").count()
    )
    assert (
        len(hot_keys.pieces) == salt_counts_df.where(F.col("count") > 1).count() == 400
    )


def test_is_broadcastable_uses_byte_size_not_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    assert is_broadcastable(spark.range(100))
    assert not is_broadcastable(spark.range(2).select(F.repeat(F.lit("x"), 5000)))


def test_salted_join_matches_each_fact_once_with_mixed_key_types(spark, facts):
    lookup_df = spark.range(ROW_COUNT).select(
        F.col("id").cast("int").alias("key"), F.col("id").alias("x")
    )
    result_pdf = collect_and_assert_balanced(
        lookup_join(facts.coalesce(2), lookup_df, "key")
    )
    assert list(result_pdf.id) == list(range(ROW_COUNT)) and result_pdf.x.equals(
        result_pdf.key
    )


def test_hot_struct_key_joins_to_materialized_lookup(facts):
    struct_key_df = facts.select("id", F.struct("key").alias("key"))
    result_pdf = collect_and_assert_balanced(
        lookup_join(
            struct_key_df, materialize(struct_key_df.select("key").distinct()), "key"
        )
    )
    assert list(result_pdf.id) == list(range(ROW_COUNT))


def test_as_of_join_balances_hot_key_with_single_date(facts):
    dimension_df = facts.select(
        "key", F.col("day").alias("valid_from"), F.lit("Lund").alias("city")
    )
    dimension_df = dimension_df.withColumn("valid_to", F.date_add("valid_from", 1))
    result_pdf = collect_and_assert_balanced(
        as_of_join(facts, "day", dimension_df, "key", ["city"])
    )
    assert list(result_pdf.id) == list(range(ROW_COUNT)) and result_pdf.matched.all()


def test_all_but_one_duplicate_row_is_superseded(facts):
    duplicates_df = facts.withColumn("id", F.least("id", F.lit(30)))
    superseded_counts_df = (
        get_superseded_rows(duplicates_df, "key", "id", F.col("id"))
        .groupBy("key", "id", WINNER)
        .count()
    )
    older_rows = [(0, row_id, 30, 1) for row_id in range(0, 30, 3)]
    assert rows(superseded_counts_df) == [*older_rows, (0, 30, 30, ROW_COUNT // 3 - 11)]
