"""Bounded samples for fitting classifiers and indexes.

Sampling is based on id hashes, so results do not depend on partitioning.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.sources.scratch import materialize, materialized

SAMPLE_KEY = "draw"


def sample_rows(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Return the `max_rows` rows with the smallest `key_col` hash, added as `SAMPLE_KEY`."""
    keyed_df = _with_sample_key(df, key_col)
    return _take_by_sample_key(
        keyed_df.where(F.col(SAMPLE_KEY) * df.count() <= _oversampled_size(max_rows)),
        max_rows,
    )


def sample_per_class(
    df: DataFrame, key_col: str, label_col: str, max_rows: int, min_rows: int = 1
) -> DataFrame:
    """Sample like `sample_rows`, stratified with an equal quota for each value of `label_col`.

    The first `min_rows` rows of each class are always included, marked by a negative `SAMPLE_KEY`.
    `max_rows` is raised if it is too small to fit that many rows per class.
    """
    keyed_df = _with_sample_key(df, key_col)
    agg_exprs = F.count("*").alias("class_size"), F.min(SAMPLE_KEY).alias("first_draw")
    class_stats = materialize(keyed_df.groupBy(label_col).agg(*agg_exprs))
    n_classes = max(class_stats.count(), 1)
    row_limit = max(max_rows, min_rows * n_classes)
    approx_rank = F.col(SAMPLE_KEY) * F.col("class_size")
    is_candidate = (approx_rank <= _oversampled_size(row_limit / n_classes)) | (
        F.col(SAMPLE_KEY) == F.col("first_draw")
    )
    candidates = keyed_df.join(F.broadcast(class_stats), label_col).where(is_candidate)
    row_number = F.row_number().over(
        Window.partitionBy(label_col).orderBy(SAMPLE_KEY, F.xxhash64(*df.columns))
    )
    sample_key = F.when(row_number <= min_rows, row_number - min_rows - 1).otherwise(
        approx_rank
    )
    return _take_by_sample_key(
        candidates.select(*df.columns, sample_key.alias(SAMPLE_KEY)), row_limit
    )


def sample_labelled(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, content: Column
) -> DataFrame:
    """Return `SAMPLE_KEY`, `label` and `content` for up to `max_rows` documents labelled 0 or 1.

    `content` is computed from `text` in the task that reads the document.
    """
    binary_labels = labels.where(F.col(label_col).isin(0, 1)).select(
        "doc_id", F.col(label_col).alias("label")
    )
    sampled_labels = F.broadcast(sample_rows(binary_labels, "doc_id", max_rows))
    labelled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    return _take_by_sample_key(
        materialize(
            labelled_docs.select(SAMPLE_KEY, "label", content.alias("content"))
        ),
        max_rows,
    )


def collect_texts(sample: DataFrame, max_bytes: int) -> pa.Table:
    """Collect a sample in `SAMPLE_KEY` order, skipping rows whose `text` would exceed the budget.

    Rows with a negative `SAMPLE_KEY` count towards `max_bytes` first, and are kept even if they
    exceed it.
    """
    with materialized(sample) as materialized_sample:
        text_sizes = materialized_sample.groupBy(SAMPLE_KEY).agg(
            F.sum(F.octet_length("text"))
        )
        remaining_bytes, skipped_keys = max_bytes, []
        for sample_key, size in sorted(text_sizes.collect()):
            if sample_key >= 0 and (size or 0) > remaining_bytes:
                skipped_keys.append(sample_key)
            else:
                remaining_bytes -= size or 0
        table = materialized_sample.where(
            ~F.col(SAMPLE_KEY).isin(skipped_keys)
        ).toArrow()
    sort_cols = [
        SAMPLE_KEY,
        *(name for name in table.column_names if name != SAMPLE_KEY),
    ]
    return table.sort_by([(name, "ascending") for name in sort_cols])


def _with_sample_key(df: DataFrame, key_col: str) -> DataFrame:
    return df.withColumn(
        SAMPLE_KEY,
        F.shiftrightunsigned(F.xxhash64(key_col, F.lit(SAMPLE_KEY)), 11) / 2.0**53,
    )


def _oversampled_size(n_rows: float) -> float:
    """Return an expected sample size that almost certainly yields at least `n_rows` rows.

    Prefiltering to this size keeps the sort small.
    """
    return n_rows + 6 * n_rows**0.5 + 20


def _take_by_sample_key(keyed_df: DataFrame, max_rows: int) -> DataFrame:
    return keyed_df.orderBy(SAMPLE_KEY, F.xxhash64(*keyed_df.columns)).limit(max_rows)
