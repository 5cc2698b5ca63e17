"""Streaming updates to incremental tables. Each micro-batch writes one table version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from orderlake.functions.columns import any_null
from orderlake.functions.order_rules import MANDATORY_KEYS, has_valid_amount, is_corrupt
from orderlake.plans.incremental import IncrementalTable
from orderlake.schemas import (
    CORRUPT_RECORD,
    BOOLEAN,
    STRING,
    TIMESTAMP,
    LONG,
    make_fields,
)
from orderlake.sources.keyed_table import KeyedTable, Version
from orderlake.streaming.runner import build_foreach_batch_writer


def build_update_writer(
    stream_df: DataFrame, target: IncrementalTable, checkpoint_path: str
) -> DataStreamWriter:
    """Build a writer that applies each micro-batch to `target` once, on top of any batch loads."""
    return build_foreach_batch_writer(
        stream_df.select(*target.inputs), target.apply_once, checkpoint_path
    )


class WindowMetrics(IncrementalTable):
    """Bronze row and error counts per source system over sliding ingestion-time windows.

    Windows are aligned to midnight. Each batch is pre-aggregated and its counts are added to the
    stored totals. Windows never close, so late-arriving rows are always counted.
    """

    _KEY = ("window_start", "window_end", "_source_system")
    _COUNTS = ("row_count", "corrupt_rows", "null_key_rows", "invalid_amount_rows")
    _SCHEMA = StructType(
        make_fields(
            window_start=TIMESTAMP,
            window_end=TIMESTAMP,
            _source_system=STRING,
            **dict.fromkeys(_COUNTS, LONG),
            critical=BOOLEAN,
        )
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: str = "24 hours",
        slide: str = "6 hours",
    ):
        self.length, self.slide = length, slide
        lineage_columns = ["_source_system", "_ingestion_timestamp"]
        self.inputs = [
            *MANDATORY_KEYS,
            "order_amount",
            CORRUPT_RECORD,
            *lineage_columns,
        ]
        self.table = KeyedTable(spark, path, self._SCHEMA, self._KEY)

    def write_version(self, batch_df: DataFrame, version: Version) -> None:
        is_parsed = ~is_corrupt()
        window = F.window("_ingestion_timestamp", self.length, self.slide)
        batch_counts_df = (
            batch_df.groupBy(window, "_source_system")
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(is_corrupt()).alias("corrupt_rows"),
                F.count_if(is_parsed & any_null(MANDATORY_KEYS)).alias("null_key_rows"),
                F.count_if(is_parsed & ~has_valid_amount()).alias(
                    "invalid_amount_rows"
                ),
            )
            .select("window.start", "window.end", "_source_system", *self._COUNTS)
        )
        stored_df = self.table.read(version.number - 1).select(
            *self._KEY, *self._COUNTS
        )
        sum_exprs = (F.sum(name).alias(name) for name in self._COUNTS)
        totals_df = self.table.by_group(stored_df.union(batch_counts_df)).agg(
            *sum_exprs
        )
        self.table.replace(
            version, totals_df.withColumn("critical", F.col("null_key_rows") > 0)
        )
