"""Bucketed Parquet directories that can be joined to a batch without shuffling the stored data.

Spark supports bucketing only through the catalog, so each call temporarily registers the directory
as a uniquely named external table. Dropping that table leaves the files intact. Paths are fully
qualified first, because the catalog resolves relative paths against the warehouse directory.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.functions.columns import all_of, record
from orderlake.session import shuffle_partitions
from orderlake.sources.files import qualify_path


def default_bucket_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, capped at the core count in local mode.

    Unlike shuffle partitions, small buckets are never coalesced: each costs a task and a file.
    """
    sc = spark.sparkContext
    count = shuffle_partitions(spark)
    return min(count, sc.defaultParallelism) if sc.master.startswith("local") else count


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on `columns` into `count` buckets. A table's bucket count never changes."""

    columns: Sequence[str]
    count: int

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition into one partition per bucket. Needs no shuffle if `rows` already matches."""
        return rows.repartition(self.count, *self.columns)

    def write(
        self, rows: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite `path`, or only the partitions present in `rows` if `partition_by` is set."""
        spark = rows.sparkSession
        writer = self.deal(rows).write.bucketBy(self.count, *self.columns)
        if partition_by:
            writer = writer.partitionBy(*partition_by).option(
                "partitionOverwriteMode", "dynamic"
            )
        with _temporary_table_name(spark) as table_name:
            writer.saveAsTable(
                table_name, "parquet", "overwrite", path=qualify_path(spark, path)
            )

    def read(
        self, spark: SparkSession, path: str, subdirs: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read `subdirs` of `path` as a single bucketed scan, with one task per bucket."""
        pattern = f"{qualify_path(spark, path)}/{{{','.join(subdirs)}}}"
        location = pattern.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet"
                f" CLUSTERED BY ({', '.join(f'`{column}`' for column in self.columns)})"
                f" INTO {self.count} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)

    def join(
        self,
        batch_df: DataFrame,
        stored_df: DataFrame,
        how: str,
        null_safe_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Inner- or left-join `batch_df` to a scan from `read` on `columns` and `null_safe_cols`.

        Uses a shuffle hash join with the batch as the in-memory build side, so the stored rows are
        neither shuffled nor sorted. Nulls compare as equal in `null_safe_cols`.
        """
        aliases = {name: f"_stored_{name}" for name in [*self.columns, *null_safe_cols]}
        condition = all_of(F.col(name) == F.col(aliases[name]) for name in self.columns)
        if null_safe_cols:
            # Spark would add an equality to the join key, which would no longer match the buckets.
            stored_struct = record(
                **{name: F.col(aliases[name]) for name in null_safe_cols}
            )
            condition &= F.struct(*null_safe_cols).between(stored_struct, stored_struct)
        build_df = self.deal(batch_df).hint("shuffle_hash")
        return build_df.join(
            stored_df.withColumnsRenamed(aliases), condition, how
        ).drop(*aliases.values())

    def semi_join(self, stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Semi-join a scan from `read` to `batch_df` on `columns`. Batch keys need not be unique.

        As in `join`, the stored rows are not shuffled. Each task holds its bucket's distinct keys.
        """
        return stored_df.join(
            self.deal(batch_df).hint("shuffle_hash"), list(self.columns), "left_semi"
        )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"orderlake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
