"""Intermediate tables in the shared folder named by `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.files import TemporaryFolder
from orderlake.sources.parquet import create_table

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty scratch directory that is deleted when its `with` block exits."""
    return TemporaryFolder(spark, _get_scratch_root(spark))


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch directory that is deleted when the application ends."""
    return temporary_folder(spark).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read the result back, so it is computed only once.

    Unlike a cache, the table survives executor loss. Its size is also known, so Spark broadcasts
    it in a join only if it is below the broadcast threshold.
    """
    return create_table(rows, f"{create_scratch_folder(rows.sparkSession)}/rows")


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the `with` block exits."""
    with temporary_folder(rows.sparkSession) as scratch_dir:
        yield create_table(rows, f"{scratch_dir}/rows")


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to the system temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()
