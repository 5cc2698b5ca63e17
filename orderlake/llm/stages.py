"""Checkpoint each stage of a long-running job so that a restart skips completed stages."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.sources.files import (
    list_matching_names,
    read_state_file,
    write_state_file,
)
from orderlake.sources.parquet import create_table, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredStage:
    """A completed stage's output. `reused` is true if it was written by a previous run."""

    name: str
    folder: str
    rows: DataFrame
    row_count: int
    reused: bool


def run_or_reuse_stage(
    name: str,
    stage_fn: Callable[[DataFrame, str], DataFrame],
    input_df: DataFrame,
    output_path: str,
) -> StoredStage:
    """Run `stage_fn` on a file-backed DataFrame, or reuse its output if the files are unchanged.

    Each attempt gets a new directory `<name>-<attempt>` under `output_path` for its own files, and
    its result is written to the `rows` subdirectory. The state file `<name>.json` is updated only
    after that write succeeds. Interrupted or superseded attempts are ignored but never deleted.
    """
    spark = input_df.sparkSession
    state_path = f"{output_path}/{name}.json"
    state = read_state_file(spark, state_path)
    fingerprint = _fingerprint_input_files(input_df)
    reused = state is not None and state["source"] == fingerprint
    if not reused:
        previous_dirs = list_matching_names(spark, f"{output_path}/{name}-[0-9]*")
        attempt = 1 + max(
            (int(path.rpartition("-")[2]) for path in previous_dirs), default=0
        )
        stage_dir = f"{output_path}/{name}-{attempt}"
        output_df = create_table(stage_fn(input_df, stage_dir), f"{stage_dir}/rows")
        state = {
            "source": fingerprint,
            "attempt": attempt,
            "row_count": output_df.count(),
        }
        state["schema"] = output_df.schema.jsonValue()
        write_state_file(spark, state_path, state)

    stage_dir = f"{output_path}/{name}-{state['attempt']}"
    log.info(
        "%s %d rows in %s",
        "Found" if reused else "Wrote",
        state["row_count"],
        stage_dir,
    )
    output_df = read_table(
        spark, f"{stage_dir}/rows", StructType.fromJson(state["schema"])
    )
    return StoredStage(name, stage_dir, output_df, state["row_count"], reused)


def _fingerprint_input_files(df: DataFrame) -> int | None:
    """Hash file metadata to detect added, removed or rewritten non-empty files. Reads no columns."""
    metadata = df.metadataColumn("_metadata")
    file_attrs = (
        metadata["file_path"],
        metadata["file_size"],
        metadata["file_modification_time"],
    )
    file_hashes = df.select(F.xxhash64(*file_attrs).alias("file")).distinct()
    return file_hashes.agg(F.bit_xor("file")).first()[0]
