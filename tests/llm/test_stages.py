"""Test that a persisted stage is reused unless it was interrupted or its input files changed."""

import pytest
from pyspark.sql import functions as F

from orderlake.llm.stages import run_or_reuse_stage
from tests.helpers import rows
from tests.llm.corpus import documents


def keep_texts(docs, folder):
    return docs.where(F.col("text").isNotNull())


def stop_halfway(docs, folder):
    docs.write.parquet(f"{folder}/rows")
    raise InterruptedError


def test_stage_reruns_only_after_interruption_or_new_input_files(spark, tmp_path):
    input_path = str(tmp_path / "in")
    output_path = tmp_path / "out"

    def append_documents(texts):
        clashing_df = documents(spark, texts).withColumn("_metadata", F.lit("mine"))
        clashing_df.write.mode("append").parquet(input_path)

    def run(stage):
        return run_or_reuse_stage(
            "texts", stage, spark.read.parquet(input_path), str(output_path)
        )

    append_documents(["a", None])
    with pytest.raises(InterruptedError):
        run(stop_halfway)
    first_run = run(keep_texts)
    rerun = run(stop_halfway)
    assert (first_run.reused, rerun.reused, rerun.row_count) == (False, True, 1)
    assert rows(first_run.rows) == rows(rerun.rows)

    append_documents({2: "b"})
    assert rows(run(keep_texts).rows, "text") == [("a",), ("b",)]
    assert {folder.name for folder in output_path.glob("texts-*")} == {
        "texts-1",
        "texts-2",
        "texts-3",
    }


def test_empty_stage_output_is_reused(spark, tmp_path):
    documents(spark, []).write.parquet(input_path := str(tmp_path / "in"))
    run_or_reuse_stage(
        "texts", keep_texts, spark.read.parquet(input_path), str(tmp_path)
    )
    rerun = run_or_reuse_stage(
        "texts", stop_halfway, spark.read.parquet(input_path), str(tmp_path)
    )
    assert rerun.reused and rerun.rows.isEmpty()
