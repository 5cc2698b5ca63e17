"""Test the corpus pipeline stages in sequence, and the predefined queries."""

import zlib

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import corpus_pipeline
from orderlake.llm import queries
from orderlake.llm.__main__ import main as run_command
from orderlake.queries.tables import table_path
from orderlake.sources.scratch import materialize
from tests.build import make_df, write_table
from tests.helpers import rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_clashing_columns_preserved,
    collect_sorted_by_id,
    documents,
    prose,
    with_clashing_columns,
)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark):
    passage = "\n".join(prose(seed, words=9) for seed in range(100, 130))
    clean_texts = [
        passage,
        prose(1, words=900),
        *(prose(seed) for seed in range(2, 40)),
    ]
    dirty_texts = [
        None,
        "12 34",
        passage,
        f"{prose(77)}\n{passage}",
        clean_texts[1] + " sa",
    ]
    sources = ["src1", "src2", None]
    records = [
        (n, text, "aa", sources[n % 3], len(text or ""))
        for n, text in enumerate(clean_texts + dirty_texts)
    ]
    docs = with_clashing_columns(
        make_df(spark, [*records, records[5]], DOCUMENT_SCHEMA).coalesce(2)
    )
    docs = docs.withColumns({"copy": F.lit("mine"), "removed_lines": F.lit("mine")})

    outputs, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        outputs[name] = collect_sorted_by_id(docs)
    ids = {name: [row["doc_id"] for row in result] for name, result in outputs.items()}

    assert set(ids["language_id"]) == {*range(40), 42, 43, 44}
    assert set(ids["line_dedup"]) == {*range(40), 43, 44}
    *unchanged_rows, shortened_row = outputs["simhash_dedup"]
    assert [row["text"] for row in unchanged_rows] == clean_texts
    assert (
        shortened_row["n_chars"] == len(shortened_row["text"]) < len(dirty_texts[3]) / 2
    )
    assert len(set(ids["source_mixing"])) < len(ids["source_mixing"])
    assert_clashing_columns_preserved(outputs["source_mixing"])
    assert [row["doc_id"] for row in outputs["packing"] if not row["start"]] == ids[
        "source_mixing"
    ]


def test_near_duplicate_removal_broadcasts_only_skewed_buckets(spark, broadcast_keys):
    docs = documents(
        spark, [prose(n % 5, words=400) + " edit" * (n // 5) for n in range(30)]
    )
    assert broadcast_keys(corpus_pipeline.drop_near_copies(spark, docs, "")) == [
        "bucket"
    ]


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    write_table(tmp_path, "documents", [], StructType.fromDDL(DOCUMENT_SCHEMA))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_cli_persists_token_ids_and_rerun_reuses_all_stages(spark, small_dir, tmp_path):
    corpus_pipeline.main([small_dir, str(tmp_path)])
    stages = corpus_pipeline.prepare(spark, small_dir, str(tmp_path))
    assert [(stage.name, stage.reused) for stage in stages] == [
        (name, True) for name, _ in corpus_pipeline.STAGES
    ]

    buckets_df = spark.read.parquet(f"{stages[-1].folder}/buckets")
    columns = ("doc_id", "start", "length", "ids_crc32")
    stored_rows = rows(buckets_df.withColumn("ids_crc32", F.crc32("ids")), *columns)
    assert stored_rows and stored_rows == rows(stages[-1].rows, *columns)
    assert stored_rows == rows(corpus_pipeline.run(spark, small_dir), *columns)


@pytest.mark.parametrize(
    ("query", "fold", "folds", "table", "truth", "guess"),
    [
        (queries.quality_scores, 1, 3, "labels", "quality", "predicted"),
        (queries.document_languages, 2, 4, "documents", "lang", "lang_pred"),
    ],
    ids=["quality", "language"],
)
def test_held_out_rows_are_predicted_from_text_only(
    spark, medium_dir, capsys, query, fold, folds, table, truth, guess
):
    (predictions := query(spark, medium_dir)).explain()
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in capsys.readouterr().out

    result = predictions.toPandas()
    in_fold = [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in result.doc_id
    ]
    held_out = result[in_fold].merge(
        pd.read_parquet(table_path(medium_dir, table)), on="doc_id"
    )
    assert result.held_out.tolist() == in_fold
    assert (held_out[guess] == held_out[truth]).mean() > 0.97


def test_cli_quality_predictions_match_held_out_labels(spark, medium_dir, tmp_path):
    labels = pd.read_parquet(table_path(medium_dir, "labels"))
    train_labels = labels.sample(frac=0.6, random_state=0)
    train_labels.to_parquet(tmp_path / "labels.parquet", index=False)
    (tmp_path / "documents.parquet").symlink_to(table_path(medium_dir, "documents"))

    run_command([str(tmp_path), "quality_verdicts", str(tmp_path / "verdicts")])
    held_out = pd.read_parquet(tmp_path / "verdicts").merge(
        labels.drop(train_labels.index), on="doc_id"
    )
    is_correct = (held_out.probability >= 0.5) == held_out.quality
    assert is_correct.groupby(held_out.quality).mean().min() > 0.8
    assert is_correct.mean() > 0.95
