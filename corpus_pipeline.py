"""Five-stage pipeline from raw documents to training sequences, with Parquet between stages.

Each stage takes a session, the previous stage's output, and the data directory. All stages except
the last preserve their input columns. Every stage returns an empty result for empty input.

`run` returns the sequence manifest. `prepare`, which backs the command-line entry point, also
persists the token ids and each stage's output, and can resume an interrupted run.
"""

import argparse
import logging
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.language import fit_language_model, filter_by_language_score
from orderlake.llm.line_chunks import remove_repeated_chunks
from orderlake.llm.queries import mix, pack
from orderlake.llm.rows import ROW, wrap_rows, unwrap_rows
from orderlake.llm.simhash import drop_near_duplicates
from orderlake.llm.stages import StoredStage, run_or_reuse_stage
from orderlake.queries.tables import load_with_inferred_schema
from orderlake.session import build_session
from orderlake.sources.scratch import materialize, materialized


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below 0.5 for every language."""
    return filter_by_language_score(docs, fit_language_model(docs))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated chunks, update `n_chars`, and drop documents left blank by the removal."""
    deduped_df = remove_repeated_chunks(
        _extract_operator_columns(docs, "doc_id", "text", "n_chars")
    )
    is_modified = F.col("removed_lines") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    filtered_df = deduped_df.where(~is_modified | F.col("text").rlike(r"\S"))
    return unwrap_rows(filtered_df, "doc_id", "text", n_chars=n_chars)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest `doc_id` per SimHash cluster (3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights. Upsampled rows keep their `doc_id`."""
    columns = ("doc_id", "source", "n_chars")
    return unwrap_rows(mix(_extract_operator_columns(docs, *columns)), *columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, including upsampled copies of a document, into sequences."""
    return pack(docs)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", cut_repeated_lines),
    ("simhash_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the segments of the packed sequences.

    Each stage's temporary output is deleted as soon as the next stage is materialized.
    """
    docs = load_with_inferred_schema(spark, sf_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    with ExitStack() as cleanup_stack:
        for _, stage in cleaning_stages:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(
                    materialized(stage(spark, docs, sf_dir))
                )
        return materialize(packing_stage(spark, docs, sf_dir))


def prepare(
    spark: SparkSession,
    data_dir: str,
    output_path: str,
    tokenizer_dir: str | None = None,
) -> list[StoredStage]:
    """Run all stages and persist their outputs under `output_path`.

    Token ids are written to `buckets/length=N` in the last stage's directory. A stage is skipped if
    it already completed on the same input files, so use a new `output_path` after changing a stage.
    """
    docs = load_with_inferred_schema(spark, data_dir, "documents")
    completed_stages = []
    *cleaning_stages, (packing_name, _) = STAGES
    for name, stage in cleaning_stages:
        result = run_or_reuse_stage(
            name, lambda df, _: stage(spark, df, data_dir), docs, output_path
        )
        completed_stages.append(result)
        docs = result.rows

    def pack_and_write(df: DataFrame, stage_dir: str) -> DataFrame:
        return pack(df, tokenizer_dir, f"{stage_dir}/buckets")

    return [
        *completed_stages,
        run_or_reuse_stage(packing_name, pack_and_write, docs, output_path),
    ]


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_path", help="a folder for the results; name it again to resume"
    )
    parser.add_argument("--tokenizer-dir", help="by default, $TOKENIZER_DIR")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderlake").setLevel(logging.INFO)
    spark = build_session("corpus pipeline", args.local)
    prepare(spark, args.data_dir, args.output_path, args.tokenizer_dir)


def _extract_operator_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Expose `columns` to an operator and nest the rest so its output cannot overwrite them.

    Placeholders preserve the column order in the row struct without duplicating the text.
    """
    wrapped_df = wrap_rows(docs, **{name: F.col(name) for name in columns})
    row_struct = F.col(ROW)
    for name in columns:
        row_struct = row_struct.withField(name, F.lit(False))
    return wrapped_df.withColumn(ROW, row_struct)


if __name__ == "__main__":
    main()
