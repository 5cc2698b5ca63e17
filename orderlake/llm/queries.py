"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.embeddings import find_near_duplicate_vectors
from orderlake.llm.language import fit_language_model, identify_language
from orderlake.llm.licenses import fit_license_model, scan_licenses
from orderlake.llm.line_chunks import remove_repeated_chunks
from orderlake.llm.lm_scoring import score_documents
from orderlake.llm.mixing import mix_sources
from orderlake.llm.packing import pack_documents
from orderlake.llm.quality_classifier import fit_quality_model, score_quality
from orderlake.llm.quality_rules import apply_quality_rules, fit_ngram_classifier
from orderlake.llm.simhash import find_near_duplicate_groups
from orderlake.queries.tables import load_with_inferred_schema

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

# Target mix by character count: two sources are upweighted, and all others have weight 1.
SOURCE_WEIGHTS = {"src1": 3.0, "src2": 2.0}


def pack(
    docs: DataFrame, tokenizer_dir: str | None = None, path: str | None = None
) -> DataFrame:
    """Pack `docs` into buckets under `path`, or in scratch space, and return sequence metadata.

    `tokenizer_dir` defaults to $TOKENIZER_DIR.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(docs, tokenizer_file, END_OF_DOCUMENT, path=path).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "batch_id",
    )


def mix(docs: DataFrame) -> DataFrame:
    """Resample `docs` to the target source mix, roughly preserving the total character count."""
    return mix_sources(docs, SOURCE_WEIGHTS, other_weight=1.0, size=F.col("n_chars"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into training sequences whose lengths are powers of two."""
    return pack(_load_documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line chunks across the corpus, keeping the first occurrence of each."""
    return remove_repeated_chunks(
        _load_documents(spark, data_dir).select("doc_id", "text")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license families detected in each document, with the matching paragraphs."""
    docs = _load_documents(spark, data_dir)
    scanned = scan_licenses(docs, fit_license_model(docs))
    return scanned.select("doc_id", "license", "licenses", "findings")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document, holding out a third of the labels from training."""
    docs = _load_documents(spark, data_dir)
    labels = load_with_inferred_schema(spark, data_dir, "labels")
    held_out = _in_fold(1, of=3)
    scored = score_quality(docs, fit_quality_model(docs, labels.where(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "weakest_term"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether to keep each document, with the underlying counts and probability."""
    docs = _load_documents(spark, data_dir).select("doc_id", "text")
    classifier = fit_ngram_classifier(
        docs, load_with_inferred_schema(spark, data_dir, "labels")
    )
    return apply_quality_rules(docs, classifier).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _load_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = identify_language(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents upsampled or downsampled to the target source mix, in random order."""
    return mix(_load_documents(spark, data_dir))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(
        load_with_inferred_schema(spark, data_dir, "embeddings")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, holding out a seventh of them from training."""
    scored = score_documents(
        _load_documents(spark, data_dir), trains=~_in_fold(2, of=7)
    )
    return scored.withColumn("trains", ~F.col("trains")).withColumnRenamed(
        "trains", "held_out"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by SimHash fingerprints within a Hamming distance of 3."""
    groups = find_near_duplicate_groups(_load_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_with_inferred_schema(spark, data_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`. CRC32 lets other tools reproduce the split."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
