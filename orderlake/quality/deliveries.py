"""Data quality reports on delivered files, intended for source system owners.

The reports read the delivery archive: `files` (file_name, source_system, arrived_at, header)
and `lines` (seq, file_name, line). They apply the same validation rules as the bronze job.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.functions.columns import hash_prefixed_key, record
from orderlake.functions.csv_lines import (
    convert,
    field_text,
    header_names,
    split_fields,
)
from orderlake.functions.text import is_blank
from orderlake.operators.joins import lookup_join
from orderlake.schemas import ORDER_FEED

FIELD_ERRORS = {"order_amount": "BAD_AMOUNT", "order_date": "BAD_DATE"}


def check_headers(
    files_df: DataFrame, lines_df: DataFrame, schema: StructType = ORDER_FEED
) -> DataFrame:
    """Compare each file's header to `schema`. A renamed column counts as both missing and added."""
    actual = header_names("header")
    expected = F.lit(schema.names)
    missing = F.array_except(expected, actual)
    added = F.array_except(actual, expected)
    header_status = (
        F.when(actual == expected, "MATCH")
        .when(F.size(missing) > 0, "MISSING")
        .when(F.size(added) > 0, "ADDED")
        .otherwise("REORDERED")
    )
    line_counts_df = lines_df.where(~is_blank("line")).groupBy("file_name").count()
    return files_df.join(line_counts_df, "file_name", "left").select(
        "file_name",
        header_status.alias("verdict"),
        F.array_join(F.sort_array(missing), ",").alias("missing_columns"),
        F.array_join(F.sort_array(added), ",").alias("added_columns"),
        F.zeroifnull("count").alias("data_lines"),
    )


def find_parse_errors(
    files_df: DataFrame,
    lines_df: DataFrame,
    schema: StructType = ORDER_FEED,
    field_errors: Mapping[str, str] = FIELD_ERRORS,
) -> DataFrame:
    """Return one row per line and parse error, for files whose header matches `schema`.

    A line with the wrong number of fields gets only FIELD_COUNT, as its fields may have shifted.
    """
    matching_files_df = files_df.where(header_names("header") == F.lit(schema.names))
    field_count = F.size("fields")
    count_mismatch = field_count != len(schema)
    count_error = record(
        error=F.lit("FIELD_COUNT"), bad_value=F.col("line"), field_count=field_count
    )
    errors = [F.when(count_mismatch, count_error)]
    for name, error_code in field_errors.items():
        raw_value = F.col(name)
        parse_failed = (
            raw_value.isNotNull() & convert(raw_value, schema[name].dataType).isNull()
        )
        parse_error = record(
            error=F.lit(error_code), bad_value=raw_value, field_count=F.lit(len(schema))
        )
        errors.append(F.when(~count_mismatch & parse_failed, parse_error))
    return (
        lookup_join(
            lines_df.where(~is_blank("line")),
            matching_files_df.select("file_name"),
            "file_name",
        )
        .withColumn("fields", split_fields("line"))
        .withColumns(
            {n: field_text("fields", schema.names.index(n)) for n in field_errors}
        )
        .select("seq", "file_name", F.inline(F.array(*errors)))
        .where(F.col("error").isNotNull())
    )


def detect_resent_files(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Count each file's new data lines and its duplicates of previously received lines.

    The ingest stream tracks files by name only, so a file resent under another name is loaded
    twice. `is_resend` flags these files: they have data lines, but none are new.
    """
    data_lines_df = lines_df.where(~is_blank("line"))
    line_counts_df = data_lines_df.groupBy("file_name").agg(
        F.count("*").alias("data_lines")
    )
    new_line_counts_df = (
        lookup_join(
            data_lines_df, files_df.select("file_name", "arrived_at"), "file_name"
        )
        .groupBy(*hash_prefixed_key("line"))
        .agg(F.min(F.struct("arrived_at", "file_name"))["file_name"].alias("file_name"))
        .groupBy("file_name")
        .agg(F.count("*").alias("new_lines"))
    )
    total_lines = F.zeroifnull("data_lines")
    new_lines = F.zeroifnull("new_lines")
    return (
        files_df.join(line_counts_df, "file_name", "left")
        .join(new_line_counts_df, "file_name", "left")
        .select(
            "file_name",
            "source_system",
            total_lines.alias("data_lines"),
            new_lines.alias("new_lines"),
            (total_lines - new_lines).alias("repeated_lines"),
            ((total_lines > 0) & (new_lines == 0)).alias("is_resend"),
        )
    )
