"""Recover corrupt bronze records by reparsing them with more formats than ingestion accepts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.csv_lines import convert, field_text, split_fields
from orderlake.functions.order_rules import is_corrupt
from orderlake.schemas import CORRUPT_RECORD, DOUBLE, ORDER_FEED, STRING, TIMESTAMP

RECOVERED = "RECOVERED"

# Timestamp formats and separators known to occur in source data.
KNOWN_TIME_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd",
    "dd/MM/yyyy HH:mm",
)
KNOWN_SEPARATORS = (",", ";")

_AMOUNT_PATTERN = r"\A(-?[0-9]+(\.[0-9]+)?|NaN)\z"


def reparse_corrupt_rows(
    bronze: DataFrame,
    time_formats: Sequence[str] = KNOWN_TIME_FORMATS,
    separators: Sequence[str] = KNOWN_SEPARATORS,
) -> DataFrame:
    """Return the corrupt rows with order fields reparsed from the raw line, plus an `outcome`.

    A line is split on the first of `separators` it contains, and extra fields are ignored. On
    failure the outcome is the first that applies of TOO_SHORT, BAD_AMOUNT and BAD_DATE, and the
    order fields are null. Otherwise it is RECOVERED. Trimming is left to the silver job.
    """
    raw_line = F.col(CORRUPT_RECORD)
    outcome = F.col("outcome")
    fields = split_fields(raw_line, separators[-1])
    for separator in reversed(separators[:-1]):
        fields = F.when(
            raw_line.contains(separator), split_fields(raw_line, separator)
        ).otherwise(fields)

    raw_values = {
        name: field_text("_fields", index)
        for index, name in enumerate(ORDER_FEED.names)
    }
    raw_amount = F.col("order_amount")
    raw_date = F.col("order_date")
    parsed_values = {
        "_order_amount": F.when(
            raw_amount.rlike(_AMOUNT_PATTERN), raw_amount.try_cast(DOUBLE)
        ),
        "_order_date": convert(raw_date, TIMESTAMP, time_formats),
    }
    outcome_expr = (
        F.when(F.size("_fields") < len(ORDER_FEED), "TOO_SHORT")
        .when(raw_amount.isNotNull() & F.isnull("_order_amount"), "BAD_AMOUNT")
        .when(raw_date.isNotNull() & F.isnull("_order_date"), "BAD_DATE")
        .otherwise(RECOVERED)
    )
    recovered_values = {
        name: F.when(
            outcome == RECOVERED,
            F.col(f"_{name}" if f"_{name}" in parsed_values else name),
        )
        for name in ORDER_FEED.names
    }
    return (
        bronze.where(is_corrupt())
        .withColumn("_fields", fields)
        .withColumns(raw_values)
        .withColumns(parsed_values)
        .withColumn("outcome", outcome_expr)
        .withColumns(recovered_values)
        .select(*bronze.columns, "outcome")
    )


def get_recovered_rows(reparsed: DataFrame) -> DataFrame:
    """Return RECOVERED rows from `reparse_corrupt_rows` as valid bronze rows, keeping lineage."""
    recovered = reparsed.where(F.col("outcome") == RECOVERED).drop("outcome")
    return recovered.withColumn(CORRUPT_RECORD, F.lit(None).cast(STRING))
