"""Text normalisation. Trimming removes only U+0020, preserving tabs and non-breaking spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def is_blank(column: Column | str) -> Column:
    """True for text that is empty or only spaces; null for null input."""
    return F.trim(column) == ""


def is_not_blank(column: Column | str) -> Column:
    """True for text that is neither null nor blank; never null."""
    return F.isnotnull(column) & ~is_blank(column)


def trim_to_null(column: Column | str) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return F.when(~is_blank(column), F.trim(column))


def standardise_code(column: Column | str) -> Column:
    """Trim and uppercase a status or region code to match the silver format."""
    return F.upper(trim_to_null(column))


def parse_plain_number(column: Column | str) -> Column:
    """Parse text like ` -12.50` as a double; null for anything else, including NaN and exponents."""
    trimmed = F.trim(column)
    return F.when(trimmed.rlike(_PLAIN_NUMBER_PATTERN), trimmed.try_cast("double"))


def normalise_for_matching(column: Column | str) -> Column:
    """Uppercase the text and remove all whitespace. Use only for suggesting matches."""
    return F.upper(F.regexp_replace(column, r"[\s\p{Z}]", ""))
