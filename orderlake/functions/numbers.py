"""Exact arithmetic on amounts and counts.

Amounts are stored as doubles, but a sum of doubles depends on the order of its terms and hence on
partitioning. Each amount is therefore rounded to cents first and summed as a decimal.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schemas import MONEY

# The sum of a trillion amounts below this limit fits in `MONEY`. Larger ones are data entry errors.
AMOUNT_LIMIT = 1e24

_CENT = Decimal("0.01")


def is_finite(column: Column | str) -> Column:
    """True for a number that is not null, NaN or infinite; never null."""
    return F.isnotnull(column) & (F.abs(column) < float("inf"))


def is_within_amount_limit(column: Column | str) -> Column:
    """True if the absolute amount is below `AMOUNT_LIMIT` and so safe to sum; never null."""
    return F.isnotnull(column) & (F.abs(column) < AMOUNT_LIMIT)


def exceeds_amount_limit(column: Column | str) -> Column:
    """True for a finite amount whose absolute value is at least `AMOUNT_LIMIT`; never null."""
    return is_finite(column) & ~is_within_amount_limit(column)


def to_money(column: str) -> Column:
    """Round the amount's shortest decimal representation to cents, with ties away from zero.

    1.005 becomes 1.01. NaN, infinite and out-of-range amounts become null.
    """
    return F.when(is_within_amount_limit(column), F.col(column).cast(MONEY))


def round_score(score: Column, digits: int) -> Column:
    """Round a score to `digits` places, avoiding the slow decimal conversion in Spark's `round`."""
    return F.rint(score * 10**digits) / 10**digits


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate towards zero. Intended for counts: the result is limited to 64 bits."""
    return F.call_function("div", dividend, F.lit(divisor))


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide integers with exact arithmetic, rounding ties away from zero. Requires `divisor` > 0."""
    rounding_offset = F.when(dividend < 0, -divisor).otherwise(divisor)
    return integer_divide(dividend * 2 + rounding_offset, divisor * 2)


def average_money(amount_sum: Column, count: Column) -> Column:
    """Return `amount_sum / count` rounded to cents, with ties away from zero.

    Plain decimal division would round twice, so the remainder is subtracted before dividing.
    """
    modulus = count * F.lit(_CENT)
    remainder = amount_sum % modulus
    adjustment = F.when(remainder * 2 >= modulus, _CENT).when(
        remainder * -2 >= modulus, -_CENT
    )
    return (
        ((amount_sum - remainder) / count).cast(MONEY) + adjustment.otherwise(0)
    ).cast(MONEY)


def spread(column: Column | str) -> Column:
    """Compute the sample standard deviation: exactly 0 for equal values, null for a single value.

    Merging partial moments introduces rounding error, which could otherwise give equal values a
    nonzero result.
    """
    all_equal = (F.min(column) == F.max(column)) & (F.count(column) > 1)
    return F.when(all_equal, 0.0).otherwise(F.stddev_samp(column))
