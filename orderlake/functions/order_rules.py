"""Row-level business rules for orders, shared by all jobs and monitors."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.columns import all_of
from orderlake.functions.numbers import is_finite, is_within_amount_limit
from orderlake.functions.text import is_not_blank
from orderlake.schemas import CORRUPT_RECORD

# Valid order statuses. Only completed orders count towards revenue.
COMPLETED = "COMPLETED"
PENDING = "PENDING"
CANCELLED = "CANCELLED"
ORDER_STATUSES = (COMPLETED, PENDING, CANCELLED)

MANDATORY_KEYS = ("order_id", "customer_id")


def is_corrupt() -> Column:
    """True if the record could not be parsed with the declared schema."""
    return F.col(CORRUPT_RECORD).isNotNull()


def has_required_keys(keys: Sequence[str] = MANDATORY_KEYS) -> Column:
    """True if no required key is null or blank."""
    return all_of(is_not_blank(key) for key in keys)


def is_usable(keys: Sequence[str] = MANDATORY_KEYS) -> Column:
    """True if the row is eligible for silver: it is not corrupt and has all required keys."""
    return ~is_corrupt() & has_required_keys(keys)


def rejection_reason() -> Column:
    """Return CORRUPT, MISSING_ORDER_ID or MISSING_CUSTOMER_ID for rejected rows, otherwise null."""
    reason = F.when(is_corrupt(), "CORRUPT")
    for key in MANDATORY_KEYS:
        reason = reason.when(~is_not_blank(key), f"MISSING_{key.upper()}")
    return reason


def has_valid_amount(column: str = "order_amount") -> Column:
    """True for a positive amount; never null. Excludes NaN, which Spark orders above all numbers."""
    return F.isnotnull(column) & ~F.isnan(column) & (F.col(column) > 0)


def is_completed() -> Column:
    return F.col("order_status") == COMPLETED


def has_trusted_amount() -> Column:
    """True if the amount passed silver validation and is finite."""
    return F.col("_dq_amount_valid") & is_finite("order_amount")


def is_sale() -> Column:
    """True for a completed order whose amount passed silver validation and is safe to sum."""
    return (
        is_completed()
        & F.col("_dq_amount_valid")
        & is_within_amount_limit("order_amount")
    )
