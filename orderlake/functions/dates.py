"""Date parameter validation and date expressions independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.columns import any_of


def as_date(value: date | str) -> date:
    """Return a date from a `date` or `yyyy-MM-dd` string. Raise ValueError for anything else."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if isinstance(value, str) and date.fromisoformat(value).isoformat() == value:
        return date.fromisoformat(value)
    raise ValueError(f"expected a date or yyyy-MM-dd, got {value!r}")


def as_time(value: datetime | str) -> datetime:
    """Return a naive datetime from a `datetime` or ISO string, converting aware values to UTC."""
    timestamp = datetime.fromisoformat(value) if isinstance(value, str) else value
    if not isinstance(timestamp, datetime):
        raise ValueError(f"expected a datetime or ISO text, got {value!r}")
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def date_literal(value: date | str) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def timestamp_literal(value: datetime | str) -> Column:
    return F.lit(as_time(value).isoformat()).cast("timestamp_ntz")


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """True if `column` is in `dates`. Merges consecutive dates into ranges for data skipping."""
    date_ranges: list[list[date]] = []
    for day in sorted(dates):
        if date_ranges and (day - date_ranges[-1][1]).days <= 1:
            date_ranges[-1][1] = day
        else:
            date_ranges.append([day, day])
    return any_of(
        F.col(column).between(*map(date_literal, bounds)) for bounds in date_ranges
    )


def month_start(column: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(column), "month")


def month_index(column: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(column) * 12 + F.month(column)
