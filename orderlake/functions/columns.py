"""Helpers for working with lists of columns."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ColumnNames = str | Sequence[str]


def names(columns: ColumnNames) -> list[str]:
    """Normalise one or more column names to a list."""
    return [columns] if isinstance(columns, str) else list(columns)


def named(name: str) -> Column:
    """Return the top-level column `name`, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_null(columns: ColumnNames) -> Column:
    return any_of(named(name).isNull() for name in names(columns))


def record(**values: Column) -> Column:
    """Build a struct with the given field names and values."""
    return F.struct(*(value.alias(name) for name, value in values.items()))


def hash_prefixed_key(key_columns: ColumnNames) -> list[Column]:
    """Prefix the key columns with their hash to speed up sorting without changing the grouping.

    Spark sorts on an 8-byte prefix and falls back to full row comparison on ties. Ids with a common
    prefix almost always tie, while hashes rarely do.
    """
    return [F.hash(*names(key_columns)), *map(F.col, names(key_columns))]


def key_hash(schema: StructType, key_columns: ColumnNames) -> Column:
    """Return a 64-bit key hash, casting to the types in `schema` for consistency across tables."""
    nullable_schema = schema.toNullable()
    return F.xxhash64(
        *(
            F.col(name).try_cast(nullable_schema[name].dataType)
            for name in names(key_columns)
        )
    )
