"""Null-safe and skew-tolerant joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import ColumnNames, all_of, names
from orderlake.functions.numbers import total
from orderlake.operators.skew import SALT, HotKeys

BROADCAST_BYTES = 32 * 1024**2


def join_null_safe(
    left: DataFrame, right: DataFrame, key: ColumnNames, how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join in which null keys match. The join key columns appear once."""
    right_aliases = {name: f"_right_{name}" for name in names(key)}
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: ColumnNames,
    how: str = "inner",
    broadcast: bool | None = None,
) -> DataFrame:
    """Null-safe join possibly skewed `facts` to a materialized `lookup` with one row per key.

    Uses a broadcast join if the lookup `is_broadcastable`, and a salted join otherwise. Pass
    `broadcast` to skip the size check if the lookup has already been measured.
    """
    if is_broadcastable(lookup) if broadcast is None else broadcast:
        return join_null_safe(facts, F.broadcast(lookup), key, how)
    return salted_join(facts, lookup, key, how)


def is_broadcastable(table: DataFrame) -> bool:
    """Check if a table fits the broadcast threshold. Uses row sizes, as files are compressed."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + 8 * len(table.columns)
    return table.agg(total(row_bytes)).first()[0] <= BROADCAST_BYTES


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: ColumnNames, how: str = "inner"
) -> DataFrame:
    """Null-safe join `facts` to a `lookup` with one row per key, salting the hot keys."""
    hot_keys = HotKeys.find(facts, key)
    join_keys = [*names(key), SALT]
    return join_null_safe(
        hot_keys.spread(facts), hot_keys.replicate(lookup), join_keys, how
    ).drop(SALT)
