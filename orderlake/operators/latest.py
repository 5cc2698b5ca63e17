"""Deduplication: keep the first row per key when sorted descending, with nulls last."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderlake.functions.columns import ColumnNames, hash_prefixed_key, names
from orderlake.operators.skew import SALT, HotKeys
from orderlake.schemas import INGESTION_DATE
from orderlake.session import shuffle_partitions
from orderlake.sources.scratch import materialize

# Sort columns that determine an order's latest version. Order time comes first, so a stale resend
# never wins. Rows loaded directly from files have no sequence number; their content breaks ties.
ARRIVAL_RANKING = ("order_date", INGESTION_DATE, "seq")
CONTENT_RANKING = (
    "order_date",
    "_ingestion_timestamp",
    "order_amount",
    "order_status",
    "region",
    "customer_id",
    "product_id",
)

DAILY_ORDER_KEY = (INGESTION_DATE, "order_id")

WINNER = "_winner"
_ROW_NUMBER = "_place"


def keep_latest(df: DataFrame, key: ColumnNames, order_by: ColumnNames) -> DataFrame:
    """Deduplicate to exactly one row per key, keeping the latest by `order_by`.

    Spark applies this window group limit both before and after the shuffle, so a hot key shuffles
    only one row per input partition regardless of its size.
    """
    ranked = df.withColumn(
        _ROW_NUMBER, F.row_number().over(_latest_first_window(key, order_by))
    )
    return ranked.where(F.col(_ROW_NUMBER) == 1).drop(_ROW_NUMBER)


def keep_latest_per_day(
    df: DataFrame, key: ColumnNames, date_col: str, order_by: ColumnNames
) -> DataFrame:
    """Deduplicate to the latest row per key and `date_col`, which must not be null.

    The result is partitioned by key and sorted by date, so later per-key date windows need no extra
    shuffle. Hot keys are deduplicated first, which leaves each with at most one row per day.
    """
    if hot_keys := HotKeys.find(df, key):
        deduped_hot_rows = keep_latest(
            df.where(hot_keys.is_hot()), [*names(key), date_col], order_by
        )
        df = df.where(~hot_keys.is_hot()).unionByName(deduped_hot_rows)
    key_window = Window.partitionBy(*names(key)).orderBy(
        date_col, *_descending(order_by)
    )
    is_duplicate = F.col(date_col).eqNullSafe(F.lag(date_col).over(key_window))
    return (
        df.withColumn("_is_repeat", is_duplicate)
        .where(~F.col("_is_repeat"))
        .drop("_is_repeat")
    )


def get_superseded_rows(
    df: DataFrame, key: ColumnNames, order_by: ColumnNames, label: Column
) -> DataFrame:
    """Return the rows that `keep_latest` drops, with the retained row's `label` as `WINNER`.

    Keys must not be null. Every row has to be ranked, so hot keys are ranked in two stages: first
    within each salt bucket, then across the top rows of those buckets.
    """
    is_latest = F.col(_ROW_NUMBER) == 1

    def rank_rows(candidates: DataFrame, partition_cols: ColumnNames) -> DataFrame:
        window = _latest_first_window(partition_cols, order_by)
        return candidates.withColumns(
            {
                _ROW_NUMBER: F.row_number().over(window),
                WINNER: F.first(label).over(window),
            }
        )

    hot_keys = HotKeys.find(df, key)
    ranked = rank_rows(df.where(~hot_keys.is_hot()), key)
    if hot_keys:
        # Repartition first: duplicates compress so well that one input partition may hold them all,
        # which would give them the same salt.
        hot_rows = df.where(hot_keys.is_hot()).repartition(
            shuffle_partitions(df.sparkSession)
        )
        bucket_ranked = materialize(
            rank_rows(hot_keys.spread(hot_rows), [*names(key), SALT]).drop(SALT, WINNER)
        )
        key_ranked = rank_rows(bucket_ranked.where(is_latest), key)
        winners = F.broadcast(key_ranked.where(is_latest).select(*names(key), WINNER))
        superseded = bucket_ranked.where(~is_latest).join(winners, names(key))
        ranked = ranked.unionByName(key_ranked).unionByName(superseded)
    return ranked.where(~is_latest).drop(_ROW_NUMBER)


def version_ranking(orders: DataFrame) -> tuple[str, ...]:
    """Return the sort columns for order versions, depending on whether `orders` has `seq`."""
    return ARRIVAL_RANKING if "seq" in orders.columns else CONTENT_RANKING


def latest_orders(versions: DataFrame) -> DataFrame:
    """Return the latest version of each order across all ingestion dates."""
    return keep_latest(versions, "order_id", version_ranking(versions))


def latest_orders_per_date(versions: DataFrame) -> DataFrame:
    """Return the latest version of each order within each ingestion date."""
    return keep_latest(versions, DAILY_ORDER_KEY, version_ranking(versions))


def _descending(order_by: ColumnNames) -> list[Column]:
    return [F.desc_nulls_last(name) for name in names(order_by)]


def _latest_first_window(key: ColumnNames, order_by: ColumnNames) -> WindowSpec:
    return Window.partitionBy(*hash_prefixed_key(key)).orderBy(*_descending(order_by))
