"""Tables that are updated incrementally, batch by batch, instead of being rebuilt.

Batch and streaming jobs share these classes. `apply` writes one new table version from the earlier
versions. A version becomes visible only once it is complete, so retrying after a failure does not
double count.

A batch scans the stored rows in place, and only its own keys are shuffled and rewritten. The order
tables take a `ranking` of versions; pass `CONTENT_RANKING` for rows without arrival numbers.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from orderlake.functions.columns import ColumnNames, names, record
from orderlake.functions.numbers import to_money, total
from orderlake.functions.order_rules import is_completed
from orderlake.operators.history import (
    EFFECTIVE_DATE,
    OPENS_VERSION,
    latest_update_per_key,
    with_validity_intervals,
)
from orderlake.operators.latest import ARRIVAL_RANKING
from orderlake.operators.marts import region_sort_key, revenue_metrics, sales
from orderlake.plans.gold import CUSTOMER_SUMMARY, DAILY_REVENUE
from orderlake.schemas import (
    DATE,
    BOOLEAN,
    MONEY,
    DOUBLE,
    ORDER_FEED,
    SILVER_ORDERS,
    STRING,
    TIMESTAMP,
    VALIDITY,
    LONG,
    make_fields,
    select_fields,
)
from orderlake.sources.keyed_table import PREVIOUS, KeyedTable, Version

# Status of a current order relative to the table's seed data.
KEPT = "KEPT"
INSERTED = "INSERTED"
UPDATED = "UPDATED"


class IncrementalTable(ABC):
    """Base class that merges batches with the `inputs` columns into a stored `table`."""

    table: KeyedTable
    inputs: list[str]

    def apply(self, batch_df: DataFrame) -> None:
        """Merge the rows of a batch job into the table."""
        last_version = self.table.last_version()
        self.write_version(
            batch_df.select(*self.inputs),
            last_version._replace(number=last_version.number + 1),
        )

    def apply_once(self, batch_df: DataFrame, stream_id: str, batch_id: int) -> None:
        """Merge a micro-batch idempotently, skipping it if it has already been applied.

        Only one stream may ever write to a table. Any other, such as a stream that has lost its
        checkpoint, would replay the same rows.
        """
        last_version = self.table.last_version()
        if last_version.stream not in (None, stream_id):
            raise ValueError(
                f"{self.table.path} is fed by stream {last_version.stream}, not by {stream_id}"
            )
        if batch_id > last_version.batch:
            self.write_version(
                batch_df.select(*self.inputs),
                Version(last_version.number + 1, stream_id, batch_id),
            )

    def read(self) -> DataFrame:
        return self.table.read()

    @abstractmethod
    def write_version(self, batch_df: DataFrame, version: Version) -> None:
        """Write `version` from `batch_df` and the previous version. `table` must be written last."""


class CurrentOrders(IncrementalTable):
    """One row per order, updated only by a clean row that ranks strictly higher.

    The columns in `without` are excluded unless the ranking needs them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ranking: Sequence[str] = ARRIVAL_RANKING,
        without: Sequence[str] = (),
    ):
        self.ranking = ranking
        self.inputs = ["order_id", *_get_columns_in_ranking_order(ranking, without)]
        schema = StructType(
            [*select_fields(SILVER_ORDERS, *self.inputs), *make_fields(action=STRING)]
        )
        self.table = KeyedTable(spark, path, schema, "order_id")

    def seed(self, silver: DataFrame) -> None:
        """Initialize the table with the latest version of each silver order."""
        if self.table.last_version().number >= 0:
            raise ValueError(f"{self.table.path} already holds orders")
        self.table.replace(
            Version(0), self._latest(silver).withColumn("action", F.lit(KEPT))
        )

    def write_version(self, batch_df: DataFrame, version: Version) -> None:
        previous = F.col(PREVIOUS)
        stored_rank = record(**{name: previous[name] for name in self.ranking})
        was_seeded = previous["action"].isin(KEPT, UPDATED)
        changes = (
            self.table.with_previous(version.number - 1, self._latest(batch_df))
            .where(previous.isNull() | (F.struct(*self.ranking) > stored_rank))
            .withColumn("action", F.when(was_seeded, UPDATED).otherwise(INSERTED))
        )
        self.table.upsert(version, changes)

    def signed_changes(self, version: Version) -> DataFrame:
        """Return the changelog for `version`: added rows have `sign` 1, replaced rows have -1."""
        columns = self.table.schema.names
        is_added = F.col("sign") == 1
        old_columns = {f"_old_{name}": F.col(PREVIOUS)[name] for name in columns}
        changes = self.table.changes(version.number).withColumns(old_columns)
        # Every stored order has an action, so a null old action means there is no row to retract.
        signs = F.when(F.isnull("_old_action"), F.lit([1])).otherwise(F.lit([1, -1]))
        output_columns = (
            F.when(is_added, F.col(name)).otherwise(F.col(f"_old_{name}")).alias(name)
            for name in columns
        )
        return changes.withColumn("sign", F.explode(signs)).select(
            *output_columns, "sign"
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        latest = F.max(F.struct(*self.inputs[1:])).alias("latest")
        return (
            self.table.by_group(df).agg(latest).select("*", "latest.*").drop("latest")
        )


class OrderActivity(IncrementalTable):
    """The latest version of each order, with its clean row count and first ingestion time."""

    def __init__(
        self, spark: SparkSession, path: str, ranking: Sequence[str] = ARRIVAL_RANKING
    ):
        self._content = _get_columns_in_ranking_order(ranking)
        self.inputs = list(
            dict.fromkeys(["order_id", *self._content, "_ingestion_timestamp"])
        )
        order_fields = select_fields(SILVER_ORDERS, "order_id", *self._content)
        schema = StructType(
            [*order_fields, *make_fields(rows_seen=LONG, first_loaded=TIMESTAMP)]
        )
        self.table = KeyedTable(spark, path, schema, "order_id")

    def write_version(self, batch_df: DataFrame, version: Version) -> None:
        previous = F.col(PREVIOUS)
        stored_order = F.when(
            previous.isNotNull(), record(**{c: previous[c] for c in self._content})
        )
        batch_activity = self.table.by_group(batch_df).agg(
            F.max(F.struct(*self._content)).alias("latest"),
            F.count("*").alias("rows_seen"),
            F.min("_ingestion_timestamp").alias("first_loaded"),
        )
        merged = self.table.with_previous(
            version.number - 1, batch_activity
        ).withColumns(
            {
                "latest": F.greatest("latest", stored_order),
                "rows_seen": _add_to_previous("rows_seen"),
                "first_loaded": F.least("first_loaded", previous["first_loaded"]),
            }
        )
        self.table.upsert(version, merged.select("*", "latest.*").drop(PREVIOUS))


class DailyRevenue(IncrementalTable):
    """Daily revenue by region, maintained from silver or clean rows.

    When an order changes, its new version is added to one group and its old version is retracted
    from another, so a batch does not have to re-aggregate historical sales.
    """

    _SCHEMA = StructType(
        make_fields(
            order_date=DATE,
            region=STRING,
            total_revenue=DOUBLE,
            total_orders=LONG,
            avg_order_value=DOUBLE,
            revenue=MONEY,
        )
    )

    def __init__(
        self, spark: SparkSession, path: str, ranking: Sequence[str] = ARRIVAL_RANKING
    ):
        unused_columns = ["customer_id", "product_id"]
        self.orders = CurrentOrders(
            spark, f"{path}/orders", ranking, without=unused_columns
        )
        self.inputs = self.orders.inputs
        self.table = KeyedTable(
            spark, f"{path}/{DAILY_REVENUE}", self._SCHEMA, ["order_date", "region"]
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("revenue")

    def write_version(self, batch_df: DataFrame, version: Version) -> None:
        self.orders.write_version(batch_df, version)
        group_keys, sign = self.table.key, F.col("sign")
        stored_totals = self.table.read(version.number - 1).select(
            *group_keys, "revenue", "total_orders"
        )
        changes = sales(self.orders.signed_changes(version))
        totals = (
            self.table.by_group(
                stored_totals.union(
                    changes.select(*group_keys, F.col("revenue") * sign, sign)
                )
            )
            .agg(
                F.sum("revenue").alias("revenue"),
                F.sum("total_orders").alias("total_orders"),
            )
            .where(F.col("total_orders") > 0)
        )
        passthrough_columns = [
            name for name in totals.columns if name != "total_orders"
        ]
        self.table.replace(
            version, totals.select(*passthrough_columns, *revenue_metrics())
        )


class CustomerSummary(IncrementalTable):
    """Lifetime metrics per customer, maintained from silver or clean rows.

    Sums and counts are updated from signed changes. First and last order dates cannot be retracted
    that way, so each customer row stores them per day, and changed days are recomputed from
    `moments` (order counts per timestamp). That table is bucketed by customer and day to avoid skew
    from high-volume customers such as marketplaces.
    """

    _MOMENTS = StructType(
        make_fields(customer_id=STRING, day=DATE, order_date=TIMESTAMP, orders=LONG)
    )
    _WORKING = make_fields(
        revenue=MONEY,
        regions=MapType(StructType(make_fields(region=STRING)), LONG),
        days=ArrayType(
            StructType(make_fields(day=DATE, first=TIMESTAMP, last=TIMESTAMP))
        ),
    )
    _PUBLISHED = make_fields(
        customer_id=STRING,
        total_lifetime_revenue=DOUBLE,
        total_orders=LONG,
        completed_orders=LONG,
        first_order_date=TIMESTAMP,
        last_order_date=TIMESTAMP,
        favourite_region=STRING,
    )

    def __init__(
        self, spark: SparkSession, path: str, ranking: Sequence[str] = ARRIVAL_RANKING
    ):
        self.orders = CurrentOrders(
            spark, f"{path}/orders", ranking, without=["product_id"]
        )
        self.inputs = self.orders.inputs
        group_keys = ["customer_id", "day"]
        self.moments = KeyedTable(
            spark,
            f"{path}/moments",
            self._MOMENTS,
            [*group_keys, "order_date"],
            group=group_keys,
        )
        schema = StructType([*self._PUBLISHED, *self._WORKING])
        self.table = KeyedTable(
            spark, f"{path}/{CUSTOMER_SUMMARY}", schema, "customer_id"
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*(field.name for field in self._PUBLISHED))

    def write_version(self, batch_df: DataFrame, version: Version) -> None:
        self.orders.write_version(batch_df, version)
        signed_changes = self.orders.signed_changes(version)
        sign = F.col("sign")
        region_deltas = signed_changes.groupBy("customer_id", "region").agg(
            F.sum(F.when(is_completed(), to_money("order_amount") * sign)).alias(
                "revenue"
            ),
            F.sum(sign).alias("orders"),
            F.sum(F.when(is_completed(), sign)).alias("completed"),
        )
        entries = region_deltas.unionByName(
            self._redo_days(signed_changes, version), allowMissingColumns=True
        )
        region_entry = F.when(
            F.col("orders") != 0, F.struct(F.struct("region"), "orders")
        )
        changes = self.table.by_group(entries).agg(
            total("revenue").alias("revenue"),
            total("orders").alias("total_orders"),
            total("completed").alias("completed_orders"),
            F.map_from_entries(F.collect_list(region_entry)).alias("regions"),
            F.collect_list("span").alias("days"),
        )
        merged = self._merge(self.table.with_previous(version.number - 1, changes))
        self.table.upsert(version, merged, delete_where=F.col("total_orders") == 0)

    def _redo_days(self, signed_changes: DataFrame, version: Version) -> DataFrame:
        """Update `moments` and return the `span` of each changed day, including days now empty."""
        dated_changes = signed_changes.withColumn("day", F.to_date("order_date")).where(
            F.col("day").isNotNull()
        )
        deltas = dated_changes.groupBy(*self.moments.key).agg(
            F.sum("sign").alias("orders")
        )
        counts = self.moments.with_previous(
            version.number - 1, deltas.where(F.col("orders") != 0)
        )
        counts = counts.withColumn("orders", _add_to_previous("orders")).drop(PREVIOUS)
        self.moments.upsert(version, counts, delete_where=F.col("orders") == 0)

        changed_counts = self.moments.changes(version.number)
        affected_rows = self.moments.rows_of(
            version.number, changed_counts, with_deleted=True
        )
        active_timestamp = F.when(F.col("orders") != 0, F.col("order_date"))
        span = record(
            day=F.col("day"),
            first=F.min(active_timestamp),
            last=F.max(active_timestamp),
        )
        return (
            affected_rows.groupBy(*self.moments.group)
            .agg(span.alias("span"))
            .drop("day")
        )

    @staticmethod
    def _merge(changes: DataFrame) -> DataFrame:
        previous = F.col(PREVIOUS)
        region_counts = F.map_zip_with(
            "regions",
            previous["regions"],
            lambda _, a, b: F.zeroifnull(a) + F.zeroifnull(b),
        )
        unchanged_days = F.filter(
            previous["days"],
            lambda span: ~F.exists(
                "days", lambda new_span: new_span["day"] == span["day"]
            ),
        )
        nonempty_days = F.filter("days", lambda span: span["first"].isNotNull())
        region_sort_keys = F.transform(
            F.map_entries("regions"),
            lambda entry: region_sort_key(entry["key"]["region"], entry["value"]),
        )
        state_columns = {
            **{
                name: _add_to_previous(name)
                for name in ("revenue", "total_orders", "completed_orders")
            },
            "regions": F.map_filter(
                F.coalesce(region_counts, "regions"), lambda _, count: count > 0
            ),
            "days": F.coalesce(F.concat(unchanged_days, nonempty_days), nonempty_days),
        }
        output_columns = {
            "total_lifetime_revenue": F.col("revenue").cast("double"),
            "first_order_date": F.array_min("days.first"),
            "last_order_date": F.array_max("days.last"),
            "favourite_region": F.array_min(region_sort_keys)["region"],
        }
        return (
            changes.withColumns(state_columns)
            .withColumns(output_columns)
            .drop(PREVIOUS)
        )


class AttributeHistory(IncrementalTable):
    """An SCD Type 2 history built from updates (seq, effective_date and `record_schema` columns).

    The latest update per key and day is stored even if it does not open a version, because it may
    do so after a backdated update arrives. Versions are recomputed for every key in a batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        record_schema: StructType,
        key: ColumnNames,
        tracked: Sequence[str],
    ):
        self.record = record_schema
        self.key = names(key)
        self.tracked = tracked
        self.inputs = [*record_schema.names, EFFECTIVE_DATE, "seq"]
        schema = StructType(
            [
                *record_schema,
                *VALIDITY,
                *make_fields(seq=LONG, **{OPENS_VERSION: BOOLEAN}),
            ]
        )
        self.table = KeyedTable(
            spark, path, schema, [*self.key, "valid_from"], group=key
        )

    def read(self) -> DataFrame:
        versions = self.table.read().where(F.col(OPENS_VERSION))
        return versions.select(*self.record.names, *VALIDITY.names)

    def write_version(self, batch_df: DataFrame, version: Version) -> None:
        stored_rows = self.table.rows_of(version.number - 1, batch_df)
        stored_updates = stored_rows.withColumnRenamed(
            "valid_from", EFFECTIVE_DATE
        ).select(*self.inputs)
        latest_updates = latest_update_per_key(
            batch_df.unionByName(stored_updates), [*self.key, EFFECTIVE_DATE]
        )
        history = with_validity_intervals(
            latest_updates, EFFECTIVE_DATE, self.key, self.tracked
        )
        self.table.upsert(version, history)


def _add_to_previous(name: str) -> Column:
    """Add a column's batch value to its stored value, treating a missing stored value as zero."""
    return F.col(name) + F.zeroifnull(F.col(PREVIOUS)[name])


def _get_columns_in_ranking_order(
    ranking: Sequence[str], without: Sequence[str] = ()
) -> list[str]:
    """Return the non-key order columns, `ranking` first, so a struct of them sorts by rank."""
    excluded = {"order_id", *ranking, *without}
    return [
        *ranking,
        *(c for c in [*ORDER_FEED.names, "_dq_amount_valid"] if c not in excluded),
    ]
