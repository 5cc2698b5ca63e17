"""SCD Type 2 operators: classify updates, merge them into a dimension, and rebuild its history.

Tracked columns are compared with exact, null-safe equality. Updates are deduplicated by key and day
before any per-key window, so the number of days bounds the window size even for a hot key.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderlake.functions.columns import (
    ColumnNames,
    any_null,
    any_of,
    hash_prefixed_key,
    names,
    record,
)
from orderlake.functions.dates import date_literal, timestamp_literal
from orderlake.operators.joins import lookup_join
from orderlake.operators.latest import keep_latest, keep_latest_per_day
from orderlake.schemas import INGESTION_DATE, VALIDITY
from orderlake.sources.scratch import materialize

# Sentinel `valid_to` for an open-ended version.
OPEN_END = date(9999, 12, 31)

CHANGE_TYPE = "_change_type"
EFFECTIVE_DATE = "effective_date"
OPENS_VERSION = "_opens_version"
UPDATED_AT = "_scd_updated_at"
IS_INFERRED = "is_inferred"

# The values of `CHANGE_TYPE`. A change is refused if it predates the version it would close.
NEW = "NEW"
CHANGED = "CHANGED"
UNCHANGED = "UNCHANGED"
REMOVED = "REMOVED"
REFUSED = "REFUSED"


def is_open_ended() -> Column:
    return F.col("valid_to") == date_literal(OPEN_END)


def latest_update_per_key(
    updates: DataFrame, key: ColumnNames, order_by: ColumnNames | None = None
) -> DataFrame:
    """Return the latest update per key by the `order_by` columns, dropping null keys."""
    return keep_latest(
        updates.where(~any_null(key)), key, order_by or _arrival_order(updates)
    )


def latest_update_per_key_and_day(
    updates: DataFrame, key: ColumnNames, order_by: ColumnNames | None = None
) -> DataFrame:
    """Return the latest update per key and effective date, dropping rows where either is null."""
    valid_updates = updates.where(~any_null([*names(key), EFFECTIVE_DATE]))
    return keep_latest_per_day(
        valid_updates, key, EFFECTIVE_DATE, order_by or _arrival_order(updates)
    )


def classify_updates(
    dimension: DataFrame,
    updates: DataFrame,
    key: ColumnNames,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Classify updates by comparing them with the current dimension rows for their keys.

    Adds `CHANGE_TYPE` (NEW, CHANGED or UNCHANGED), a `<column>_changed` flag per tracked column,
    and `current_since`, the latest `valid_from` among current rows. In a corrupt history a key may
    have several current rows; an update matches them all if it equals both their min and their max.
    """
    # Wrap each column in a struct so that min, max and comparisons treat null as a regular value.
    structs = {name: F.struct(name) for name in tracked_cols}
    current = (
        dimension.where("is_current")
        .groupBy(*names(key))
        .agg(
            F.max("valid_from").alias("current_since"),
            F.struct(
                *(F.min(struct).alias(name) for name, struct in structs.items())
            ).alias("_least"),
            F.struct(
                *(F.max(struct).alias(name) for name, struct in structs.items())
            ).alias("_greatest"),
        )
    )
    has_current = F.col("current_since").isNotNull()
    min_values = F.col("_least")
    max_values = F.col("_greatest")
    change_flags = {
        f"{name}_changed": has_current
        & ((min_values[name] != struct) | (max_values[name] != struct))
        for name, struct in structs.items()
    }
    change_type = (
        F.when(~has_current, NEW)
        .when(any_of(change_flags.values()), CHANGED)
        .otherwise(UNCHANGED)
    )
    joined = updates.join(current, names(key), "left")
    return joined.withColumns({CHANGE_TYPE: change_type, **change_flags}).drop(
        "_least", "_greatest"
    )


def plan_changes(
    dimension: DataFrame,
    updates: DataFrame,
    key: ColumnNames,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build a change plan equivalent to merging the updates in effective date order.

    `updates` must have one row per key and `EFFECTIVE_DATE`. No loop over the dates is needed:
    after an update that does not predate the current version, the key's state equals that update
    whether or not it changed anything, so the next update only has to be compared with it.

    Adds `CHANGE_TYPE`, the validity columns for each accepted update's version, and
    `closes_stored`, which flags the first accepted update per key.
    """
    key_window = Window.partitionBy(*names(key)).orderBy(EFFECTIVE_DATE)
    effective_date = F.col(EFFECTIVE_DATE)
    values = F.struct(*tracked_cols)
    previous_values = F.col("_before")
    change_type = F.col(CHANGE_TYPE)
    is_backdated = F.coalesce(effective_date < F.col("current_since"), F.lit(False))
    sequential_change_type = (
        F.when(is_backdated & (change_type == CHANGED), REFUSED)
        .when(previous_values.isNull(), change_type)
        .when(previous_values == values, UNCHANGED)
        .otherwise(CHANGED)
    )
    is_accepted = change_type.isin(NEW, CHANGED)
    classified = (
        classify_updates(dimension, updates, key, tracked_cols)
        .withColumn("_before", F.lag(F.when(~is_backdated, values)).over(key_window))
        .withColumn(CHANGE_TYPE, sequential_change_type)
        .withColumn(OPENS_VERSION, is_accepted)
        .withColumn(
            "closes_stored",
            is_accepted & (F.count_if(is_accepted).over(key_window) == 1),
        )
    )
    with_validity = _with_intervals(classified, EFFECTIVE_DATE, key_window)
    passthrough_cols = [name for name in updates.columns if name not in VALIDITY.names]
    return with_validity.select(
        *passthrough_cols, CHANGE_TYPE, *VALIDITY.names, "closes_stored"
    )


def plan_removals(
    dimension: DataFrame,
    active_keys: DataFrame,
    key: ColumnNames,
    effective_date: date | str,
) -> DataFrame:
    """Plan to close, on `effective_date`, the current rows of keys missing from `active_keys`."""
    can_close = F.max("valid_from") <= date_literal(effective_date)
    candidates = (
        dimension.where("is_current")
        .groupBy(*names(key))
        .agg(
            date_literal(effective_date).alias(EFFECTIVE_DATE),
            F.when(can_close, REMOVED).otherwise(REFUSED).alias(CHANGE_TYPE),
            can_close.alias("closes_stored"),
        )
    )
    return candidates.join(active_keys, names(key), "anti")


def find_missed_changes(
    dimension: DataFrame,
    updates: DataFrame,
    export: DataFrame,
    key: ColumnNames,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Reconcile a full `export` against the dimension and its updates, returning mismatched keys.

    A key's known state is its latest update, falling back to its latest current row. `finding` is
    NEW for a key only in the export, REMOVED for one missing from it, and CHANGED for one whose
    tracked values differ. Each tracked column appears with a `known_` and an `exported_` prefix.
    """

    def to_ranked_records(df: DataFrame, side: str, *rank_exprs: Column) -> DataFrame:
        values = {name: F.col(name) for name in tracked_cols}
        ranked_record = record(rank=F.array(*rank_exprs).cast("array<long>"), **values)
        return df.where(~any_null(key)).select(*names(key), ranked_record.alias(side))

    existing = to_ranked_records(
        dimension.where("is_current"), "known", F.lit(0), F.unix_date("valid_from")
    )
    combined = existing.union(
        to_ranked_records(updates, "known", F.lit(1), F.col("seq"))
    ).unionByName(
        to_ranked_records(export, "exported", F.col("seq")), allowMissingColumns=True
    )
    sides = ("known", "exported")
    latest = combined.groupBy(*hash_prefixed_key(key)).agg(
        *(F.max(side).alias(side) for side in sides)
    )
    known, exported = (F.col(side).dropFields("rank") for side in sides)
    finding = (
        F.when(known.isNull(), NEW).when(exported.isNull(), REMOVED).otherwise(CHANGED)
    )
    return latest.where(~known.eqNullSafe(exported)).select(
        *names(key),
        finding.alias("finding"),
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for name in tracked_cols
            for side in sides
        ),
    )


def apply_changes(
    dimension: DataFrame,
    change_plan: DataFrame,
    key: ColumnNames,
    run_time: datetime | str,
) -> DataFrame:
    """Apply `change_plan`, which should be materialized, and return the full dimension.

    Only current rows can be closed, so historical rows pass through without a shuffle. Closed and
    inserted rows get `run_time` as their `UPDATED_AT`.
    """
    run_timestamp = timestamp_literal(run_time)
    if UPDATED_AT not in dimension.columns:
        dimension = dimension.withColumn(UPDATED_AT, F.lit(None).cast("timestamp_ntz"))

    end_date = F.col("_end")
    end_dates = change_plan.where("closes_stored").select(
        *names(key), F.col(EFFECTIVE_DATE).alias("_end")
    )
    previously_current = lookup_join(
        dimension.where("is_current"), end_dates, key, "left"
    ).withColumns(
        {
            "valid_to": F.coalesce(end_date, "valid_to"),
            "is_current": end_date.isNull(),
            UPDATED_AT: F.when(end_date.isNull(), F.col(UPDATED_AT)).otherwise(
                run_timestamp
            ),
        }
    )
    inserts = change_plan.where(F.col(CHANGE_TYPE).isin(NEW, CHANGED))
    inserts = inserts.withColumns(
        {UPDATED_AT: run_timestamp, IS_INFERRED: F.lit(False)}
    )
    return (
        dimension.where(~F.col("is_current").eqNullSafe(True))
        .unionByName(previously_current, allowMissingColumns=True)
        .unionByName(inserts, allowMissingColumns=True)
        .select(*dimension.columns)
    )


def merge_batch(
    dimension: DataFrame,
    updates: DataFrame,
    key: ColumnNames,
    tracked_cols: Sequence[str],
    effective_date: date | str,
    run_time: datetime | str,
    order_by: ColumnNames | None = None,
) -> DataFrame:
    """Merge a batch of updates with a single effective date and return the full dimension.

    The batch is incremental: keys missing from it stay current.
    """
    batch = as_single_batch(updates, key, effective_date, order_by)
    change_plan = materialize(plan_changes(dimension, batch, key, tracked_cols))
    return apply_changes(dimension, change_plan, key, run_time)


def as_single_batch(
    updates: DataFrame,
    key: ColumnNames,
    effective_date: date | str,
    order_by: ColumnNames | None = None,
) -> DataFrame:
    """Return the latest update per key, with `EFFECTIVE_DATE` set to `effective_date`."""
    batch_date = date_literal(effective_date)
    return latest_update_per_key(updates, key, order_by).withColumn(
        EFFECTIVE_DATE, batch_date
    )


def with_validity_intervals(
    records: DataFrame, date_col: str, key: ColumnNames, tracked_cols: Sequence[str]
) -> DataFrame:
    """Flag the records that open a new version. Expects one record per key and `date_col`.

    `OPENS_VERSION` is true for a key's first record and for those that change a tracked value.
    These rows get their `valid_from` and `valid_to`, and the last one is marked `is_current`.
    """
    key_window = Window.partitionBy(*names(key)).orderBy(date_col)
    values = F.struct(*tracked_cols)
    opens_version = ~values.eqNullSafe(F.lag(values).over(key_window))
    return _with_intervals(
        records.withColumn(OPENS_VERSION, opens_version), date_col, key_window
    )


def build_versions(
    records: DataFrame,
    date_col: str,
    key: ColumnNames,
    tracked_cols: Sequence[str],
    attribute_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Build a gap-free SCD Type 2 history from one record per key and `date_col`.

    A version takes its `attribute_cols` (by default `tracked_cols`) from the record that opened it.
    """
    versions = with_validity_intervals(records, date_col, key, tracked_cols).where(
        F.col(OPENS_VERSION)
    )
    return versions.select(
        *names(key), *(attribute_cols or tracked_cols), *VALIDITY.names
    )


def merge_backdated_updates(
    dimension: DataFrame,
    updates: DataFrame,
    key: ColumnNames,
    tracked_cols: Sequence[str],
    order_by: ColumnNames | None = None,
) -> DataFrame:
    """Rebuild the history with each update applied at its effective date, however far back.

    An update overrides an existing version that starts on the same day. Existing end dates are
    only used to break ties.
    """
    existing = dimension.select(
        *names(key),
        *tracked_cols,
        F.col("valid_from").alias(EFFECTIVE_DATE),
        "valid_to",
    )
    records = existing.unionByName(
        updates.withColumn("_is_update", F.lit(True)), allowMissingColumns=True
    )
    precedence = [
        "_is_update",
        *names(order_by or _arrival_order(updates)),
        "valid_to",
        *tracked_cols,
    ]
    daily_records = latest_update_per_key_and_day(records, key, precedence)
    return build_versions(daily_records, EFFECTIVE_DATE, key, tracked_cols)


def with_inferred_members(
    dimension: DataFrame,
    facts: DataFrame,
    event_time_col: str,
    key: ColumnNames,
    load_date_col: str = INGESTION_DATE,
) -> DataFrame:
    """Add an inferred member to the dimension for each key with early-arriving facts.

    The placeholder has `is_inferred` set and null attributes. It is valid from the key's first fact
    until its first version, or stays current if there is none, so that the next update closes it.
    A fact is dated by `load_date_col` if its `event_time_col` is null or later than the load date.
    """
    first_fact_date = F.min(
        F.least(F.to_date(event_time_col), F.to_date(load_date_col))
    )
    first_facts = facts.groupBy(*names(key)).agg(first_fact_date.alias("valid_from"))
    first_versions = dimension.groupBy(*names(key)).agg(
        F.min("valid_from").alias("_known_since")
    )
    placeholders = (
        first_facts.dropna()
        .join(first_versions, names(key), "left")
        .select(
            *names(key),
            "valid_from",
            F.coalesce("_known_since", date_literal(OPEN_END)).alias("valid_to"),
            F.col("_known_since").isNull().alias("is_current"),
            F.lit(True).alias(IS_INFERRED),
        )
        .where(F.col("valid_from") < F.col("valid_to"))
    )
    combined = dimension.unionByName(placeholders, allowMissingColumns=True)
    return combined.fillna({IS_INFERRED: False})


def _with_intervals(df: DataFrame, date_col: str, key_window: WindowSpec) -> DataFrame:
    """Add validity columns spanning from `date_col` to the key's next row with `OPENS_VERSION`."""
    next_start = F.expr(
        f"lead(if({OPENS_VERSION}, `{date_col}`, NULL)) IGNORE NULLS"
    ).over(key_window)
    validity = {
        "valid_from": F.col(date_col),
        "valid_to": F.coalesce("_next_start", date_literal(OPEN_END)),
        "is_current": F.col(OPENS_VERSION) & F.col("_next_start").isNull(),
    }
    return (
        df.withColumn("_next_start", next_start)
        .withColumns(validity)
        .drop("_next_start")
    )


def _arrival_order(updates: DataFrame) -> list[str]:
    """Return the sort columns: `seq` if present, otherwise all columns for deterministic reruns."""
    return ["seq"] if "seq" in updates.columns else updates.columns
