"""SCD Type 2 operators: point-in-time snapshots, as-of joins, history audit and repair.

None of these assume a valid history. When versions overlap, the one with the greatest
(valid_from, valid_to, attributes) takes precedence. Per-key windows run after the rows are reduced
to one per day, so window size is bounded by the number of dates, not by the key's row count.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import ColumnNames, names, record
from orderlake.functions.dates import date_literal, month_index
from orderlake.functions.numbers import total
from orderlake.operators.history import OPEN_END, is_open_ended
from orderlake.operators.latest import keep_latest, keep_latest_per_day
from orderlake.operators.skew import SALT, HotKeys
from orderlake.sources.scratch import materialize

# A struct of valid_from, valid_to and the attributes; null when no version is in effect.
VERSION = "version"

_DAY = "_day"

# Blocks of 2^21 days are the longest that fit between the years 1 and 9999.
_LONGEST_BLOCK = 21


def current_versions(
    dimension: DataFrame, key: ColumnNames, attributes: Sequence[str]
) -> DataFrame:
    """Return at most one current row per key, so joins to the result cannot fan out."""
    current = dimension.where("is_current")
    return keep_latest(current, key, ["valid_from", "valid_to", *attributes])


def snapshot_as_of(
    dimension: DataFrame,
    as_of_date: date | str,
    key: ColumnNames,
    attributes: Sequence[str],
) -> DataFrame:
    """Return each key's version on `as_of_date`. `covering_rows` > 1 indicates an overlap."""
    as_of = date_literal(as_of_date)
    return (
        dimension.where((F.col("valid_from") <= as_of) & (F.col("valid_to") > as_of))
        .groupBy(*names(key))
        .agg(
            F.max(_version_struct(attributes)).alias(VERSION),
            F.count("*").alias("covering_rows"),
        )
        .select(
            *names(key),
            *(
                F.col(VERSION)[name].alias(name)
                for name in [*attributes, "valid_from", "valid_to"]
            ),
            "covering_rows",
        )
    )


def version_boundaries(
    dimension: DataFrame, key: ColumnNames, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per key and date on which the effective `VERSION` may change or become null.

    A version takes effect on its start date. When it ends, an overlapping version may apply again.
    To find it, overlapping versions are split into aligned blocks of 1, 2, 4, ... days, and each
    end date is looked up in the 22 blocks that contain it. The cost is linear in the number of
    overlapping versions regardless of nesting, and a valid history has none.
    """
    key_window = Window.partitionBy(*names(key)).orderBy("valid_from")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("valid_from")
    end = F.col("valid_to")
    next_start = F.col("_next_start")
    window_columns = {
        "_next_start": F.coalesce(
            F.lead(start).over(key_window), date_literal(OPEN_END)
        ),
        "_reach": F.max(end).over(preceding_window),
    }

    def build_entry(
        day: Column | None, is_candidate: bool, block: Column | None = None
    ) -> Column:
        """Build a candidate version entry, or a lookup entry, for a `day` or `block`."""
        return record(
            _day=F.lit(day),
            _offers=F.lit(is_candidate),
            _block=F.lit(block).cast("long"),
        )

    def build_block_entries(level: Column) -> Column:
        def get_block_index(day: Column) -> Column:
            return F.call_function("shiftright", day.cast("long"), level)

        first = -get_block_index(-F.unix_date(start))
        stop = get_block_index(F.unix_date(end))
        return F.array(
            F.when(
                (first < stop) & (first % 2 != 0),
                build_entry(None, True, first * 32 + level),
            ),
            F.when(
                (first < stop) & (stop % 2 != 0),
                build_entry(None, True, (stop - 1) * 32 + level),
            ),
            F.when(~is_open_ended(), build_entry(end, False, stop * 32 + level)),
        )

    has_overlap = (end > next_start) | (F.col("_reach") > start)
    overlap_entries = F.flatten(
        F.transform(F.sequence(F.lit(0), F.lit(_LONGEST_BLOCK)), build_block_entries)
    )
    gap_entries = F.array(F.when(end < next_start, build_entry(end, False)))
    entries = F.concat(
        F.array(build_entry(start, True)),
        F.when(has_overlap, overlap_entries).otherwise(gap_entries),
    )
    block_version = F.max(VERSION).over(Window.partitionBy(*names(key), "_block"))
    return (
        _deduplicate_by_valid_from(dimension, key, attributes)
        .withColumns(window_columns)
        .select(
            *names(key), _version_struct(attributes).alias(VERSION), F.inline(entries)
        )
        .where(F.col("_offers").isNotNull())
        .withColumn(VERSION, F.when(F.col("_offers"), F.col(VERSION)))
        .withColumn(
            VERSION,
            F.when(F.col("_block").isNull(), F.col(VERSION)).otherwise(block_version),
        )
        .where(F.col(_DAY).isNotNull())
        .groupBy(*names(key), _DAY)
        .agg(F.max(VERSION).alias(VERSION))
    )


def with_version(
    df: DataFrame, date_col: str, boundaries: DataFrame, key: ColumnNames
) -> DataFrame:
    """Add the `VERSION` in effect on each row's `date_col`, using `version_boundaries` output.

    The rows are unioned with the boundaries, and the latest boundary is forward-filled. This avoids
    a range join, which would compare every row with every version of its key. All rows for a key
    go to one task, so hot keys must be aggregated or salted first.
    """
    # Materialize the boundaries, or they get too few tasks next to the much larger `df`.
    boundary_rows = materialize(boundaries).select(
        *names(key), F.col(_DAY).alias(date_col), F.struct(VERSION).alias("_change")
    )
    is_input_row = F.col("_change").isNull()
    running_window = (
        Window.partitionBy(*names(key))
        .orderBy(date_col, is_input_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn(
            VERSION, F.last("_change", ignorenulls=True).over(running_window)[VERSION]
        )
        .where(is_input_row)
        .withColumn(
            VERSION,
            F.when(F.col(VERSION)["valid_to"] > F.col(date_col), F.col(VERSION)),
        )
        .drop("_change")
    )


def as_of_join(
    facts: DataFrame,
    timestamp_col: str,
    dimension: DataFrame,
    key: ColumnNames,
    attributes: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return each fact once, joined to the version in effect on the date of its `timestamp_col`.

    Adds `matched`, the attributes and `valid_from`. Hot keys are salted. If `facts` is expensive
    to compute, pass the `hot_keys` of its source table.
    """
    hot_keys = HotKeys.find(facts, key) if hot_keys is None else hot_keys
    salted_facts = hot_keys.spread(facts).withColumn(_DAY, F.to_date(timestamp_col))
    boundaries = hot_keys.replicate(version_boundaries(dimension, key, attributes))
    return with_version(salted_facts, _DAY, boundaries, [*names(key), SALT]).select(
        *facts.columns,
        F.col(VERSION).isNotNull().alias("matched"),
        *(F.col(VERSION)[name].alias(name) for name in [*attributes, "valid_from"]),
    )


def repair_history(
    dimension: DataFrame, key: ColumnNames, tracked: Sequence[str]
) -> DataFrame:
    """Remove duplicates, overlaps and no-op versions from the history. Gaps are preserved."""
    key_window = Window.partitionBy(*names(key)).orderBy(_DAY)
    version, values = F.col(VERSION), F.col("_values")
    tracked_values = F.when(
        version.isNotNull(), version.dropFields("valid_from", "valid_to")
    )
    return (
        version_boundaries(dimension, key, tracked)
        .withColumn("_values", tracked_values)
        .withColumn("_continues", values.eqNullSafe(F.lag(values).over(key_window)))
        .where(~F.col("_continues"))
        .withColumn(
            "valid_to",
            F.coalesce(F.lead(_DAY).over(key_window), date_literal(OPEN_END)),
        )
        .where(values.isNotNull())
        .select(*names(key), "_values.*", F.col(_DAY).alias("valid_from"), "valid_to")
        .withColumn("is_current", is_open_ended())
    )


def change_log(
    dimension: DataFrame, key: ColumnNames, tracked: Sequence[str]
) -> DataFrame:
    """Return one row for each tracked value that differs from the key's previous version."""
    key_window = Window.partitionBy(*names(key)).orderBy("valid_from")
    previous = F.col("_before")
    comparisons = [
        record(
            column_name=F.lit(name),
            old_value=previous[name].cast("string"),
            new_value=F.col(name).cast("string"),
        )
        for name in tracked
    ]
    return (
        _deduplicate_by_valid_from(dimension, key, tracked)
        .withColumn("_before", F.lag(_version_struct(tracked)).over(key_window))
        .where(previous.isNotNull())
        .select(
            *names(key),
            F.col("valid_from").alias("changed_on"),
            F.inline(F.array(*comparisons)),
            F.datediff("valid_from", previous["valid_from"]).alias(
                "days_since_previous"
            ),
        )
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def audit_history(dimension: DataFrame, key: ColumnNames) -> DataFrame:
    """Return the keys with an invalid history, with a count for each type of violation."""
    stats_by_start = dimension.groupBy(*names(key), "valid_from").agg(
        F.count("*").alias("versions"),
        F.count_if("is_current").alias("current_rows"),
        F.count_if(F.col("valid_to") < F.col("valid_from")).alias("inverted_rows"),
        F.count_if(F.col("is_current") != is_open_ended()).alias("flag_errors"),
        F.count_if(_has_nonempty_interval()).alias("_starting"),
        F.max(F.when(_has_nonempty_interval(), F.col("valid_to"))).alias("_end"),
    )
    preceding_window = (
        Window.partitionBy(*names(key))
        .orderBy("valid_from")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.col("valid_from")
    start_count = F.col("_starting")
    max_prior_end = F.col("_reach")
    # When rows share a start date, all but the first count as overlaps.
    overlap_count = F.when(start < max_prior_end, start_count).otherwise(
        F.greatest(start_count - 1, F.lit(0))
    )
    count_columns = ["versions", "current_rows", "inverted_rows", "flag_errors"]
    max_violations = F.greatest(
        "inverted_rows", "flag_errors", "overlap_rows", "gap_rows"
    )
    return (
        stats_by_start.withColumn("_reach", F.max("_end").over(preceding_window))
        .groupBy(*names(key))
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.sum(overlap_count).alias("overlap_rows"),
            F.count_if((start_count > 0) & (start > max_prior_end)).alias("gap_rows"),
        )
        .where((F.col("current_rows") != 1) | (max_violations > 0))
    )


def monthly_headcount(
    dimension: DataFrame,
    first_month: date | str,
    last_month: date | str,
    key: ColumnNames,
    attributes: Sequence[str],
    group_col: str,
) -> DataFrame:
    """Count the keys per `group_col` value on the first of each month, with moves in and out.

    A key contributes a delta only when it is added, changes group or is removed, and `members` is
    the running sum. The cost therefore scales with the number of changes, not keys times months.
    """
    start_month = F.trunc(date_literal(first_month), "month")
    last_offset = month_index(date_literal(last_month)) - month_index(start_month)
    month = F.col("_month")
    current = F.col("_now")
    previous = F.col("_before")
    key_window = Window.partitionBy(*names(key)).orderBy(_DAY)
    effective_month = month_index(F.date_sub(_DAY, 1)) + 1 - month_index(start_month)
    transitions = (
        version_boundaries(dimension, key, attributes)
        .withColumn("_month", F.greatest(effective_month, F.lit(0)))
        .withColumn("_overtaken", month.eqNullSafe(F.lead(month).over(key_window)))
        .where(~F.col("_overtaken") & (month <= last_offset))
        .select(
            month,
            F.col(VERSION).alias("_now"),
            F.lag(VERSION).over(key_window).alias("_before"),
        )
    )

    group_changed = (
        current.isNotNull()
        & previous.isNotNull()
        & ~current[group_col].eqNullSafe(previous[group_col])
    )
    signed_entries = [
        F.when(
            version.isNotNull(),
            record(value=version[group_col], sign=F.lit(sign), moved=group_changed),
        )
        for version, sign in ((current, 1), (previous, -1))
    ]
    monthly_deltas = (
        transitions.select(month, F.inline(F.array(*signed_entries)))
        .where(F.col("sign").isNotNull())
        .groupBy("value", "_month")
        .agg(
            total("sign").alias("_gain"),
            F.count_if(F.col("moved") & (F.col("sign") > 0)).alias("moved_in"),
            F.count_if(F.col("moved") & (F.col("sign") < 0)).alias("moved_out"),
        )
    )

    group_window = Window.partitionBy("value").orderBy(month)
    move_columns = ["moved_in", "moved_out"]
    return (
        monthly_deltas.withColumn("members", F.sum("_gain").over(group_window))
        .withColumn(
            "_until", F.coalesce(F.lead(month).over(group_window) - 1, last_offset)
        )
        .withColumn("_shown", F.explode(F.sequence(month, "_until")))
        .select(
            F.add_months(start_month, "_shown").alias("snapshot_date"),
            F.col("value").alias(group_col),
            "members",
            *(
                F.when(F.col("_shown") == month, F.col(c)).otherwise(0).alias(c)
                for c in move_columns
            ),
        )
        .where(F.greatest("members", *move_columns) > 0)
    )


def _version_struct(attributes: Sequence[str]) -> Column:
    return F.struct("valid_from", "valid_to", *attributes)


def _has_nonempty_interval() -> Column:
    return F.col("valid_from") < F.col("valid_to")


def _deduplicate_by_valid_from(
    dimension: DataFrame, key: ColumnNames, attributes: Sequence[str]
) -> DataFrame:
    """Keep the longest version per key and start date, since it fully supersedes the others."""
    nonempty_versions = dimension.where(_has_nonempty_interval())
    return keep_latest_per_day(
        nonempty_versions, key, "valid_from", ["valid_to", *attributes]
    )
