"""SCD Type 2 histories: one version per entity and streak of periods with unchanged attributes.

Both bounds of a version are inclusive. Comparisons are null-safe; a missing period ends a streak.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    make_dt_interval,
    sequence,
    struct,
    when,
)

from factfold.operators.skew import HotKeys, salted_join


@dataclass(frozen=True)
class Scd2:
    """Column configuration for an SCD Type 2 history and its source snapshots.

    Attributes:
        keys: Non-null columns that identify an entity.
        period: Integer or date column of the snapshots, unique per entity.
        tracked: Attributes that start a new version when they change.
        step: Interval between consecutive periods, in days for dates.
    """

    keys: Sequence[str]
    period: str
    tracked: Sequence[str]
    start: str = "start_date"
    end: str = "end_date"
    step: int = 1

    def timeline(self, order_by: str) -> WindowSpec:
        """Return a window partitioned by the entity keys and ordered by the given column."""
        return Window.partitionBy(*self.keys).orderBy(order_by)


def add_change_streaks(snapshots: DataFrame, spec: Scd2) -> DataFrame:
    """Add a 0-based ``streak_id`` and a ``change_indicator`` that is 1 where the ID increments."""
    continues_streak = _continues(spec, start=spec.period, end=spec.period)
    flagged = snapshots.withColumn(
        "change_indicator", when(~continues_streak, 1).otherwise(0)
    )
    cumulative_changes = F.sum("change_indicator").over(spec.timeline(spec.period))
    return flagged.withColumn("streak_id", cumulative_changes)


def merge_adjacent_intervals(intervals: DataFrame, spec: Scd2) -> DataFrame:
    """Merge adjacent intervals with equal attributes into versions, with one shuffle on the keys.

    The intervals must have the history columns and must not overlap. Only the first interval of
    each streak is kept, and it is extended to the end of that streak.
    """
    window = spec.timeline(spec.start)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    streak_starts = intervals.withColumns(
        {
            "_continues": _continues(spec, spec.start, spec.end),
            "_end_before": lag(spec.end).over(window),
            "_last_end": F.max(spec.end).over(unbounded_window),
        }
    ).filter(~col("_continues").eqNullSafe(True))
    end = coalesce(lead("_end_before").over(window), "_last_end")
    return streak_starts.select(
        *spec.keys, *spec.tracked, spec.start, end.alias(spec.end)
    )


def scd2_backfill(snapshots: DataFrame, spec: Scd2) -> DataFrame:
    """Build the full SCD Type 2 history from the snapshots."""
    period = col(spec.period)
    return merge_adjacent_intervals(
        snapshots.withColumns({spec.start: period, spec.end: period}), spec
    )


def scd2_increment(
    history: DataFrame, snapshots: DataFrame, spec: Scd2, period: int | date
) -> DataFrame:
    """Apply the snapshot for ``period`` to a history that ends before that period.

    Only open versions, which end in the previous period, are joined; closed versions pass through
    without a shuffle. Entities missing from the snapshot keep their versions unchanged.
    """
    period_lit = lit(period)
    is_open = col(spec.end) == period_lit - spec.step
    state = struct(*spec.tracked)
    previous = history.filter(is_open).select(
        *spec.keys, state.alias("_old"), spec.start, spec.end
    )
    current = snapshots.filter(col(spec.period) == period_lit).select(
        *spec.keys, state.alias("_new")
    )

    def build_version(attributes: Column, start: Column, end: Column) -> Column:
        tracked = (attributes[name].alias(name) for name in spec.tracked)
        fields = struct(*tracked, start.alias(spec.start), end.alias(spec.end))
        return when(attributes.isNotNull(), fields)

    old, new = col("_old"), col("_new")
    is_unchanged = old.eqNullSafe(new)
    existing_version = build_version(
        old, col(spec.start), when(is_unchanged, period_lit).otherwise(col(spec.end))
    )
    new_version = when(~is_unchanged, build_version(new, period_lit, period_lit))
    updated = (
        previous.join(current, list(spec.keys), "full")
        .select(*spec.keys, inline(array(existing_version, new_version)))
        .filter(col(spec.start).isNotNull())
    )
    return history.filter(~is_open).select(*updated.columns).unionByName(updated)


def expand_versions(history: DataFrame, spec: Scd2) -> DataFrame:
    """Explode each version into one row per period it covers, adding the period column."""
    periods = sequence(col(spec.start), col(spec.end), _period_step(history, spec))
    return history.withColumn(spec.period, explode(periods))


def join_version_as_of(
    facts: DataFrame, history: DataFrame, spec: Scd2, at: Column
) -> DataFrame:
    """Left-join each fact to the version of its entity that is valid in period ``at``.

    Expanding the versions turns the range join into an equi-join with at most one match per fact.
    """
    versions = history.select(*spec.keys, *spec.tracked, spec.start, spec.end)
    return salted_join(
        facts.withColumn(spec.period, at),
        expand_versions(versions, spec),
        [*spec.keys, spec.period],
        "left",
        HotKeys.find(facts, spec.keys[0]),
    ).drop(spec.period)


def diff_histories(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the versions found in only one history, with ``change_type`` 'removed' or 'added'."""
    signed = old.withColumn("_sign", lit(-1)).unionByName(
        new.withColumn("_sign", lit(1))
    )
    net_count = col("_balance")
    change_type = when(net_count > 0, "added").otherwise("removed")
    return (
        signed.groupBy(*old.columns)
        .agg(F.sum("_sign").alias("_balance"))
        .filter(net_count != 0)
        .select(change_type.alias("change_type"), *old.columns)
    )


def repair_history(
    versions: DataFrame, spec: Scd2, version_col: str, max_period: int
) -> DataFrame:
    """Resolve overlaps, fill gaps and merge adjacent versions in a history with integer periods.

    Overlaps are resolved by latest start, then earliest end, then highest ``version_col``. Gaps
    are forward-filled through ``max_period``; no version may start after it. Each output version
    reports its number of ``overlap_periods``, of ``filled_periods`` and of ``source_versions``
    selected for any of its periods.

    Versions with identical bounds are pre-aggregated and the timeline is split only at version
    boundaries, so neither a skewed key nor a very long interval causes a row explosion.
    """
    start = col(spec.start)
    end = col("_last")
    boundary = col("_cut")
    state = struct(*spec.tracked).alias("state")
    candidate = struct(
        start, bitwise_not(spec.end), col(version_col).alias("id"), state
    )
    capped_end = least(spec.end, lit(max_period)).alias("_last")
    intervals = versions.groupBy(*spec.keys, start, capped_end).agg(
        count("*").alias("_claims"), F.max(candidate).alias("_claim")
    )
    bounds = collect_set(array(start, end + 1)).over(Window.partitionBy(*spec.keys))
    split_points = F.filter(
        "_cuts", lambda at: at.between(start, least(end + 1, lit(max_period)))
    )
    segments = (
        intervals.withColumn("_cuts", array_distinct(flatten(bounds)))
        .withColumn("_cut", explode(split_points))
        .groupBy(*spec.keys, "_cut")
        .agg(
            F.sum(when(boundary <= end, col("_claims")).otherwise(0)).alias("_claims"),
            F.max(when(boundary <= end, col("_claim"))).alias("_winner"),
        )
    )
    window = spec.timeline("_cut")
    has_changed = ~col("_state").eqNullSafe(lag("_state").over(window))

    def count_periods(condition: Column) -> Column:
        return F.sum(when(condition, end.cast("bigint") - boundary + 1).otherwise(0))

    return (
        segments.withColumn("_last", lead(boundary, 1, max_period + 1).over(window) - 1)
        .withColumn("_state", last("_winner.state", ignorenulls=True).over(window))
        .withColumn("_changes", has_changed)
        .withColumn("_run", count_if("_changes").over(window))
        .groupBy(
            *spec.keys,
            *(col("_state")[name].alias(name) for name in spec.tracked),
            "_run"
        )
        .agg(
            F.min(boundary).alias(spec.start),
            F.max(end).alias(spec.end),
            count_periods(col("_claims") > 1).alias("overlap_periods"),
            count_periods(col("_claims") == 0).alias("filled_periods"),
            count_distinct("_winner.id").alias("source_versions"),
        )
        .drop("_run")
    )


def _continues(spec: Scd2, start: str, end: str) -> Column:
    """Flag rows that directly follow one with equal attributes; null for an entity's first row."""
    window = spec.timeline(start)
    continues_streak = lag(end).over(window) + spec.step == col(start)
    for name in spec.tracked:
        continues_streak &= lag(name).over(window).eqNullSafe(col(name))
    return when(lag(end).over(window).isNotNull(), continues_streak)


def _period_step(history: DataFrame, spec: Scd2) -> Column:
    is_date = history.schema[spec.start].dataType.typeName() == "date"
    return make_dt_interval(lit(spec.step)) if is_date else lit(spec.step)
