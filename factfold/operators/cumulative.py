"""Cumulative tables: one row per entity and period, holding the entity's history to date.

Facts are rolled up to one row per entity and period first, so downstream windows and joins process
at most as many rows per entity as there are periods.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    first,
    flatten,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    stack,
    struct,
    when,
)

from factfold.functions.aggregates import (
    BandThresholds,
    exact_mean,
    mean_band,
    ordered_list,
)


@dataclass(frozen=True)
class CumulativeSpec:
    """Specifies how rollup columns accumulate over integer periods.

    Attributes:
        keys: Non-null columns that identify an entity.
        appended: Array columns that are concatenated across periods.
        first_known: Columns that keep their earliest non-null value.
        last_known: Columns that take their latest non-null value.
        active: Name of the flag column indicating whether the entity has facts in the period.
    """

    keys: Sequence[str]
    period: str
    appended: Sequence[str] = ()
    first_known: Sequence[str] = ()
    last_known: Sequence[str] = ()
    active: str = "is_active"

    @property
    def carried(self) -> list[str]:
        """All columns carried forward from one period to the next."""
        return [*self.appended, *self.first_known, *self.last_known]


def rollup_by_period(
    facts: DataFrame,
    keys: Sequence[str],
    period_col: str,
    *extra_aggs: Column,
    item: Sequence[str],
    order_by: str,
    measure: str,
    bands: BandThresholds,
) -> DataFrame:
    """Aggregate ``items`` and a measure's ``mean`` and ``band`` per entity and non-null period.

    ``extra_aggs`` are included unchanged. Spark skips collecting the items when the caller
    does not select them.
    """
    return (
        facts.filter(col(period_col).isNotNull())
        .groupBy(*keys, period_col)
        .agg(
            *extra_aggs,
            ordered_list(struct(*item), col(order_by)).alias("items"),
            exact_mean(measure).alias("mean"),
            mean_band(measure, bands).alias("band"),
        )
    )


def cumulate_step(
    snapshots: DataFrame, rollup: DataFrame, spec: CumulativeSpec, period: int
) -> DataFrame:
    """Build the snapshot for ``period`` from the previous snapshot and this period's rollup."""
    carried = struct(*spec.carried)
    previous = snapshots.filter(col(spec.period) == period - 1)
    current = rollup.filter(col(spec.period) == period)
    joined = previous.select(*spec.keys, carried.alias("_old")).join(
        current.select(*spec.keys, carried.alias("_new")), list(spec.keys), "full"
    )
    old, new = col("_old"), col("_new")
    return joined.select(
        *spec.keys,
        lit(period).alias(spec.period),
        *(
            coalesce(concat(old[c], new[c]), old[c], new[c]).alias(c)
            for c in spec.appended
        ),
        *(coalesce(old[c], new[c]).alias(c) for c in spec.first_known),
        *(coalesce(new[c], old[c]).alias(c) for c in spec.last_known),
        new.isNotNull().alias(spec.active),
    )


def cumulate_as_of(rollup: DataFrame, spec: CumulativeSpec, period: int) -> DataFrame:
    """Build the snapshot as of ``period`` in one aggregation, without building earlier ones."""
    period_col = col(spec.period)

    def period_if_not_null(column: str) -> Column:
        return when(col(column).isNotNull(), period_col)

    return (
        rollup.filter(period_col <= period)
        .groupBy(*spec.keys)
        .agg(
            lit(period).alias(spec.period),
            *(
                flatten(ordered_list(col(c), period_col)).alias(c)
                for c in spec.appended
            ),
            *(min_by(c, period_if_not_null(c)).alias(c) for c in spec.first_known),
            *(max_by(c, period_if_not_null(c)).alias(c) for c in spec.last_known),
            (F.max(period_col) == period).alias(spec.active),
        )
    )


def cumulate_spans(
    rollup: DataFrame, spec: CumulativeSpec, end_period: int
) -> DataFrame:
    """Build all snapshots through ``end_period``, with one row per run of inactive periods.

    The period column is replaced by the inclusive bounds ``first_period`` and ``last_period``.
    Requires a single shuffle regardless of the number of periods.
    """
    period = col(spec.period)
    entity_window = Window.partitionBy(*spec.keys).orderBy(period)
    running_window = entity_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    active_periods = rollup.filter(period <= end_period).select(
        *spec.keys,
        period,
        (lead(period, default=end_period + 1).over(entity_window) - 1).alias(
            "_idle_to"
        ),
        *(
            flatten(collect_list(c).over(running_window)).alias(c)
            for c in spec.appended
        ),
        *(
            first(c, ignorenulls=True).over(running_window).alias(c)
            for c in spec.first_known
        ),
        *(
            last(c, ignorenulls=True).over(running_window).alias(c)
            for c in spec.last_known
        ),
    )
    active = (lit(True), period, period)
    idle = (lit(False), period + 1, col("_idle_to"))
    spans = stack(lit(2), *active, *idle).alias(
        spec.active, "first_period", "last_period"
    )
    return active_periods.select(*spec.keys, *spec.carried, spans).filter(
        col("first_period") <= col("last_period")
    )


def cumulate_history(
    rollup: DataFrame, spec: CumulativeSpec, end_period: int
) -> DataFrame:
    """Backfill snapshots from each entity's first period, as repeating ``cumulate_step`` would."""
    periods = explode(sequence("first_period", "last_period")).alias(spec.period)
    spans = cumulate_spans(rollup, spec, end_period)
    return spans.select(*spec.keys, periods, *spec.carried, spec.active)
