"""Event sessionization based on an inactivity timeout."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    hour,
    lag,
    lit,
    make_dt_interval,
    minute,
    unix_date,
    when,
)

from factfold.functions.dates import to_local_date
from factfold.functions.nulls import all_not_null
from factfold.operators.skew import HotKeys, salted_join
from factfold.runtime.workspace import materialize


def sessionize(
    events: DataFrame, key: str, time_col: str, gap_minutes: int, distinct: str
) -> DataFrame:
    """Return one row per key and session of consecutive events at most ``gap_minutes`` apart.

    Each row has ``session_start``, ``session_end``, the number of ``events`` and the number of
    ``distinct_values`` in the column ``distinct``. Events with a null key or time are skipped.

    Non-skewed keys need one shuffle and one window. Events for hot keys are pre-aggregated into
    time buckets of ``gap_minutes``. A bucket cannot span two sessions, so a single task only has
    to process the key's buckets, whose count is bounded by the time range.
    """
    valid_events = events.filter(all_not_null(key, time_col))
    hot_keys = HotKeys.find(valid_events, key)
    is_hot = col(key).isin(hot_keys.values)

    def add_session_start(intervals: DataFrame) -> DataFrame:
        window = Window.partitionBy(key).orderBy("_first")
        expires_at = lag("_last").over(window) + make_dt_interval(mins=lit(gap_minutes))
        new_start = when(
            expires_at.isNull() | (col("_first") > expires_at), col("_first")
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        flagged = intervals.withColumn("session_start", new_start)
        return flagged.withColumn(
            "session_start", F.max("session_start").over(running_window)
        )

    def aggregate_sessions(intervals: DataFrame) -> DataFrame:
        return intervals.groupBy(key, "session_start").agg(
            F.max("_last").alias("session_end"),
            F.sum("_events").alias("events"),
            count_distinct(distinct).alias("distinct_values"),
        )

    regular_events = valid_events.filter(~is_hot).withColumn("_first", col(time_col))
    regular_events = regular_events.withColumns(
        {"_last": col("_first"), "_events": lit(1)}
    )
    regular_sessions = aggregate_sessions(add_session_start(regular_events))
    if not hot_keys:
        return regular_sessions

    partial_aggs = materialize(
        valid_events.filter(is_hot)
        .groupBy(key, _slot(time_col, gap_minutes).alias("_slot"), distinct)
        .agg(
            F.min(time_col).alias("_first"),
            F.max(time_col).alias("_last"),
            count("*").alias("_events"),
        )
    )
    time_buckets = partial_aggs.groupBy(key, "_slot").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last")
    )
    session_starts = add_session_start(time_buckets).select(
        key, "_slot", "session_start"
    )
    return regular_sessions.union(
        aggregate_sessions(salted_join(partial_aggs, session_starts, ["_slot", key]))
    )


def _slot(time_col: str, bucket_minutes: int) -> Column:
    epoch_hours = unix_date(to_local_date(time_col)).cast("bigint") * 24 + hour(
        time_col
    )
    return floor((epoch_hours * 60 + minute(time_col)) / bucket_minutes)
