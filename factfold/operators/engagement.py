"""Engagement metrics computed from date lists in a ``dates`` column instead of raw events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    element_at,
    explode,
    lit,
    size,
    stack,
    unix_date,
    when,
)

from factfold.functions.arrays import array_max_position
from factfold.functions.datelists import date_runs
from factfold.operators.activity import active_days


def count_rolling_active(
    datelists: DataFrame,
    group_cols: Sequence[str],
    windows: Sequence[int],
    prefix: str = "users",
) -> DataFrame:
    """Compute exact counts of active date lists in each trailing window, per group and active date.

    A list enters the count on a date that follows a gap longer than the window, and leaves it one
    window after a date that precedes such a gap. The count is the running total of entries minus
    exits, which avoids replicating rows for every day of a window.
    """
    day = col("activity_date")

    def count_gaps(gap_days: Column, window_days: int) -> Column:
        return count_if(gap_days.isNull() | (gap_days > window_days))

    deltas = (
        active_days(datelists, group_cols)
        .groupBy(*group_cols, day)
        .agg(
            *(
                count_gaps(datediff(day, "previous_date"), w).alias(f"_enter_{w}")
                for w in windows
            ),
            *(
                count_gaps(datediff("next_date", day), w).alias(f"_leave_{w}")
                for w in windows
            ),
        )
    )
    date_window = Window.partitionBy(*group_cols).orderBy(unix_date(day))

    def cumsum(column: str, days_ago: int) -> Column:
        frame = date_window.rangeBetween(Window.unboundedPreceding, -days_ago)
        return coalesce(F.sum(column).over(frame), lit(0))

    counts = {
        f"{prefix}_{w}d": cumsum(f"_enter_{w}", 0) - cumsum(f"_leave_{w}", w)
        for w in windows
    }
    return deltas.withColumns(counts).select(*group_cols, day, *counts)


def growth_accounting(datelists: DataFrame) -> DataFrame:
    """Count new, retained, resurrected and churned users per date, through the last active date."""
    day = col("activity_date")
    active_status = (
        when(col("previous_date").isNull(), "new")
        .when(datediff(day, "previous_date") == 1, "retained")
        .otherwise("resurrected")
    )
    churn_status = when(~col("next_date").eqNullSafe(day + 1), "churned")
    transitions = active_days(datelists, []).select(
        stack(lit(2), day, active_status, day + 1, churn_status).alias(
            "activity_date", "_move"
        )
    )
    statuses = ("new", "retained", "resurrected", "churned")
    daily_counts = (
        transitions.filter(col("_move").isNotNull())
        .groupBy(day)
        .agg(*(count_if(col("_move") == s).alias(f"{s}_users") for s in statuses))
    )
    # Drop the last row: it is the day after the data ends, when every user would appear to churn.
    return daily_counts.filter(day < daily_counts.select(F.max(day)).scalar())


def retention_cohorts(weekly_datelists: DataFrame) -> DataFrame:
    """Compute retention by cohort (first active week) and number of weeks since.

    Each date list holds the start dates of a user's active weeks.
    """
    user_weeks = weekly_datelists.select(
        col("dates")[0].alias("cohort_week"), explode("dates").alias("week")
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    active_counts = user_weeks.groupBy(
        "cohort_week", weeks_since.alias("weeks_since")
    ).agg(count("*").alias("active_users"))
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return active_counts.select(
        "cohort_week", "weeks_since", cohort_users.alias("cohort_users"), "active_users"
    ).withColumn("retention", col("active_users") / col("cohort_users"))


def find_activity_streaks(datelists: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each date list's active days and streaks, and find the longest (earliest on ties)."""
    streaks = datelists.withColumn("_runs", date_runs(col("dates")))
    lengths = col("_runs.days")
    return streaks.select(
        *keys,
        size("dates").alias("active_days"),
        size("_runs").alias("streaks"),
        array_max(lengths).alias("longest_days"),
        element_at("_runs.start", array_max_position(lengths)).alias("longest_start"),
    )


def find_inactivity_gaps(datelists: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per run of inactive days between adjacent dates in a date list."""
    gap_days = datediff("next_date", "activity_date") - 1
    return (
        active_days(datelists, keys)
        .filter(gap_days > 0)
        .select(
            *keys,
            date_add("activity_date", 1).alias("gap_start"),
            date_sub("next_date", 1).alias("gap_end"),
            gap_days.alias("gap_days"),
        )
    )
