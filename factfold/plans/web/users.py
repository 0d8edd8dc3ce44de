"""User analytics jobs: event deduplication, engagement, retention, sessions and device groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factfold.functions.dates import to_local_date, week_start
from factfold.operators.activity import build_activity_datelist
from factfold.operators.dedup import dedup_with_counts
from factfold.operators.engagement import (
    find_activity_streaks,
    growth_accounting,
    retention_cohorts,
    count_rolling_active,
)
from factfold.operators.graph import find_connected_groups
from factfold.operators.sessions import sessionize
from factfold.operators.sketches import (
    build_daily_sketches,
    estimate_rolling_distinct_counts,
)
from factfold.runtime.workspace import new_scratch_path
from factfold.sources.inputs import read_input
from factfold.sources.tables import Table, TableSpec

# Window lengths in days for daily, weekly and four-week active users.
ACTIVE_WINDOWS = (1, 7, 28)

USER_SKETCHES = TableSpec(
    "daily_user_sketches", "activity_date date, hits bigint, sketch binary"
)


def build_user_datelists(events_df: DataFrame) -> DataFrame:
    """Collect each user's active ``dates`` across all hosts and devices."""
    return build_activity_datelist(events_df, ["user_id"], to_local_date("event_time"))


def web_events_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate web events, keeping the earliest ``received_at`` and the occurrence count."""
    events_df = read_input(spark, data_dir, "web_events")
    return dedup_with_counts(events_df, "received_at", sender=["user_id", "device_id"])


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact daily, weekly and four-week active users per host for each day with traffic."""
    events_df = read_input(spark, data_dir, "web_events")
    datelists_df = build_activity_datelist(
        events_df, ["host", "user_id"], to_local_date("event_time")
    )
    return count_rolling_active(datelists_df, ["host"], ACTIVE_WINDOWS)


def approx_active_users_rolling(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and four-week active users from one stored sketch per day."""
    events_df = read_input(spark, data_dir, "web_events")
    sketch_table = Table(
        spark, location or new_scratch_path(spark), USER_SKETCHES
    ).create()
    sketch_table.replace(
        build_daily_sketches(events_df, [], to_local_date("event_time"), "user_id")
    )
    return estimate_rolling_distinct_counts(
        sketch_table.read(), [], ACTIVE_WINDOWS, "approx_users"
    )


def user_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, resurrected and churned users per day."""
    return growth_accounting(
        build_user_datelists(read_input(spark, data_dir, "web_events"))
    )


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention rates for user cohorts defined by first active week."""
    events_df = read_input(spark, data_dir, "web_events")
    weeks_df = build_activity_datelist(
        events_df, ["user_id"], week_start(to_local_date("event_time"))
    )
    return retention_cohorts(weeks_df)


def user_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's streaks of consecutive active days and find the longest."""
    return find_activity_streaks(
        build_user_datelists(read_input(spark, data_dir, "web_events")), ["user_id"]
    )


def user_sessions(
    spark: SparkSession, data_dir: str, idle_minutes: int = 30
) -> DataFrame:
    """Sessionize each user's events with an inactivity timeout of ``idle_minutes``."""
    events_df = read_input(spark, data_dir, "web_events")
    sessions_df = sessionize(
        events_df, "user_id", "event_time", idle_minutes, distinct="host"
    )
    return sessions_df.withColumnsRenamed(
        {"events": "hits", "distinct_values": "hosts"}
    )


def user_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users linked by shared devices, for counting households."""
    groups_df = find_connected_groups(
        read_input(spark, data_dir, "web_events"), "user_id", "device_id"
    )
    return groups_df.withColumnsRenamed(
        {"members": "group_users", "items": "group_devices"}
    )
