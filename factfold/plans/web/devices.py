"""Active days per user, device and browser, and the browser history of each device."""

import calendar
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    bit_or,
    col,
    date_add,
    dayofmonth,
    desc,
    explode,
    expr,
    lit,
    to_json,
)

from factfold.functions.datelists import datemap_entries
from factfold.functions.dates import to_local_date, week_start, is_in_date_range
from factfold.functions.json_dates import json_kind, parse_datemap
from factfold.functions.nulls import all_not_null
from factfold.operators.activity import (
    build_activity_datelist,
    build_activity_datemap,
    cumulate_datemap,
    datelist_int,
)
from factfold.operators.dedup import dedup_keep_first
from factfold.operators.scd import Scd2, scd2_backfill, scd2_increment
from factfold.operators.skew import HotKeys, salted_join
from factfold.runtime.workspace import new_scratch_path
from factfold.sources.inputs import INPUT_SCHEMAS, read_input
from factfold.sources.tables import Table, TableSpec

# Default date range for the device jobs.
FIRST_DAY = date(2023, 1, 1)
LAST_DAY = date(2023, 1, 31)

_WEEK = timedelta(weeks=1)

USER_DEVICE_KEY = ("user_id", "device_id")
ACTIVITY_COLUMN = "device_activity_datelist"

USER_DEVICES = TableSpec(
    "user_devices_cumulated",
    f"user_id bigint, device_id bigint, {ACTIVITY_COLUMN} map<string,array<date>>, "
    "datelist_int array<int> NOT NULL",
    key=USER_DEVICE_KEY,
)
JSON_EXPORT = TableSpec("user_devices_json", INPUT_SCHEMAS["device_activity_archive"])
ARCHIVE = TableSpec(
    "device_activity_archive",
    INPUT_SCHEMAS["device_activity_archive"],
    key=USER_DEVICE_KEY,
)
ARCHIVE_WITH_INTS = replace(
    ARCHIVE,
    columns=f"{ARCHIVE.columns}, datelist_int array<int> NOT NULL",
    defaults={"datelist_int": "array()"},
)
# Open versions are stored in the latest week's partition, so closed versions are never rewritten.
BROWSER_HISTORY = TableSpec(
    "device_browser_scd",
    "device_id bigint, browser_type string, start_week date, end_week date",
    key=("device_id", "start_week"),
    partition_by="end_week",
)
BROWSER_VERSIONS = Scd2(
    keys=("device_id",),
    period="week",
    tracked=("browser_type",),
    start="start_week",
    end="end_week",
    step=_WEEK.days,
)


def build_device_activity(
    hits: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Build a map of browser to active dates for each user and device within the date range."""
    hits_in_range = hits.filter(is_in_date_range("event_time", first_day, last_day))
    return build_activity_datemap(
        hits_in_range,
        USER_DEVICE_KEY,
        "browser_type",
        to_local_date("event_time"),
        ACTIVITY_COLUMN,
    )


def load_user_devices(table: Table, activity: DataFrame) -> None:
    """Merge activity into ``user_devices_cumulated``. The merge is idempotent."""
    batch = datelist_int(activity, ACTIVITY_COLUMN)
    table.merge(
        batch,
        lambda stored, incoming: cumulate_datemap(stored, incoming, USER_DEVICE_KEY),
    )


def import_archive(location: str, archive: DataFrame) -> Table:
    """Return ``user_devices_cumulated``, seeding it from the JSON archive if not yet loaded."""
    table = Table(archive.sparkSession, location, USER_DEVICES).create()
    if not table.is_loaded():
        parsed = archive.withColumn(
            ACTIVITY_COLUMN, parse_datemap(col(ACTIVITY_COLUMN))
        )
        table.replace(datelist_int(parsed, ACTIVITY_COLUMN))
    return table


def with_browser_entries(user_devices: DataFrame) -> DataFrame:
    """Convert the activity map to an array of (browser, dates) entries."""
    return user_devices.withColumn(
        ACTIVITY_COLUMN, datemap_entries(col(ACTIVITY_COLUMN), "browser_type")
    )


def user_devices_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Rebuild the table of active dates per user, device and browser for a date range."""
    hits = read_input(spark, data_dir, "web_events")
    table = Table(spark, location or new_scratch_path(spark), USER_DEVICES).create(
        replace=True
    )
    load_user_devices(table, build_device_activity(hits, first_day, last_day))
    return with_browser_entries(table.read())


def user_devices_merge(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Merge a date range into the archived activity, taking the union of dates per browser."""
    archive = read_input(spark, data_dir, "device_activity_archive")
    hits = read_input(spark, data_dir, "web_events")
    table = import_archive(location or new_scratch_path(spark), archive)
    load_user_devices(table, build_device_activity(hits, first_day, last_day))
    return with_browser_entries(table.read()).drop("datelist_int")


def user_devices_insert_ignore(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Insert activity for (user, device) keys not in the archive; existing rows are unchanged."""
    archive = read_input(spark, data_dir, "device_activity_archive")
    hits = read_input(spark, data_dir, "web_events")
    table = import_archive(location or new_scratch_path(spark), archive)
    table.append(
        datelist_int(build_device_activity(hits, first_day, last_day), ACTIVITY_COLUMN)
    )
    archived_keys = archive.select(*USER_DEVICE_KEY, lit(False).alias("inserted"))
    stored = with_browser_entries(table.read()).drop("datelist_int")
    return stored.join(archived_keys, list(USER_DEVICE_KEY), "left").fillna(
        {"inserted": True}
    )


def user_devices_json_export(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Export the activity in a date range as JSON strings, for systems without a map type."""
    activity = build_device_activity(
        read_input(spark, data_dir, "web_events"), first_day, last_day
    )
    export_table = Table(
        spark, location or new_scratch_path(spark), JSON_EXPORT
    ).create()
    export_table.replace(activity.withColumn(ACTIVITY_COLUMN, to_json(ACTIVITY_COLUMN)))
    return export_table.read()


def datelist_int_migration(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Add a non-null column of YYYYMMDD integers to the archive and backfill it from the JSON."""
    location = location or new_scratch_path(spark)
    archive_table = Table(spark, location, ARCHIVE).create()
    if not archive_table.is_loaded():
        archive_table.replace(read_input(spark, data_dir, "device_activity_archive"))
    migrated_table = Table(spark, location, ARCHIVE_WITH_INTS)
    migrated_table.replace(datelist_int(migrated_table.read(), ACTIVITY_COLUMN))
    return migrated_table.read()


def archive_activity_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the archived JSON into one row per user, device, browser and date."""
    activity_json = col(ACTIVITY_COLUMN)
    browser_dates = read_input(spark, data_dir, "device_activity_archive").select(
        *USER_DEVICE_KEY,
        explode(parse_datemap(activity_json)).alias("browser_type", "dates"),
        json_kind(activity_json).alias("json_kind"),
    )
    return browser_dates.select(
        *USER_DEVICE_KEY,
        "browser_type",
        explode("dates").alias("activity_date"),
        "json_kind",
    )


def user_browser_datelist(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return active dates per user, device and browser, taking browsers from the device dimension."""
    hits = read_input(spark, data_dir, "web_events")
    hits = hits.filter(is_in_date_range("event_time", first_day, last_day))
    datelists = build_activity_datelist(
        hits, USER_DEVICE_KEY, to_local_date("event_time"), "activity_dates"
    )
    device_dim = read_input(spark, data_dir, "devices").select(
        "device_id", "browser_type"
    )
    browsers = device_dim.filter(all_not_null(*device_dim.columns)).distinct()
    joined = salted_join(
        datelists, browsers, ["device_id"], "inner", HotKeys.find(hits, "device_id")
    )
    return joined.select(*USER_DEVICE_KEY, "browser_type", "activity_dates")


def user_activity_bitmask(
    spark: SparkSession, data_dir: str, month: date = FIRST_DAY
) -> DataFrame:
    """Encode a month's active days as a bitmask per user and device, with day 1 as the lowest bit."""
    month_length = calendar.monthrange(month.year, month.month)[1]
    is_in_month = is_in_date_range(
        "event_time", month.replace(day=1), month.replace(day=month_length)
    )
    activity_days = (
        read_input(spark, data_dir, "web_events")
        .filter(is_in_month & all_not_null(*USER_DEVICE_KEY, "browser_type"))
        .select(*USER_DEVICE_KEY, dayofmonth(to_local_date("event_time")).alias("day"))
    )
    bitmask = bit_or(expr("shiftleft(1L, day - 1)"))
    days_since_active = month_length - F.max("day")
    return activity_days.groupBy(*USER_DEVICE_KEY).agg(
        bitmask.alias("activity_bits"),
        bit_count(bitmask).alias("active_days"),
        (days_since_active < 7).alias("weekly_active"),
        days_since_active.alias("days_since_active"),
    )


def get_latest_browser_per_week(hits: DataFrame) -> DataFrame:
    """Return the latest hit's browser per device and week, breaking ties by ascending browser."""
    weekly_hits = hits.filter(all_not_null("device_id", "event_time")).select(
        "device_id",
        week_start(to_local_date("event_time")).alias("week"),
        "browser_type",
        "event_time",
    )
    latest_first = [desc("event_time"), asc_nulls_last("browser_type")]
    return dedup_keep_first(weekly_hits, ["device_id", "week"], latest_first).drop(
        "event_time"
    )


def _is_before_week_end(week: date) -> Column:
    return to_local_date("event_time") < date_add(lit(week.isoformat()), _WEEK.days)


def backfill_browser_history(history: Table, hits: DataFrame, last_week: date) -> None:
    """Rebuild the SCD2 history through the week starting on ``last_week`` (a Monday)."""
    weekly_browsers = get_latest_browser_per_week(
        hits.filter(_is_before_week_end(last_week))
    )
    versions = scd2_backfill(weekly_browsers, BROWSER_VERSIONS)
    history.replace(versions, progress={"week": last_week.isoformat()})


def advance_browser_history(history: Table, hits: DataFrame, through: date) -> None:
    """Incrementally load each missing week from its hits, ending with the week of ``through``."""
    week = date.fromisoformat(history.progress()["week"])
    while through - week >= _WEEK:
        previous_week, week = week, week + _WEEK
        week_hits = hits.filter(
            is_in_date_range("event_time", first=week) & _is_before_week_end(week)
        )
        open_versions = history.read([previous_week])
        versions = scd2_increment(
            open_versions,
            get_latest_browser_per_week(week_hits),
            BROWSER_VERSIONS,
            week,
        )
        history.replace(
            versions, [previous_week, week], progress={"week": week.isoformat()}
        )


def device_browser_scd(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build a weekly SCD2 history of each device's browser. An inactive week closes a version.

    All weeks but the latest are backfilled, and the latest is loaded incrementally.
    """
    hits = read_input(spark, data_dir, "web_events").filter(
        all_not_null("device_id", "event_time")
    )
    history = Table(
        spark, location or new_scratch_path(spark), BROWSER_HISTORY
    ).create()
    if latest_week := hits.agg(week_start(F.max(to_local_date("event_time")))).first()[
        0
    ]:
        backfill_browser_history(history, hits, last_week=latest_week - _WEEK)
        advance_browser_history(history, hits, through=latest_week)
    return history.read()
