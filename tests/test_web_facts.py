"""Tests for date lists and monthly arrays: expected outputs, idempotency and resumed runs."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit, map_keys, monotonically_increasing_id, to_json

from factfold.functions.json_dates import parse_datemap
from factfold.operators.activity import cumulate_datemap, datelist_int
from factfold.operators.reduced import expand_monthly, reduce_monthly
from factfold.operators.scd import expand_versions
from factfold.plans.web import crawlers, daily_run, devices, host_reports, hosts, sql
from factfold.plans.web.devices import ACTIVITY_COLUMN, USER_DEVICE_KEY
from factfold.plans.web.hosts import METRIC_ARRAY_COLUMNS
from factfold.sources.inputs import read_input
from factfold.sources.tables import Table
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    count_shuffle_rows,
    write_inputs,
)


@pytest.fixture(scope="module")
def february(spark):
    """Return hits with string timestamps. One has a UTC offset that must not shift its date."""
    return spark.sql("""
        SELECT * FROM VALUES
            (1, 1, 'Chrome', 'h', '2024-02-01 00:00:00'),
            (1, 1, 'Chrome', 'h', '2024-02-01 23:59:59-11:00'),
            (1, 1, 'Firefox', 'h', '2024-02-29 12:00:00'),
            (NULL, 1, 'Chrome', 'h', '2024-02-02 08:00:00'),
            (2, NULL, 'Chrome', 'h', '2024-02-01 09:00:00'),
            (2, 2, 'Chrome', NULL, '2024-02-03 09:00:00'),
            (2, 2, 'Chrome', 'h', NULL)
        AS hits(user_id, device_id, browser_type, host, event_time)""")


def test_builds_device_activity_with_integer_dates(february):
    activity_df = datelist_int(devices.build_device_activity(february), ACTIVITY_COLUMN)
    feb_1, feb_3, feb_29 = (date(2024, 2, day) for day in (1, 3, 29))
    assert activity_df.orderBy("user_id").collect() == [
        (1, 1, {"Chrome": [feb_1], "Firefox": [feb_29]}, [20240201, 20240229]),
        (2, 2, {"Chrome": [feb_3]}, [20240203]),
    ]


def test_datelist_int_sorts_and_deduplicates_arrays_and_drops_nulls(spark):
    dates_df = spark.sql("""
        SELECT * FROM VALUES (array(DATE'2024-02-02', NULL, DATE'0999-12-31', DATE'2024-02-02')),
                             (NULL) AS lists(dates)""")
    assert collect_sorted_rows(datelist_int(dates_df, "dates").drop("dates")) == [
        ((),),
        ((9991231, 20240202),),
    ]


def test_cumulate_datemap_merges_or_ignores_on_key_conflict(february):
    state_df = devices.build_device_activity(february, last_day=date(2024, 2, 1))
    batch_df = devices.build_device_activity(february, first_day=date(2024, 2, 2))

    def get_browsers_by_user(on_conflict: str) -> list[tuple]:
        cumulated_df = cumulate_datemap(
            state_df, batch_df, USER_DEVICE_KEY, on_conflict
        )
        return collect_sorted_rows(
            cumulated_df.select("user_id", map_keys(ACTIVITY_COLUMN))
        )

    assert get_browsers_by_user("merge") == [
        (1, ("Chrome", "Firefox")),
        (2, ("Chrome",)),
    ]
    assert get_browsers_by_user("ignore") == [(1, ("Chrome",)), (2, ("Chrome",))]
    with pytest.raises(ValueError, match="on_conflict"):
        get_browsers_by_user("replace")


def test_monthly_arrays_handle_leap_year_february(february):
    daily_df = hosts.host_days(february)
    monthly_df = reduce_monthly(daily_df, ["host"], METRIC_ARRAY_COLUMNS)
    zeros = (0,) * 27

    def get_metric_arrays(**options) -> tuple:
        [row] = collect_sorted_rows(
            reduce_monthly(daily_df, ["host"], METRIC_ARRAY_COLUMNS, **options)
        )
        return row[2:]

    assert (
        get_metric_arrays()
        == get_metric_arrays(state=monthly_df)
        == ((3, *zeros, 1), (2, *zeros, 1))
    )
    assert get_metric_arrays(pad=True) == (
        (3, *zeros, 1, None, None),
        (2, *zeros, 1, None, None),
    )
    assert get_metric_arrays(state=monthly_df, mode="add") == (
        (6, *zeros, 2),
        (4, *zeros, 2),
    )
    assert collect_sorted_rows(
        expand_monthly(monthly_df, ["host"], METRIC_ARRAY_COLUMNS).filter(
            "hit_array > 0"
        )
    ) == collect_sorted_rows(daily_df)


def test_counts_anonymous_hits_when_enabled(february):
    daily_df = hosts.host_days(february, count_anonymous=True)
    assert collect_sorted_rows(
        daily_df.filter("day = 2").select(*METRIC_ARRAY_COLUMNS)
    ) == [(1, 0)]


def test_exported_json_is_minimally_escaped_and_round_trips(spark, february):
    browser = '\x00\x1f\b\f\n\r\t"\\/\x7fé🎯'
    activity_df = devices.build_device_activity(
        february.limit(1).withColumn("browser_type", lit(browser))
    )
    json_text, parsed = activity_df.select(
        to_json(ACTIVITY_COLUMN), parse_datemap(to_json(ACTIVITY_COLUMN))
    ).first()
    assert (
        json_text == '{"\\u0000\\u001F\\b\\f\\n\\r\\t\\"\\\\/\x7fé🎯":["2024-02-01"]}'
    )
    assert parsed == {browser: [date(2024, 2, 1)]}


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (devices.user_devices_merge, sql.MERGED_DEVICE_ACTIVITY),
        (devices.user_devices_insert_ignore, sql.NEW_PAIR_DEVICE_ACTIVITY),
        (devices.user_devices_json_export, sql.DEVICE_ACTIVITY_JSON),
        (devices.datelist_int_migration, sql.ARCHIVE_WITH_INTEGER_DATES),
        (devices.device_browser_scd, sql.BROWSER_HISTORY),
        (hosts.hosts_cumulated_load, sql.HOST_DATELISTS),
        (hosts.host_activity_reduced_additive, sql.ADDITIVE_HOST_MONTHLY_ARRAYS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_is_idempotent(spark, awkward, location, job, expected):
    job(spark, awkward, location)
    assert_matches_sql(job(spark, awkward, location), expected, awkward)


def test_incremental_scd_matches_full_rebuild_and_expands_to_weekly_rows(
    spark, awkward, location
):
    hits_df = read_input(spark, awkward, "web_events")
    history_table = Table(spark, location, devices.BROWSER_HISTORY).create()
    devices.backfill_browser_history(
        history_table, hits_df, last_week=date(2023, 2, 13)
    )
    closed_version_files = {
        file for file in history_table.read().inputFiles() if "=2023-02-13" not in file
    }
    for _ in range(2):
        devices.advance_browser_history(
            history_table, hits_df, through=date(2023, 3, 12)
        )
    assert closed_version_files and closed_version_files <= set(
        history_table.read().inputFiles()
    )
    assert_matches_sql(history_table.read(), sql.BROWSER_HISTORY, awkward)

    weekly_df = devices.get_latest_browser_per_week(hits_df)
    expanded_df = expand_versions(history_table.read(), devices.BROWSER_VERSIONS)
    assert collect_sorted_rows(
        expanded_df.select(*weekly_df.columns)
    ) == collect_sorted_rows(weekly_df)


def test_browser_scd_assigns_week_to_max_timestamp(spark, tmp_path):
    hits = [
        (1, 1, "b", "h", "/", event_time, None)
        for event_time in (datetime(2023, 1, 1), datetime.max)
    ]
    data_dir = write_inputs(tmp_path, web_events=hits)
    assert_matches_sql(
        devices.device_browser_scd(spark, data_dir), sql.BROWSER_HISTORY, data_dir
    )


def test_daily_load_rewrites_only_affected_month_partition(spark, awkward, location):
    hits_df = read_input(spark, awkward, "web_events")
    table = Table(spark, location, hosts.HOST_MONTHS).create()
    hosts.load_host_days(table, hosts.host_days(hits_df))
    files_before = set(table.read().inputFiles())
    hosts.load_host_days(
        table, hosts.host_days(hits_df.filter("date(event_time) = '2023-02-28'"))
    )

    rewritten_files = files_before - set(table.read().inputFiles())
    assert rewritten_files and all(
        "month=2023-02-01" in file for file in rewritten_files
    )
    assert_matches_sql(table.read(), sql.HOST_MONTHLY_ARRAYS, awkward)


def test_late_data_restatement_matches_full_load(spark, awkward, location):
    hosts.host_late_restatement(spark, awkward, location)
    restated_df = Table(spark, location, hosts.HOST_MONTHS).read()
    assert_matches_sql(restated_df, sql.HOST_MONTHLY_ARRAYS, awkward)


def test_resumed_run_loads_new_hits_into_all_targets(spark, awkward, location):
    hits_df = read_input(spark, awkward, "web_events")
    initial_hits_df = hits_df.filter("event_time < '2023-02-01'")
    assert daily_run.load_web_facts(initial_hits_df, location, max_targets=1) == [
        "user_devices_cumulated"
    ]
    assert len(daily_run.load_web_facts(hits_df, location)) == 3
    assert_matches_sql(
        daily_run.count_web_facts(spark, location), sql.WEB_TABLE_COUNTS, awkward
    )


def test_crawler_purge_matches_load_without_crawlers(spark, awkward, tmp_path):
    purged_path = str(tmp_path / "purged")
    clean_path = str(tmp_path / "clean")
    hits_df = read_input(spark, awkward, "web_events")
    daily_run.load_web_facts(
        hits_df.filter("device_id IS NULL OR device_id NOT IN (3, 6)"), clean_path
    )
    for _ in range(2):
        crawlers.web_facts_crawler_purge(spark, awkward, purged_path)
        for spec in daily_run.TARGETS:
            actual_df, expected_df = (
                Table(spark, path, spec).read() for path in (purged_path, clean_path)
            )
            assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@pytest.fixture
def busy_day(tmp_path) -> str:
    """Write inputs for one user: many on-time hits on one day and a late-arriving hit on another."""
    jan_1 = datetime(2023, 1, 1)
    jan_2 = datetime(2023, 1, 2)
    hits = [(1, 1, "b", "h", "/", jan_2, jan_2)] * 2_000 + [
        (1, 1, "b", "h", "/", jan_1, jan_2)
    ]
    return write_inputs(tmp_path / "busy", web_events=hits, devices=[(1, "b", "tv")])


def test_hits_are_aggregated_before_device_join(spark, busy_day, as_on_large_data):
    assert count_shuffle_rows(host_reports.host_device_share(spark, busy_day)) < 10


def test_only_days_with_late_hits_are_recomputed(
    spark, busy_day, location, as_on_large_data, monkeypatch
):
    shuffle_row_counts = []
    monkeypatch.setattr(
        hosts,
        "load_host_days",
        lambda _, daily_df: shuffle_row_counts.append(count_shuffle_rows(daily_df)),
    )
    hits_df = read_input(spark, busy_day, "web_events")
    hits_df = hits_df.withColumn("user_id", monotonically_increasing_id())
    hosts.restate_late_days(Table(spark, location, hosts.HOST_MONTHS), hits_df)
    assert shuffle_row_counts == [2]
