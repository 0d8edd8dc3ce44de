"""Compare approximate aggregations with exact results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, length

from factfold.operators.sketches import (
    build_daily_sketches,
    find_frequent_values,
    estimate_rolling_distinct_counts,
)
from factfold.plans.audit.raw_tables import approx_hot_keys
from factfold.plans.matches.reports import approx_kill_percentiles
from factfold.plans.web.host_reports import approx_host_visitors
from factfold.plans.web.users import approx_active_users_rolling
from tests.support import collect_sorted_rows, collect_sql_rows


@pytest.fixture(params=["typical", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close(
    estimated_rows: list[tuple], exact_rows: list[tuple], num_exact_cols: int
) -> None:
    for actual, expected in zip(estimated_rows, exact_rows, strict=True):
        assert actual[:num_exact_cols] == expected[:num_exact_cols]
        assert actual[num_exact_cols:] == pytest.approx(
            expected[num_exact_cols:], rel=0.03, abs=1
        )


def test_approx_monthly_visitors_are_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT date_trunc('month', event_time)::DATE, host, count(*),
               count(DISTINCT event_time::DATE), count(DISTINCT user_id)
        FROM web_events WHERE event_time IS NOT NULL AND host IS NOT NULL AND user_id IS NOT NULL
        GROUP BY ALL"""
    assert_close(
        collect_sorted_rows(approx_host_visitors(spark, data_dir)),
        collect_sql_rows(exact_sql, data_dir),
        4,
    )


def test_approx_rolling_users_are_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT event_time::DATE + age::INT, count(*) FILTER (age = 0) AS hits,
               count(DISTINCT user_id) FILTER (age < 1), count(DISTINCT user_id) FILTER (age < 7),
               count(DISTINCT user_id)
        FROM (SELECT *, unnest(range(28)) AS age FROM web_events)
        WHERE event_time IS NOT NULL AND user_id IS NOT NULL GROUP BY 1 HAVING hits > 0"""
    estimated_rows = collect_sorted_rows(approx_active_users_rolling(spark, data_dir))
    assert_close(estimated_rows, collect_sql_rows(exact_sql, data_dir), 2)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    visits_df = spark.range(400_000).withColumn("user", col("id") % 300_000)
    day = date_from_unix_date((col("id") / 200_000).cast("int"))
    sketches_df = build_daily_sketches(visits_df, [], day, "user")
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 17_000
    *_, second_day = collect_sorted_rows(
        estimate_rolling_distinct_counts(sketches_df, [], [1, 2], "users")
    )
    assert second_day[2:] == pytest.approx((200_000, 300_000), rel=0.03)


def test_approx_hot_keys_are_within_tolerance(spark, data_dir):
    shares_sql = """
        SELECT name, value, count(*) / (SELECT count(*) FROM web_events)
        FROM (UNPIVOT (SELECT host, user_id::TEXT AS user_id, device_id::TEXT AS device_id
                       FROM web_events) ON COLUMNS(*))
        GROUP BY name, value"""
    exact_shares = {
        (column, value): share
        for column, value, share in collect_sql_rows(shares_sql, data_dir)
    }
    estimated_shares = {
        row[:2]: row[2] / row[3]
        for row in collect_sorted_rows(approx_hot_keys(spark, data_dir))
    }
    assert {
        key for key, share in exact_shares.items() if share >= 0.01
    } <= estimated_shares.keys()
    for key, share in estimated_shares.items():
        assert exact_shares[key] >= 0.005
        assert share == pytest.approx(exact_shares[key], abs=0.0025)


@pytest.mark.parametrize("where", ["id < 3000", "id >= 297000", "id % 100 = 0"])
def test_finds_value_at_exact_frequency_threshold_among_rare_values(spark, where):
    df = spark.range(300_000, numPartitions=7).selectExpr(f"if({where}, -1, id) AS key")
    assert [
        row.key_value for row in find_frequent_values(df, ["key"], 0.01).collect()
    ] == ["-1"]


def test_approx_kill_percentiles_are_within_rank_tolerance(spark, data_dir):
    kills_sql = """
        SELECT playlist_id, mapid, list(player_total_kills)
        FROM match_details JOIN played_matches USING (match_id)
        WHERE player_total_kills IS NOT NULL GROUP BY ALL"""
    estimated_rows = collect_sorted_rows(approx_kill_percentiles(spark, data_dir))
    for row, (*group_key, kills) in zip(
        estimated_rows, collect_sql_rows(kills_sql, data_dir), strict=True
    ):
        assert row[:3] == (*group_key, len(kills))
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99), strict=True):
            assert estimate in kills
            assert sum(k < estimate for k in kills) / len(kills) <= quantile + 0.001
            assert sum(k <= estimate for k in kills) / len(kills) >= quantile - 0.001
