"""Compare each SQL-expressible job with its reference query on typical, edge-case and empty data."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from factfold.cli import find_jobs
from factfold.plans.actors import sql as actors_sql
from factfold.plans.audit import sql as audit_sql
from factfold.plans.games import sql as games_sql
from factfold.plans.matches import sql as matches_sql
from factfold.plans.web import sql as web_sql
from tests.support import assert_matches_sql, physical_plan

EXPECTED = {
    "actor_year_rollup": actors_sql.YEARLY_ROLLUP,
    "actors_yearly_load": actors_sql.LATEST_SNAPSHOT,
    "actors_snapshot_backfill": actors_sql.ALL_SNAPSHOTS,
    "actor_change_streaks": actors_sql.CHANGE_STREAKS,
    "actors_scd_backfill": actors_sql.HISTORY,
    "actors_scd_increment": actors_sql.HISTORY,
    "actors_dimension_catch_up": actors_sql.YEARLY_TABLE_COUNTS,
    "actors_history_from_stored": actors_sql.TWO_YEAR_HISTORIES,
    "actors_history_repair": actors_sql.REPAIRED_HISTORY,
    "actor_films_upsert": actors_sql.CORRECTED_CREDITS,
    "actors_scd_restatement": actors_sql.HISTORY_CHANGES,
    "credits_with_prior_class": actors_sql.CREDITS_WITH_PRIOR_CLASS,
    "actor_class_transitions": actors_sql.CLASS_TRANSITIONS,
    "actor_class_headcount": actors_sql.CLASS_HEADCOUNT,
    "actor_comebacks": actors_sql.COMEBACKS,
    "actor_career_summary": actors_sql.CAREER_SUMMARY,
    "game_details_dedup": games_sql.DEDUPLICATED_ROWS,
    "game_details_duplicate_report": games_sql.DUPLICATE_ROWS,
    "game_details_batch_load": games_sql.SECOND_BATCH_CHANGES,
    "team_game_totals": games_sql.TEAM_GAME_TOTALS,
    "raw_constraint_violations": audit_sql.CONSTRAINT_VIOLATIONS,
    "late_arrival_profile": audit_sql.LATE_ARRIVALS,
    "user_devices_load": web_sql.JANUARY_DEVICE_ACTIVITY,
    "user_devices_merge": web_sql.MERGED_DEVICE_ACTIVITY,
    "user_devices_insert_ignore": web_sql.NEW_PAIR_DEVICE_ACTIVITY,
    "user_devices_json_export": web_sql.DEVICE_ACTIVITY_JSON,
    "datelist_int_migration": web_sql.ARCHIVE_WITH_INTEGER_DATES,
    "archive_activity_unnest": web_sql.ARCHIVED_DAYS,
    "user_browser_datelist": web_sql.REGISTERED_BROWSER_DAYS,
    "user_activity_bitmask": web_sql.ACTIVITY_BITMASKS,
    "device_browser_scd": web_sql.BROWSER_HISTORY,
    "hosts_cumulated_load": web_sql.HOST_DATELISTS,
    "host_activity_reduced_load": web_sql.HOST_MONTHLY_ARRAYS,
    "host_activity_reduced_additive": web_sql.ADDITIVE_HOST_MONTHLY_ARRAYS,
    "host_activity_reduced_all_hits": web_sql.HOST_MONTHLY_ARRAYS_ALL_HITS,
    "host_late_restatement": web_sql.LATE_HIT_CORRECTIONS,
    "host_daily_metrics": web_sql.HOST_DAILY_METRICS,
    "host_quiet_gaps": web_sql.HOST_INACTIVITY_GAPS,
    "host_monthly_trend": web_sql.HOST_MONTHLY_TREND,
    "all_hosts_monthly_arrays": web_sql.ALL_HOSTS_MONTHLY_ARRAYS,
    "host_device_share": web_sql.HOST_DEVICE_SHARE,
    "web_facts_daily_run": web_sql.WEB_TABLE_COUNTS,
    "web_facts_one_day_load": web_sql.WEB_ROWS_AFTER_ONE_DAY,
    "web_facts_crawler_purge": web_sql.CRAWLER_CORRECTIONS,
    "web_events_drop_repeats": web_sql.DISTINCT_HITS,
    "active_users_rolling": web_sql.ROLLING_ACTIVE_USERS,
    "user_growth_accounting": web_sql.GROWTH_ACCOUNTING,
    "user_retention_cohorts": web_sql.RETENTION_COHORTS,
    "user_activity_streaks": web_sql.ACTIVITY_STREAKS,
    "user_sessions": web_sql.SESSIONS,
    "player_performance": matches_sql.PLAYER_PERFORMANCE,
    "bucketed_match_join": matches_sql.MATCH_GRAIN_JOIN,
    "bucketed_player_join": matches_sql.PLAYER_GRAIN_JOIN,
    "awards_with_medals": matches_sql.AWARDS_WITH_MEDALS,
    "medals_maps_by_name": matches_sql.MEDAL_MAP_NAME_JOIN,
    "dimension_values": matches_sql.DIMENSION_VALUES,
    "top_players_by_kills": matches_sql.PLAYER_RANKING,
    "top_playlists": matches_sql.PLAYLIST_RANKING,
    "top_maps": matches_sql.MAP_RANKING,
    "top_maps_by_medal": matches_sql.SPREE_RANKING,
    "top_players_per_playlist": matches_sql.BEST_PLAYERS_PER_PLAYLIST,
    "pair_weighted_player_ranking": matches_sql.PAIR_WEIGHTED_PLAYER_RANKING,
    "pair_weighted_play_counts": matches_sql.PAIR_WEIGHTED_PLAY_COUNTS,
    "pair_weighted_map_medals": matches_sql.PAIR_WEIGHTED_MAP_MEDALS,
    "pair_weighted_playlist_map_summary": matches_sql.PAIR_WEIGHTED_PLAYLIST_MAP_SUMMARY,
    "playlist_map_summary": matches_sql.PLAYLIST_MAP_SUMMARY,
    "map_medal_mix": matches_sql.MAP_MEDAL_MIX,
    "match_orphans": matches_sql.INCOMPLETE_MATCHES,
    "match_scorecards": matches_sql.SCORECARDS,
    "player_career_stats": matches_sql.CAREER_STATS,
    "player_monthly_reduced": matches_sql.PLAYER_MONTHLY_ARRAYS,
    "match_analysis_job": matches_sql.TOP_ANSWERS,
    "player_performance_csv_load": matches_sql.VALID_PERFORMANCE_RECORDS,
    "matches_csv_append": matches_sql.MATCHES_AFTER_INGESTION,
    "csv_schema_inference": matches_sql.INFERRED_CSV_SCHEMAS,
    "stream_hosts_cumulated": web_sql.HOST_DATELISTS,
    "stream_user_devices": web_sql.ALL_DEVICE_ACTIVITY,
    "stream_host_activity_reduced": web_sql.HOST_MONTHLY_ARRAYS,
    "stream_game_details_dedup": games_sql.DEDUPLICATED_ROWS,
    "stream_player_kill_averages": matches_sql.KILL_TOTALS,
    "stream_killing_spree_maps": matches_sql.SPREE_COUNTS,
    "stream_actors_scd": actors_sql.CORRECTED_HISTORY,
}


@pytest.fixture(scope="module", params=["typical", "awkward", "empty"])
def comparisons(request, spark):
    """Yield a mapping from each selected job's name to the future for its SQL comparison.

    Comparisons run concurrently because small jobs leave cores idle. The edge-case dataset
    (``awkward``) uses the large-table merge path; the others use the small-table path.
    """
    data_dir = request.getfixturevalue(request.param)
    jobs = find_jobs()

    def check_job(name: str) -> None:
        result_df = jobs[name](spark, data_dir)
        assert_matches_sql(result_df, EXPECTED[name], data_dir)
        plan = physical_plan(result_df)
        assert not any(
            node in plan for node in ("EvalPython", "Cartesian", "NestedLoopJoin")
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    job_names = [case["name"] for case in cases if case["comparisons"] == request.param]
    pool = ThreadPoolExecutor(6)
    with pytest.MonkeyPatch.context() as patch:
        if request.param == "awkward":
            patch.setattr("factfold.sources.tables.MAX_UNSPLIT_BYTES", 0)
        yield {
            name: pool.submit(inheritable_thread_target(spark)(check_job), name)
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_reference_sql(comparisons: dict[str, Future], name):
    comparisons[name].result()
