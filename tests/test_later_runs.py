"""Loading two deliveries in separate runs gives the same result as loading both at once."""

from datetime import date, datetime

import pytest

from factfold.cli import main
from factfold.plans.actors import dimension
from factfold.plans.actors import sql as actors_sql
from factfold.plans.actors.model import ACTORS_HISTORY
from factfold.plans.games import box_scores
from factfold.plans.games import sql as games_sql
from factfold.plans.matches import facts, intake
from factfold.plans.matches import sql as matches_sql
from factfold.plans.web import daily_run, devices, host_reports, hosts
from factfold.plans.web import sql as web_sql
from factfold.sources.tables import Table
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, collect_sorted_rows, write_inputs

# For each table split across two deliveries, a predicate selecting the rows of the second.
LATER_RUN_PREDICATES = {
    "web_events": lambda row: row[5] is not None and row[5].date() == date(2023, 3, 12),
    "game_details": lambda row: row[0] % 2 == 0,
    "match_csv_lines": lambda row: row[0] == "matches-b.csv",
}


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory) -> list[str]:
    tables = generate_edge_case_tables(seed=1)

    def write_delivery(is_later_run: bool) -> str:
        split_tables = {
            name: [row for row in tables[name] if predicate(row) == is_later_run]
            for name, predicate in LATER_RUN_PREDICATES.items()
        }
        return write_inputs(
            tmp_path_factory.mktemp("delivery"), **tables | split_tables
        )

    return [write_delivery(is_later_run=False), write_delivery(is_later_run=True)]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (intake.matches_csv_append, matches_sql.MATCHES_AFTER_INGESTION),
        (box_scores.game_details_dedup, games_sql.DEDUPLICATED_ROWS),
        (devices.user_devices_merge, web_sql.MERGED_DEVICE_ACTIVITY),
        (hosts.hosts_cumulated_load, web_sql.HOST_DATELISTS),
        (hosts.host_activity_reduced_load, web_sql.HOST_MONTHLY_ARRAYS),
        (daily_run.web_facts_daily_run, web_sql.WEB_TABLE_COUNTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_incremental_loads_match_full_load(
    spark, awkward, deliveries, location, start_new_run, either_merge, job, expected
):
    job(spark, deliveries[0], location)
    start_new_run()
    assert_matches_sql(job(spark, deliveries[1], location), expected, awkward)


def test_cli_loads_single_web_day(spark, awkward, deliveries, location):
    daily_run.web_facts_one_day_load(spark, deliveries[0], location)
    main(
        ["load_web_day", "2023-03-12", f"{deliveries[1]}/web_events.parquet", location]
    )
    counts_df = daily_run.count_web_facts(spark, location)
    assert_matches_sql(counts_df, web_sql.WEB_TABLE_COUNTS, awkward)


def test_cli_loads_box_scores(spark, awkward, deliveries, location):
    for delivery_dir in (*deliveries, deliveries[0]):
        main(["load_box_scores", f"{delivery_dir}/game_details.parquet", location])
    stored_df = Table(spark, location, box_scores.GAME_DETAILS).read()
    assert_matches_sql(stored_df, games_sql.DEDUPLICATED_ROWS, awkward)


def test_cli_builds_actor_history_without_credits_input(spark, awkward, location):
    dimension.actors_snapshot_backfill(spark, awkward, location)
    for step_args in (
        ["2020", "backfill"],
        ["2021", "increment"],
        ["2020", "backfill"],
    ):
        main(["update_actor_history", location, *step_args])
    dimension.actors_scd_increment(spark, f"{location}/no credits", location)
    stored_df = Table(spark, location, ACTORS_HISTORY).read()
    assert_matches_sql(stored_df, actors_sql.TWO_YEAR_HISTORIES, awkward)


def test_additive_load_requires_new_batch_id_for_new_hits(spark, tmp_path, location):
    def write_undated_delivery(day: int) -> str:
        hits = [
            (user_id, 1, "b", "h", "/", datetime(2023, 2, day), None)
            for user_id in (1, 2)
        ]
        return write_inputs(tmp_path / str(day), web_events=hits)

    first_dir = write_undated_delivery(1)
    second_dir = write_undated_delivery(2)
    hosts.host_activity_reduced_additive(spark, first_dir, location)
    with pytest.raises(ValueError, match="undated"):
        hosts.host_activity_reduced_additive(spark, second_dir, location)
    activity_df = hosts.host_activity_reduced_additive(
        spark, second_dir, location, batch_id="second"
    )
    assert activity_df.first().hit_array[:3] == [2, 2, 0]

    trend = host_reports.host_monthly_trend(spark, first_dir, location).first()
    assert trend.running_hits == [2] + [4] * 27
    with pytest.raises(ValueError, match="'add' into 31 slots"):
        hosts.host_activity_reduced_load(spark, first_dir, location)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_compacted_facts_have_one_file_per_bucket(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    layout_df = facts.bucketed_tables_compaction(spark, data_dir)
    counts_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, match_id, count(*) AS row_count FROM {name} GROUP BY ALL"
        for name in facts.FACT_TABLES
    )
    assert_matches_sql(
        layout_df.select("table_name", "match_id", "row_count"), counts_sql, data_dir
    )
    rows = collect_sorted_rows(layout_df)
    assert len({(row[1], row[3]) for row in rows}) == len({row[1] for row in rows})
    assert len({(row[0], row[3]) for row in rows}) == len(
        {(row[0], *row[3:]) for row in rows}
    )
