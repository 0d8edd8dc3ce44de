"""Physical plans have the shuffle, broadcast and pushdown properties that jobs need at scale."""

from datetime import datetime
from functools import partial

import pytest

from factfold.operators import graph
from factfold.plans.actors.model import build_history_as_of, build_yearly_rollup
from factfold.plans.games.box_scores import deduplicate_box_scores
from factfold.plans.matches import facts, intake, pair_weighted, rankings
from factfold.plans.web import devices, users
from factfold.runtime import workspace
from factfold.sources.inputs import read_input
from factfold.sources.tables import Table
from factfold.streaming.matches import (
    ARRIVED_MATCHES,
    SPREE_COUNTS,
    follow_killing_sprees,
)
from factfold.streaming.replay import replay
from factfold.streaming.web import COUNTED_VISITS, follow_host_months
from tests.support import (
    physical_plan,
    collect_sorted_rows,
    count_shuffle_rows,
    write_inputs,
)

pytestmark = pytest.mark.usefixtures("as_on_large_data")


def count_shuffles(df) -> int:
    return physical_plan(df).count("- Exchange ")


@pytest.mark.parametrize("job", [facts.bucketed_match_join, facts.bucketed_player_join])
def test_bucketed_joins_do_not_shuffle(spark, typical, job):
    plan = physical_plan(job(spark, typical))
    assert "Exchange" not in plan
    assert plan.count("SortMergeJoin") == 2
    assert plan.count("SelectedBucketsCount: 16 out of 16") == 3


def test_appending_matches_preserves_bucketing(spark, typical):
    match_counts_df = (
        intake.matches_csv_append(spark, typical).groupBy("match_id").count()
    )
    assert count_shuffles(match_counts_df) == 0


def test_lookup_is_broadcast_with_auto_broadcast_disabled(spark, typical):
    enriched_df = facts.awards_with_medals(spark, typical)
    assert "BroadcastHashJoin" in physical_plan(enriched_df)
    assert count_shuffles(enriched_df) == 0


def test_history_uses_two_shuffles_and_prunes_film_list(spark, typical):
    history_df = build_history_as_of(
        build_yearly_rollup(read_input(spark, typical, "actor_films")), 2021
    )
    assert count_shuffles(history_df) == 2
    assert "collect_list" not in physical_plan(history_df)
    assert "struct<actorid:string,year:int,rating:decimal(3,1)>" in physical_plan(
        history_df
    )


def test_date_range_and_null_filters_are_pushed_down(spark, typical, configure):
    configure("spark.sql.maxMetadataStringLength", 1_000)
    hits_df = read_input(spark, typical, "web_events")
    plan = physical_plan(
        devices.build_device_activity(hits_df, devices.FIRST_DAY, devices.LAST_DAY)
    )
    pushed_filters = plan.partition("PushedFilters")[2]
    for condition in (
        "GreaterThanOrEqual(event_time",
        "LessThan(event_time",
        "IsNotNull(user_id)",
    ):
        assert condition in pushed_filters
    assert "url" not in pushed_filters


def test_window_group_limit_is_applied_before_shuffle(spark, typical):
    box_scores_df = deduplicate_box_scores(read_input(spark, typical, "game_details"))
    assert "row_number(), 1, Partial" in physical_plan(box_scores_df)
    top_players_df = rankings.top_players_per_playlist(spark, typical)
    assert "row_number(), 10, Partial" in physical_plan(top_players_df)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (users.user_sessions, 1),
        (users.user_activity_streaks, 1),
        (users.web_events_drop_repeats, 1),
        (pair_weighted.pair_weighted_playlist_map_summary, 4),
        (devices.archive_activity_unnest, 0),
    ],
)
def test_number_of_shuffles(spark, typical, job, expected):
    assert count_shuffles(job(spark, typical)) == expected


@pytest.fixture
def shuffled(monkeypatch) -> list[int]:
    """Record the number of rows shuffled by each materialized step of a job."""
    counts = []
    original_materialize = workspace.materialize

    def materialize_spy(df, *args):
        counts.append(count_shuffle_rows(df))
        return original_materialize(df, *args)

    for module in (workspace, graph):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    return counts


def test_graph_search_shuffles_edges_only_once(spark, shuffled):
    edges_df = spark.range(4_000).selectExpr("id AS actor", "id div 2 AS film")
    distances_df = graph.compute_shortest_distances(
        edges_df, "actor", "film", edges_df.filter("actor = 0")
    )
    assert collect_sorted_rows(distances_df) == [(0, 0), (1, 1)]
    assert sum(count > 10 for count in shuffled) == 1


def test_awards_micro_batch_does_not_shuffle_stored_matches(
    spark, tmp_path, location, shuffled
):
    tables = {
        "medals_matches_players": [("7", "player", 1, 2)],
        "played_matches": [],
        "medals": [(1, None, "Killing Spree", None)],
        "maps": [("m", "Harbour")],
    }
    data_dir = write_inputs(tmp_path / "inputs", **tables)
    awards_df, matches_df, medals_df, maps_df = (
        read_input(spark, data_dir, name) for name in tables
    )
    stored_matches_df = spark.range(4_000).selectExpr("id AS match_id", "'m' AS mapid")
    Table(spark, location, ARRIVED_MATCHES).create().append(stored_matches_df)
    run_stream = partial(
        follow_killing_sprees, medals=medals_df, maps=maps_df, location=location
    )
    replay([awards_df, matches_df], run_stream, batches_per_run=(1,))
    assert collect_sorted_rows(Table(spark, location, SPREE_COUNTS).read()) == [
        ("Harbour", 1, 2)
    ]
    assert max(shuffled) < 10


def test_hits_micro_batch_reads_only_matching_visit_partitions(
    spark, tmp_path, location
):
    visits_df = spark.range(1, 4).selectExpr("make_date(2023, 1, id)", "'h'", "1")
    visits_table = Table(spark, location, COUNTED_VISITS).create()
    visits_table.append(visits_df.toDF("visit_date", "host", "user_id"))
    # Deliberately corrupt the other date partitions so that reading one fails the stream.
    for file in tmp_path.glob("**/visit_date=2023-01-0[13]/*.parquet"):
        file.write_text("unreadable")
    hits = [
        (user_id, 1, "b", "h", "/", datetime(2023, 1, 2), None) for user_id in (1, 2)
    ]
    hits_df = read_input(
        spark, write_inputs(tmp_path / "inputs", web_events=hits), "web_events"
    )
    replay(
        [hits_df], partial(follow_host_months, location=location), batches_per_run=(1,)
    )
    assert visits_table.read(["2023-01-02"]).count() == 2
