"""Streams recover from a mid-batch failure without losing or duplicating data."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from factfold.plans.actors import sql as actors_sql
from factfold.plans.games import sql as games_sql
from factfold.plans.matches import sql as matches_sql
from factfold.plans.web import sql as web_sql
from factfold.sources.inputs import read_input
from factfold.sources.tables import Table, TableSpec
from factfold.streaming import actors, games, matches, web
from factfold.streaming.replay import replay, replay_inputs
from factfold.streaming.runner import apply_batch_once, drain
from tests.support import assert_matches_sql, collect_sorted_rows

MONTHLY_ACTIVITY_CASE = (
    web,
    web.stream_host_activity_reduced,
    web_sql.HOST_MONTHLY_ARRAYS,
)
KILLING_SPREE_CASE = (
    matches,
    matches.stream_killing_spree_maps,
    matches_sql.SPREE_COUNTS,
)

# Keyed by table name; the job is made to crash right after publishing a load to that table.
CRASH_RECOVERY_CASES = {
    "hosts_cumulated": (web, web.stream_hosts_cumulated, web_sql.HOST_DATELISTS),
    "user_devices_cumulated": (
        web,
        web.stream_user_devices,
        web_sql.ALL_DEVICE_ACTIVITY,
    ),
    "host_activity_reduced": MONTHLY_ACTIVITY_CASE,
    "host_counted_visits": MONTHLY_ACTIVITY_CASE,
    "game_details": (
        games,
        games.stream_game_details_dedup,
        games_sql.DEDUPLICATED_ROWS,
    ),
    "player_kill_averages": (
        matches,
        matches.stream_player_kill_averages,
        matches_sql.KILL_TOTALS,
    ),
    "arrived_matches": KILLING_SPREE_CASE,
    "map_killing_sprees": KILLING_SPREE_CASE,
    "sprees_awaiting_match": KILLING_SPREE_CASE,
    "actor_films": (actors, actors.stream_actors_scd, actors_sql.CORRECTED_HISTORY),
}


@pytest.mark.parametrize("table_name", CRASH_RECOVERY_CASES)
def test_stream_recovers_from_crash_after_publish(
    spark, awkward, monkeypatch, table_name
):
    module, job, expected = CRASH_RECOVERY_CASES[table_name]
    original_publish = Table._publish
    loads = []
    restarts = []

    def fail_after_second_load(table: Table, *args) -> None:
        original_publish(table, *args)
        if table.spec.name == table_name and table.is_loaded():
            loads.append(args)
            if len(loads) == 2:
                raise OSError("the machine is gone")

    def drain_with_restart(*args, **kwargs) -> None:
        try:
            drain(*args, **kwargs)
        except StreamingQueryException as exc:
            restarts.append(exc)
            drain(*args, **kwargs)

    monkeypatch.setattr(Table, "_publish", fail_after_second_load)
    monkeypatch.setattr(module, "drain", drain_with_restart)
    assert_matches_sql(job(spark, awkward), expected, awkward)
    assert len(restarts) == 1


def test_replay_delivers_each_row_exactly_once_across_runs(spark, location):
    runs = []

    def run_stream(stream_df) -> None:
        runs.append({})
        drain(
            stream_df,
            location,
            "ids",
            lambda batch_df, batch_id: runs[-1].update({batch_id: batch_df.collect()}),
        )

    replay([spark.range(100)], run_stream, batches_per_run=(2, 3))
    assert [list(run) for run in runs] == [[0, 1], [2, 3, 4]]
    delivered_ids = [row.id for run in runs for rows in run.values() for row in rows]
    assert sorted(delivered_ids) == list(range(100))


def test_batch_from_new_checkpoint_is_not_skipped_as_replay(spark, location):
    table = Table(spark, location, TableSpec("ids", "id bigint")).create()

    def append_batch(batch_df, batch_id: int) -> None:
        apply_batch_once(table, batch_id, partial(table.append, batch_df))

    for name in ("first", "second"):
        run_stream = partial(
            drain, location=location, name=name, apply_batch=append_batch
        )
        replay([spark.range(10)], run_stream, batches_per_run=(1,))
    assert table.read().count() == 20


@pytest.mark.parametrize("partition_by", [None, "name"])
def test_multi_file_table_is_streamed_in_place_unless_partitioned(
    spark, awkward, tmp_path, location, partition_by
):
    maps_df = read_input(spark, awkward, "maps")
    runs = []
    in_place_flags = set()
    maps_df.repartition(6).write.parquet(
        str(tmp_path / "maps.parquet"), partitionBy=partition_by
    )

    def collect_batch(batch_df, _batch_id: int) -> None:
        for *row, file_path in collect_sorted_rows(batch_df):
            runs[-1].append(tuple(row))
            in_place_flags.add("maps.parquet" in file_path)

    def run_stream(stream_df) -> None:
        runs.append([])
        drain(
            stream_df.select("*", "_metadata.file_path"),
            location,
            "maps",
            collect_batch,
        )

    replay_inputs(spark, ["maps"], str(tmp_path), run_stream)
    expected = collect_sorted_rows(read_input(spark, str(tmp_path), "maps"))
    assert all(runs) and sorted(runs[0] + runs[1]) == sorted(expected)
    assert in_place_flags == {partition_by is None}
