"""Incrementally update player kill averages and Killing Spree counts from match result streams."""

from functools import partial
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from factfold.functions.aggregates import total
from factfold.operators.joins import KeyFilter
from factfold.operators.merge import upsert_with_combiners, delete_matching, upsert
from factfold.plans.matches.rankings import (
    KILLING_SPREE,
    aggregate_match_awards,
    filter_awards_by_medal,
    aggregate_medals_by_map,
)
from factfold.runtime.workspace import intermediate_steps, new_scratch_path
from factfold.sources.inputs import read_input
from factfold.sources.tables import Table, TableSpec
from factfold.streaming.replay import replay_inputs
from factfold.streaming.runner import apply_batch_once, drain

KILL_AVERAGES = TableSpec(
    "player_kill_averages",
    "player_gamertag string, games bigint, kills bigint, avg_kills double",
)
SPREE_COUNTS = TableSpec(
    "map_killing_sprees", "name string, killing_spree_count bigint, medals_won bigint"
)
PENDING_SPREES = TableSpec(
    "sprees_awaiting_match", "match_id string, award_rows bigint, medals_won bigint"
)
ARRIVED_MATCHES = TableSpec("arrived_matches", "match_id string, mapid string")

_ADD_TOTALS = {"award_rows": add, "medals_won": add}


def follow_kill_averages(details: DataFrame, location: str) -> None:
    """Keep running totals per player in streaming state and upsert the rows each batch updates."""
    table = Table(details.sparkSession, location, KILL_AVERAGES).create()
    player_key = ["player_gamertag"]
    kills = col("player_total_kills")
    totals_df = (
        details.groupBy(*player_key)
        .agg(count(kills).alias("games"), total(kills).alias("kills"))
        .withColumn("avg_kills", try_divide("kills", "games"))
    )

    def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # A player's game count never decreases, so it serves as the version column.
        table.merge(
            batch_df, partial(upsert, keys=player_key, version="games"), on=player_key
        )

    drain(totals_df, location, KILL_AVERAGES.name, apply_batch, output_mode="update")


def follow_killing_sprees(
    awards: DataFrame,
    matches: DataFrame,
    medals: DataFrame,
    maps: DataFrame,
    location: str,
) -> None:
    """Count Killing Sprees per map name from separate award and match streams.

    Each record must be delivered only once. Awards are buffered as one aggregate row per match
    until that match arrives. A stream-stream join would keep every award in state indefinitely
    and shuffle all awards for a match to a single task.
    """
    counts_table, pending_table, matches_table = (
        Table(awards.sparkSession, location, spec).create()
        for spec in (SPREE_COUNTS, PENDING_SPREES, ARRIVED_MATCHES)
    )

    def add_counts(existing_df: DataFrame, increments_df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in ("killing_spree_count", "medals_won")
        )
        return existing_df.unionByName(increments_df).groupBy("name").agg(*sums)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_award = col("is_award")
        with intermediate_steps(counts_table.spark) as materialize:
            batch_df = materialize(batch_df)
            new_matches_df = batch_df.filter(~is_award).select("match_id", "mapid")
            apply_batch_once(
                matches_table, batch_id, partial(matches_table.append, new_matches_df)
            )
            # Only match ids in this batch, from either stream, can produce new join results.
            key_filter = KeyFilter(
                materialize(batch_df.select("match_id").distinct()), ["match_id"]
            )
            sprees_df = aggregate_match_awards(batch_df.filter(is_award))
            buffered_df = pending_table.read()
            pending_df = materialize(
                upsert_with_combiners(
                    key_filter.touched(buffered_df),
                    sprees_df,
                    ["match_id"],
                    _ADD_TOTALS,
                )
            )
            matched_df = materialize(
                pending_df.join(key_filter.touched(matches_table.read()), "match_id")
            )
            totals_df = add_counts(
                counts_table.read(), aggregate_medals_by_map(matched_df, maps)
            )
            unmatched_df = key_filter.untouched(buffered_df).union(
                delete_matching(pending_df, matched_df, ["match_id"])
            )
            # Commit counts first, so a retry after a failure between the two writes sees the
            # same pending awards.
            apply_batch_once(
                counts_table, batch_id, partial(counts_table.replace, totals_df)
            )
            apply_batch_once(
                pending_table, batch_id, partial(pending_table.replace, unmatched_df)
            )

    spree_awards_df = filter_awards_by_medal(awards, medals, KILLING_SPREE)
    events_df = spree_awards_df.select(
        lit(True).alias("is_award"), "match_id", "medal_count"
    )
    events_df = events_df.unionByName(
        matches.select(lit(False).alias("is_award"), "match_id", "mapid"),
        allowMissingColumns=True,
    )
    drain(events_df, location, SPREE_COUNTS.name, apply_batch)


def stream_player_kill_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay match details as a stream and return games, kills and average kills per player."""
    location = new_scratch_path(spark)
    run_job = partial(follow_kill_averages, location=location)
    replay_inputs(spark, ["match_details"], data_dir, run_job)
    return Table(spark, location, KILL_AVERAGES).read()


def stream_killing_spree_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Killing Sprees per map name after all awards and matches have streamed in."""
    location = new_scratch_path(spark)
    medals, maps = (read_input(spark, data_dir, name) for name in ("medals", "maps"))
    run_job = partial(
        follow_killing_sprees, medals=medals, maps=maps, location=location
    )
    replay_inputs(
        spark, ["medals_matches_players", "played_matches"], data_dir, run_job
    )
    return Table(spark, location, SPREE_COUNTS).read()
