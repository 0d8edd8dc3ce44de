"""Report variants equivalent to aggregating over the match-grain join.

That join pairs every detail row with every award in the same match, so each match is weighted by
its fan-out. These variants exist to reconcile with metrics that were computed that way; see
``rankings`` for the unweighted results. They multiply per-match counts without materializing
the pairs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from factfold.operators.joins import broadcast_enrich
from factfold.operators.ranking import build_ranking_order, add_row_number
from factfold.operators.skew import salted_join
from factfold.plans.matches.facts import MatchFacts, aggregate_match_details
from factfold.sources.inputs import read_input


def _compute_match_weights(facts: MatchFacts) -> DataFrame:
    """Return the matches that have both details and awards, with the aggregates of each."""
    award_counts = facts.awards.groupBy("match_id").agg(
        count("*").alias("award_rows"), count("medal_id").alias("medal_rows")
    )
    return facts.matches.join(aggregate_match_details(facts.details), "match_id").join(
        award_counts, "match_id"
    )


def _pair_weighted_sum(value_col: str, weight_col: str = "award_rows") -> Column:
    return F.sum(col(value_col) * col(weight_col))


def pair_weighted_player_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank medal winners by average kills of all players in their matches, weighted by awards."""
    facts = MatchFacts.read(spark, data_dir)
    match_totals = aggregate_match_details(facts.details).join(
        facts.matches, "match_id", "left_semi"
    )
    averages = (
        salted_join(
            facts.awards.select("match_id", "player_gamertag"),
            match_totals,
            ["match_id"],
        )
        .groupBy("player_gamertag")
        .agg(try_divide(F.sum("kills"), F.sum("scored_rows")).alias("avg_kills"))
    )
    return add_row_number(averages, build_ranking_order("avg_kills", "player_gamertag"))


def pair_weighted_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank playlists and maps separately by their number of detail-award pairs."""
    counts = (
        _compute_match_weights(MatchFacts.read(spark, data_dir))
        .unpivot(
            ["detail_rows", "award_rows"], ["playlist_id", "mapid"], "dimension", "id"
        )
        .groupBy("dimension", "id")
        .agg(_pair_weighted_sum("detail_rows").alias("times_played"))
    )
    return add_row_number(
        counts, build_ranking_order("times_played", "id"), within=["dimension"]
    )


def pair_weighted_map_medals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank map names by their number of detail-award pairs with any non-null ``medal_id``."""
    match_weights = _compute_match_weights(MatchFacts.read(spark, data_dir))
    counts = (
        broadcast_enrich(match_weights, read_input(spark, data_dir, "maps"), "mapid")
        .groupBy("name")
        .agg(
            _pair_weighted_sum("detail_rows", "medal_rows").alias("killing_spree_count")
        )
    )
    return add_row_number(counts, build_ranking_order("killing_spree_count", "name"))


def pair_weighted_playlist_map_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pair-weighted average kills and the pair count per playlist and map."""
    return (
        _compute_match_weights(MatchFacts.read(spark, data_dir))
        .groupBy("playlist_id", "mapid")
        .agg(
            try_divide(
                _pair_weighted_sum("kills"), _pair_weighted_sum("scored_rows")
            ).alias("avg_kills"),
            _pair_weighted_sum("detail_rows").alias("total_plays"),
        )
    )
