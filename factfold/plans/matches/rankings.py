"""Rankings of players by kills, playlists and maps by play count, and maps by killing sprees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from factfold.functions.aggregates import total
from factfold.functions.nulls import all_not_null
from factfold.operators.joins import broadcast_enrich
from factfold.operators.ranking import build_ranking_order, add_row_number, top_k
from factfold.plans.matches.facts import MatchFacts, join_match_attributes
from factfold.sources.inputs import read_input

# The exact name of the medal that the spree reports count.
KILLING_SPREE = "Killing Spree"


def compute_kill_averages(details: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``games`` with non-null kills and ``avg_kills`` per ``group_cols`` and player."""
    return details.groupBy(*group_cols, "player_gamertag").agg(
        count("player_total_kills").alias("games"),
        avg("player_total_kills").alias("avg_kills"),
    )


def count_matches_by(matches: DataFrame, group_col: str) -> DataFrame:
    """Count matches per value of ``group_col``."""
    return matches.groupBy(group_col).agg(count("*").alias("times_played"))


def filter_awards_by_medal(
    awards: DataFrame, medals: DataFrame, medal_name: str
) -> DataFrame:
    """Filter batch or streaming awards to all medals named exactly ``medal_name``."""
    medal_ids = medals.filter(col("name") == medal_name).select("medal_id")
    return broadcast_enrich(
        awards.filter(all_not_null("match_id")), medal_ids, "medal_id", "left_semi"
    )


def aggregate_match_awards(awards: DataFrame) -> DataFrame:
    """Compute ``award_rows`` and total ``medals_won`` per match."""
    return awards.groupBy("match_id").agg(
        count("*").alias("award_rows"), total("medal_count").alias("medals_won")
    )


def aggregate_medals_by_map(award_totals: DataFrame, maps: DataFrame) -> DataFrame:
    """Inner join to maps on ``mapid`` and sum ``award_rows`` and ``medals_won`` per map name."""
    return (
        broadcast_enrich(award_totals, maps, "mapid")
        .groupBy("name")
        .agg(
            total("award_rows").alias("killing_spree_count"),
            total("medals_won").alias("medals_won"),
        )
    )


def top_players_by_kills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all players by average kills per game."""
    averages = compute_kill_averages(read_input(spark, data_dir, "match_details"))
    return add_row_number(averages, build_ranking_order("avg_kills", "player_gamertag"))


def top_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all playlists by match count."""
    play_counts = count_matches_by(
        read_input(spark, data_dir, "played_matches"), "playlist_id"
    )
    return add_row_number(
        play_counts, build_ranking_order("times_played", "playlist_id")
    )


def top_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all played maps by match count, including map names where available."""
    play_counts = count_matches_by(
        read_input(spark, data_dir, "played_matches"), "mapid"
    )
    enriched = broadcast_enrich(
        play_counts, read_input(spark, data_dir, "maps"), "mapid", "left"
    )
    return add_row_number(
        enriched.select("mapid", "name", "times_played"),
        build_ranking_order("times_played", "mapid"),
    )


def top_maps_by_medal(
    spark: SparkSession,
    data_dir: str,
    medal: str = KILLING_SPREE,
    rank_by: str = "killing_spree_count",
) -> DataFrame:
    """Rank map names by the number of award rows for the given medal.

    With ``rank_by="medals_won"``, each award row is weighted by its ``medal_count``.
    """
    facts = MatchFacts.read(spark, data_dir)
    medals = read_input(spark, data_dir, "medals")
    maps = read_input(spark, data_dir, "maps")
    match_totals = aggregate_match_awards(
        filter_awards_by_medal(facts.awards, medals, medal)
    )
    map_totals = aggregate_medals_by_map(
        match_totals.join(facts.matches, "match_id"), maps
    )
    return add_row_number(map_totals, build_ranking_order(rank_by, "name"))


def top_players_per_playlist(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top ``places`` players in each playlist by average kills per game."""
    facts = MatchFacts.read(spark, data_dir)
    kills = facts.details.select("match_id", "player_gamertag", "player_total_kills")
    kills_with_playlist = join_match_attributes(
        kills.filter(all_not_null(*kills.columns)),
        facts.matches.filter(all_not_null("playlist_id")),
        "playlist_id",
    )
    averages = compute_kill_averages(kills_with_playlist, "playlist_id")
    top_players = top_k(
        averages,
        build_ranking_order("avg_kills", "player_gamertag"),
        places,
        ["playlist_id"],
    )
    return top_players.select(
        "playlist_id", "position", "player_gamertag", "games", "avg_kills"
    )
