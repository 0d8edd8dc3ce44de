"""Summaries per playlist, map, match and player that avoid double counting from join fan-out."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from factfold.functions.aggregates import sorted_list, total
from factfold.functions.dates import to_local_date
from factfold.functions.nulls import all_not_null
from factfold.operators.joins import broadcast_enrich
from factfold.operators.reduced import aggregate_daily_metrics, reduce_monthly
from factfold.operators.skew import HotKeys
from factfold.plans.matches.facts import (
    MatchFacts,
    aggregate_match_details,
    join_match_attributes,
)
from factfold.runtime.workspace import new_scratch_path
from factfold.sources.inputs import read_input
from factfold.sources.tables import Table, TableSpec

MATCH_PLAYER_KEY = ["match_id", "player_gamertag"]

SCORECARDS = TableSpec(
    "match_scorecards",
    "match_id string, playlist_id string, map_name string, "
    "players array<struct<player_gamertag:string,kills:bigint,"
    "medals:array<struct<medal_id:bigint,medal_count:bigint>>>>",
    key=("match_id",),
)


def playlist_map_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average kills and the number of matches with details per playlist and map."""
    facts = MatchFacts.read(spark, data_dir)
    return (
        aggregate_match_details(facts.details)
        .join(facts.matches, "match_id")
        .groupBy("playlist_id", "mapid")
        .agg(
            try_divide(F.sum("kills"), F.sum("scored_rows")).alias("avg_kills"),
            count("*").alias("total_plays"),
        )
    )


def approx_kill_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 kills per playlist and map, with at most 0.1% rank error."""
    facts = MatchFacts.read(spark, data_dir)
    kills = facts.details.select("match_id", "player_total_kills")
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "player_total_kills", [p / 100 for p in percentiles], 2_000
    )
    return (
        join_match_attributes(
            kills.filter(all_not_null(*kills.columns)),
            facts.matches,
            "playlist_id",
            "mapid",
        )
        .groupBy("playlist_id", "mapid")
        .agg(
            count("*").alias("player_rows"),
            *(
                estimates[i].alias(f"kills_p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def map_medal_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each medal classification's total, per-match average and share for each map."""
    facts = MatchFacts.read(spark, data_dir)
    classifications = read_input(spark, data_dir, "medals").select(
        "medal_id", "classification"
    )
    medal_totals = (
        broadcast_enrich(facts.awards, classifications, "medal_id")
        .groupBy("match_id", "classification")
        .agg(F.sum("medal_count").alias("medals_won"))
        .join(facts.matches, "match_id")
        .groupBy("mapid", "classification")
        .agg(total("medals_won").alias("medals_won"))
    )
    play_counts = broadcast_enrich(
        facts.matches.groupBy("mapid").count(),
        read_input(spark, data_dir, "maps"),
        "mapid",
    )
    map_total = F.sum("medals_won").over(Window.partitionBy("mapid"))
    return medal_totals.join(play_counts, "mapid").select(
        "mapid",
        "classification",
        col("name").alias("map_name"),
        "medals_won",
        (col("medals_won") / col("count")).alias("medals_per_match"),
        try_divide("medals_won", map_total).alias("share"),
    )


def match_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches that would lose rows in an inner join, and what each is missing."""
    facts = MatchFacts.read(spark, data_dir)
    exists_flag = lit(True)
    medals = read_input(spark, data_dir, "medals").select(
        "medal_id", exists_flag.alias("has_medal")
    )
    maps = read_input(spark, data_dir, "maps").select(
        "mapid", exists_flag.alias("has_map")
    )

    details = facts.details.select(*MATCH_PLAYER_KEY, lit(False).alias("is_award"))
    awards = broadcast_enrich(facts.awards, medals, "medal_id", "left").select(
        *MATCH_PLAYER_KEY, lit(True).alias("is_award"), "has_medal"
    )
    is_award = col("is_award")
    is_missing_player = col("player_gamertag").isNull() | (col("details") == 0)
    counts = (
        details.unionByName(awards, allowMissingColumns=True)
        .filter(all_not_null("match_id"))
        .groupBy(*MATCH_PLAYER_KEY)
        .agg(
            count_if(~is_award).alias("details"),
            count_if(is_award).alias("awards"),
            count("has_medal").alias("known_awards"),
        )
        .groupBy("match_id")
        .agg(
            F.sum("details").alias("detail_rows"),
            F.sum("awards").alias("award_rows"),
            F.sum(when(is_missing_player, col("awards"))).alias(
                "awards_without_player"
            ),
            F.sum(col("awards") - col("known_awards")).alias("awards_without_medal"),
        )
    )
    matches = broadcast_enrich(facts.matches, maps, "mapid", "left").select(
        "match_id", exists_flag.alias("has_match"), "has_map"
    )
    is_complete = (
        col("has_map")
        & (least("detail_rows", "award_rows") > 0)
        & (greatest("awards_without_player", "awards_without_medal") == 0)
    )
    return (
        matches.join(counts, "match_id", "full")
        .fillna(False)
        .fillna(0)
        .filter(~is_complete)
    )


def _preaggregate_hot_matches(df: DataFrame) -> DataFrame:
    """Pre-aggregate duplicate rows for skewed match IDs so they do not overload a single task."""
    hot_keys = HotKeys.find(df, "match_id")
    if not hot_keys:
        return df
    is_hot = col("match_id").isin(hot_keys.values)
    aggregated_df = (
        df.filter(is_hot)
        .groupBy(*MATCH_PLAYER_KEY, "medal_id")
        .agg(F.max("kills").alias("kills"), F.max("medal_count").alias("medal_count"))
    )
    return df.filter(~is_hot).unionByName(aggregated_df)


def _max_count_per_medal(medals: Column) -> Column:
    """Keep the last (highest-count) entry per medal in a sorted array. Null counts sort first."""
    return F.filter(
        medals,
        lambda medal, i: ~medal["medal_id"].eqNullSafe(get(medals, i + 1)["medal_id"]),
    )


def build_scorecards(facts: MatchFacts, maps: DataFrame) -> DataFrame:
    """Build one row per match with a nested array of players, their kills and their medals.

    Duplicate rows are resolved by taking the maximum value.
    """
    combined_df = facts.details.unionByName(
        facts.awards.filter(all_not_null("medal_id")), allowMissingColumns=True
    )
    combined_df = combined_df.filter(all_not_null(*MATCH_PLAYER_KEY)).select(
        *MATCH_PLAYER_KEY,
        col("player_total_kills").alias("kills"),
        "medal_id",
        "medal_count",
    )
    is_detail = col("medal_id").isNull()
    medals = sorted_list(when(~is_detail, struct("medal_id", "medal_count")))
    players = (
        _preaggregate_hot_matches(combined_df)
        # Deduplication, both levels of nesting and the join all reuse this one shuffle.
        .repartition("match_id")
        .groupBy(*MATCH_PLAYER_KEY)
        .agg(
            bool_or(is_detail).alias("has_detail"),
            F.max("kills").alias("kills"),
            _max_count_per_medal(medals).alias("medals"),
        )
        .filter("has_detail")
        .groupBy("match_id")
        .agg(sorted_list(struct("player_gamertag", "kills", "medals")).alias("players"))
    )
    scorecards = broadcast_enrich(
        facts.matches.join(players, "match_id", "left"), maps, "mapid", "left"
    )
    return scorecards.select(
        "match_id",
        "playlist_id",
        col("name").alias("map_name"),
        coalesce("players", array()).alias("players"),
    )


def match_scorecards(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write one denormalized, nested row per match so downstream reports need no joins."""
    table = Table(spark, location or new_scratch_path(spark), SCORECARDS).create()
    table.replace(
        build_scorecards(
            MatchFacts.read(spark, data_dir), read_input(spark, data_dir, "maps")
        )
    )
    return table.read()


def player_career_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's total matches, kills, headshots, assists, deaths and medals.

    Exact duplicate rows are dropped before aggregating.
    """
    facts = MatchFacts.read(spark, data_dir)
    has_gamertag = all_not_null("player_gamertag")
    metrics = ("kills", "headshots", "assists", "deaths")
    player_totals = (
        facts.details.filter(has_gamertag)
        .dropDuplicates()
        .groupBy("player_gamertag")
        .agg(
            count_distinct("match_id").alias("match_count"),
            *(total(f"player_total_{metric}").alias(metric) for metric in metrics),
        )
    )
    medal_totals = (
        facts.awards.filter(has_gamertag)
        .dropDuplicates()
        .groupBy("player_gamertag")
        .agg(F.sum("medal_count").alias("medals_won"))
    )
    return (
        player_totals.join(medal_totals, "player_gamertag", "left")
        .fillna({"medals_won": 0})
        .withColumn("kill_death_ratio", try_divide("kills", "deaths"))
    )


def player_monthly_reduced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per player and month, with arrays of daily match and kill counts."""
    facts = MatchFacts.read(spark, data_dir)
    kills = facts.details.select(*MATCH_PLAYER_KEY, "player_total_kills")
    kills_with_date = join_match_attributes(kills, facts.matches, "completion_date")
    metrics = {
        "match_array": count_distinct("match_id"),
        "kill_array": total("player_total_kills"),
    }
    daily_metrics = aggregate_daily_metrics(
        kills_with_date, ["player_gamertag"], to_local_date("completion_date"), metrics
    )
    return reduce_monthly(daily_metrics, ["player_gamertag"], list(metrics))
