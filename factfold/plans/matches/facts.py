"""The three match fact tables, their bucketed copies and joins with the two dimension tables.

Details have one row per match and player, and awards one per match, player and medal, so joining
them causes fan-out. Reports therefore pre-aggregate each table by match before joining.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Literal, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, regexp_extract, xxhash64

from factfold.operators.joins import broadcast_enrich, bucketed_join
from factfold.operators.skew import salted_join
from factfold.runtime.workspace import run_in_parallel, new_scratch_path
from factfold.sources.bucketed import BucketedTable
from factfold.sources.inputs import read_input

# The default number of buckets for each fact table.
BUCKETS = 16

FACT_TABLES = ("match_details", "played_matches", "medals_matches_players")

# Metric columns in match_details, recorded per player and match.
PERFORMANCE_METRICS = (
    "player_total_kills",
    "player_total_headshots",
    "player_total_weapon_damage",
    "player_total_assists",
    "player_total_deaths",
)


@dataclass(frozen=True)
class MatchFacts:
    """Player details, matches and medal awards. Only ``matches`` is unique on ``match_id``."""

    details: DataFrame
    matches: DataFrame
    awards: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the three fact tables from ``data_dir``."""
        return cls(*(read_input(spark, data_dir, name) for name in FACT_TABLES))

    def bucketed(self, location: str, buckets: int = BUCKETS) -> Self:
        """Write the facts bucketed by ``match_id`` in overwrite mode and read them back."""
        spark = self.matches.sparkSession
        tables = get_fact_tables(spark, location, buckets)
        run_in_parallel(
            spark,
            BucketedTable.replace,
            tables,
            [self.details, self.matches, self.awards],
        )
        return type(self)(*(table.read() for table in tables))

    def joined(self, grain: Literal["match", "player"]) -> DataFrame:
        """Join details to matches, and to awards by match or by match and player, per ``grain``."""
        if grain not in ("match", "player"):
            raise ValueError(f"grain must be 'match' or 'player', not {grain!r}")
        awards = self.awards
        if grain == "match":
            awards = awards.withColumnRenamed("player_gamertag", "award_gamertag")
        joined_df = bucketed_join(self.matches, [self.details, awards], "match_id")
        columns = self.matches.columns + self.details.columns + awards.columns
        return joined_df.select(*dict.fromkeys(columns))


def get_fact_tables(
    spark: SparkSession, location: str, buckets: int = BUCKETS
) -> list[BucketedTable]:
    """Return the three bucketed fact tables in ``FACT_TABLES`` order."""
    return [
        BucketedTable(spark, location, name, "match_id", buckets)
        for name in FACT_TABLES
    ]


def compact_match_tables(spark: SparkSession, location: str) -> DataFrame:
    """Compact the fact tables to one file per bucket and return each match's bucket and file."""
    tables = get_fact_tables(spark, location)
    run_in_parallel(spark, BucketedTable.compact, tables)
    # Spark appends the bucket ID to the file name, just before the extensions.
    bucket_id = (
        regexp_extract("file_name", r"_(\d+)\.[^_]*$", 1).cast("int").alias("bucket_id")
    )
    file_layouts = (
        table.read()
        .select(lit(table.name).alias("table_name"), "match_id", "_metadata.file_name")
        .groupBy("table_name", "match_id", "file_name")
        .agg(count("*").alias("row_count"))
        .select("table_name", "match_id", "row_count", bucket_id, "file_name")
        for table in tables
    )
    return reduce(DataFrame.union, file_layouts)


def join_match_attributes(
    df: DataFrame, matches: DataFrame, *attributes: str
) -> DataFrame:
    """Add the given match attributes with a salted inner join on ``match_id``."""
    return salted_join(df, matches.select("match_id", *attributes), ["match_id"])


def aggregate_match_details(details: DataFrame) -> DataFrame:
    """Compute ``detail_rows``, ``scored_rows`` (non-null kills) and total ``kills`` per match."""
    return details.groupBy("match_id").agg(
        count("*").alias("detail_rows"),
        count("player_total_kills").alias("scored_rows"),
        F.sum(col("player_total_kills").cast("double")).alias("kills"),
    )


def player_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kills, headshots, damage, assists and deaths per player and match."""
    details = read_input(spark, data_dir, "match_details")
    return details.select("match_id", "player_gamertag", *PERFORMANCE_METRICS)


def bucketed_match_join(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Bucket the facts and join each detail row to every award in the same match."""
    facts = MatchFacts.read(spark, data_dir).bucketed(
        location or new_scratch_path(spark), buckets
    )
    return facts.joined("match")


def bucketed_player_join(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Bucket the facts and join each detail row to the awards for the same match and player."""
    facts = MatchFacts.read(spark, data_dir).bucketed(
        location or new_scratch_path(spark), buckets
    )
    return facts.joined("player")


def bucketed_tables_compaction(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    buckets: int = BUCKETS,
    appends: int = 3,
) -> DataFrame:
    """Rebuild the fact tables with several appends, then compact the resulting small files."""
    location = location or new_scratch_path(spark)

    def load_in_batches(table: BucketedTable) -> None:
        source_df = read_input(spark, data_dir, table.name)
        table.replace(source_df.limit(0))
        for batch_id in range(appends):
            table.append(
                source_df.filter(pmod(xxhash64("*"), lit(appends)) == batch_id)
            )

    run_in_parallel(spark, load_in_batches, get_fact_tables(spark, location, buckets))
    return compact_match_tables(spark, location)


def awards_with_medals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich awards with medal classification, name and description, dropping unmatched awards."""
    awards = read_input(spark, data_dir, "medals_matches_players")
    enriched = broadcast_enrich(
        awards, read_input(spark, data_dir, "medals"), "medal_id"
    )
    return enriched.select(*awards.columns, "classification", "name", "description")


def medals_maps_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join medals and maps on ``name``."""
    medals = read_input(spark, data_dir, "medals")
    joined_df = broadcast_enrich(medals, read_input(spark, data_dir, "maps"), "name")
    return joined_df.select(*medals.columns, "mapid")


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct medal types, medal names and map names that reports can filter on."""
    medals = read_input(spark, data_dir, "medals")
    maps = read_input(spark, data_dir, "maps")

    def label_distinct_values(list_name: str, df: DataFrame) -> DataFrame:
        return df.distinct().select(lit(list_name).alias("list_name"), "*")

    return (
        label_distinct_values("medal_type", medals)
        .unionByName(
            label_distinct_values("medal_name", medals.select("name")),
            allowMissingColumns=True,
        )
        .unionByName(
            label_distinct_values("map_name", maps.select("name")),
            allowMissingColumns=True,
        )
    )
