"""End-to-end match analysis: read CSV files, bucket the fact tables and compute four rankings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from factfold.operators.joins import bucketed_join
from factfold.operators.ranking import build_ranking_order, top_k
from factfold.plans.matches.facts import BUCKETS, FACT_TABLES, MatchFacts
from factfold.plans.matches.rankings import (
    KILLING_SPREE,
    filter_awards_by_medal,
    compute_kill_averages,
    aggregate_medals_by_map,
    count_matches_by,
)
from factfold.runtime.files import OwnFolder
from factfold.runtime.workspace import (
    run_in_parallel,
    materialize,
    new_scratch_path,
    create_small_dataframe,
)
from factfold.sources.csv import LineBreaks, read_csv, write_csv
from factfold.sources.inputs import INPUT_SCHEMAS, read_input

CSV_TABLES = (*FACT_TABLES, "medals", "maps")
# Lookup tables contain free text that may span lines. Fact tables have no embedded line breaks,
# so large files stay splittable across tasks.
SOURCE_LINE_BREAKS = dict.fromkeys(CSV_TABLES, "quoted") | dict.fromkeys(
    FACT_TABLES, "none"
)


@contextmanager
def staged_as_csv(
    spark: SparkSession, tables: Mapping[str, DataFrame], location: str
) -> Iterator[str]:
    """Yield a temporary directory holding each table as ``<name>.csv`` with escaped line breaks."""
    with OwnFolder(spark, location, "staged") as csv_dir:
        paths = [f"{csv_dir}/{name}.csv" for name in tables]
        run_in_parallel(
            spark, write_csv, tables.values(), paths, ["escaped"] * len(tables)
        )
        yield csv_dir


def analyze_matches(
    spark: SparkSession,
    csv_dir: str,
    location: str,
    buckets: int = BUCKETS,
    top_n: int = 20,
    line_breaks: Mapping[str, LineBreaks] = SOURCE_LINE_BREAKS,
) -> DataFrame:
    """Bucket the fact tables in ``<csv_dir>/<table>.csv`` and return the top rows per metric."""
    details, matches, awards, medals, maps = (
        read_csv(spark, f"{csv_dir}/{name}.csv", INPUT_SCHEMAS[name], line_breaks[name])
        for name in CSV_TABLES
    )
    facts = MatchFacts(details, matches, awards).bucketed(location, buckets)
    spree_awards = filter_awards_by_medal(facts.awards, medals, KILLING_SPREE).select(
        "match_id", lit(1).alias("award_rows"), col("medal_count").alias("medals_won")
    )
    match_sprees = bucketed_join(facts.matches, [spree_awards], "match_id")
    scores_by_metric = {
        "player_avg_kills": compute_kill_averages(facts.details).drop("games"),
        "playlist_plays": count_matches_by(facts.matches, "playlist_id"),
        "map_plays": count_matches_by(facts.matches, "mapid"),
        "map_killing_sprees": aggregate_medals_by_map(match_sprees, maps).drop(
            "medals_won"
        ),
    }
    rankings = (
        top_k(
            scores.toDF("answer", "score"),
            build_ranking_order("score", "answer"),
            top_n,
        ).select(
            lit(metric).alias("question"),
            "position",
            "answer",
            col("score").cast("double"),
        )
        for metric, scores in scores_by_metric.items()
    )
    return reduce(DataFrame.unionByName, rankings)


def match_analysis_job(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Stage the five match tables as CSV files and run the full analysis on them."""
    location = location or new_scratch_path(spark)
    tables = {name: read_input(spark, data_dir, name) for name in CSV_TABLES}
    line_breaks = dict.fromkeys(tables, "escaped")
    with staged_as_csv(spark, tables, location) as csv_dir:
        return materialize(
            analyze_matches(spark, csv_dir, location, buckets, line_breaks=line_breaks)
        )


def csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the declared and Spark-inferred types of each column in the staged CSV files.

    A mismatch means that reading without an explicit schema would change the column's type.
    """
    tables = {name: read_input(spark, data_dir, name) for name in CSV_TABLES}

    def compare_schemas(name: str) -> list[tuple]:
        inferred_types = dict(
            read_csv(spark, f"{csv_dir}/{name}.csv", line_breaks="escaped").dtypes
        )
        return [
            (name, column, dtype, inferred_types[column])
            for column, dtype in tables[name].dtypes
        ]

    with staged_as_csv(spark, tables, new_scratch_path(spark)) as csv_dir:
        comparisons = run_in_parallel(spark, compare_schemas, CSV_TABLES)
    return create_small_dataframe(
        spark,
        [row for rows in comparisons for row in rows],
        "table_name string, column_name string, declared_type string, inferred_type string",
    )
