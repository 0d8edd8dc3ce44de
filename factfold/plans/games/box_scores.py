"""Deduplicate box scores by game, team and player, keeping the first loaded row (lowest ID)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, nullif, struct, when

from factfold.functions.aggregates import total
from factfold.operators.dedup import dedup_keep_first, find_duplicate_rows
from factfold.operators.joins import KeyFilter
from factfold.runtime.workspace import new_scratch_path
from factfold.sources.inputs import INPUT_SCHEMAS, read_input
from factfold.sources.tables import Table, TableSpec

BOX_SCORE_KEY = ("game_id", "team_id", "player_id")

GAME_DETAILS = TableSpec("game_details", INPUT_SCHEMAS["game_details"], key=("id",))


def deduplicate_box_scores(box_scores: DataFrame) -> DataFrame:
    """Keep the row with the lowest ID for each game, team and player."""
    return dedup_keep_first(box_scores, BOX_SCORE_KEY, ["id"])


def merge_box_scores(table: Table, batch_df: DataFrame) -> None:
    """Upsert a batch into the deduplicated table, keeping the lowest ID even if it arrives late."""
    table.merge(
        deduplicate_box_scores(batch_df),
        lambda existing_df, new_df: deduplicate_box_scores(
            existing_df.unionByName(new_df)
        ),
        on=BOX_SCORE_KEY,
    )


def load_box_scores(spark: SparkSession, batch_path: str, location: str) -> DataFrame:
    """Merge a Parquet batch into the deduplicated box score table and return the updated table."""
    table = Table(spark, location, GAME_DETAILS).create()
    merge_box_scores(table, spark.read.schema(GAME_DETAILS.columns).parquet(batch_path))
    return table.read()


def game_details_dedup(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Deduplicate the box score table in place, initializing it from the input on the first run.

    If the table is already loaded, its rows are unioned with the input before deduplication.
    """
    table = Table(spark, location or new_scratch_path(spark), GAME_DETAILS).create()
    source_df = read_input(spark, data_dir, "game_details")
    if table.is_loaded():
        table.replace(deduplicate_box_scores(table.read().unionByName(source_df)))
    else:
        table.replace(source_df)
        table.replace(deduplicate_box_scores(table.read()))
    return table.read()


def game_details_batch_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    batch_every: int = 10,
) -> DataFrame:
    """Load box scores in two batches and label each final row with the second batch's change type.

    Rows whose ID is a multiple of ``batch_every`` form the second batch; the rest form the first.
    """
    table = Table(spark, location or new_scratch_path(spark), GAME_DETAILS).create()
    source_df = read_input(spark, data_dir, "game_details")
    in_second_batch = col("id") % batch_every == 0
    merge_box_scores(table, source_df.filter(~in_second_batch))
    join_key = struct(*BOX_SCORE_KEY).alias("key")
    matched_df = KeyFilter(source_df.filter(in_second_batch), BOX_SCORE_KEY).touched(
        table.read()
    )
    merge_box_scores(table, source_df.filter(in_second_batch))

    previous_id = col("earlier_id")
    merged_df = table.read()
    change_type = when(previous_id.isNull(), "inserted").when(
        previous_id != col("id"), "replaced"
    )
    previous_df = matched_df.select(join_key, col("id").alias("earlier_id"))
    second_batch_df = (
        merged_df.filter(in_second_batch)
        .select("*", join_key)
        .join(previous_df, "key", "left")
    )
    first_batch_df = merged_df.filter(~in_second_batch).withColumn(
        "earlier_id", col("id")
    )
    return first_batch_df.unionByName(second_batch_df.drop("key")).select(
        *merged_df.columns,
        change_type.otherwise("kept").alias("change_type"),
        nullif(previous_id, col("id")).alias("replaced_id"),
    )


def game_details_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows deduplication would drop, flagging those that differ from the kept row."""
    duplicates = find_duplicate_rows(
        read_input(spark, data_dir, "game_details"), BOX_SCORE_KEY, "id"
    )
    value_cols = ("points", "rebounds", "assists", "remark")
    kept_row = col("kept")
    differs = struct(*value_cols) != struct(
        *(kept_row[name].alias(name) for name in value_cols)
    )
    return duplicates.select(
        "id",
        *BOX_SCORE_KEY,
        kept_row["id"].alias("kept_id"),
        "row_num",
        differs.alias("differs"),
    )


def team_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deduplicated totals per game and team, and the points contributed by duplicates."""
    metric_cols = ("points", "rebounds", "assists")
    player_stats = (
        read_input(spark, data_dir, "game_details")
        .filter(col("game_id").isNotNull() & col("team_id").isNotNull())
        .groupBy(*BOX_SCORE_KEY)
        .agg(
            *(min_by(name, "id").alias(name) for name in metric_cols),
            F.sum("points").alias("loaded_points"),
        )
    )
    return player_stats.groupBy("game_id", "team_id").agg(
        count("*").alias("players"),
        *(total(name).alias(name) for name in metric_cols),
        (total("loaded_points") - total("points")).alias("surplus_points"),
    )
