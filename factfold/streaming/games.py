"""Streaming deduplication of box scores, including reloaded rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from factfold.plans.games.box_scores import GAME_DETAILS, merge_box_scores
from factfold.runtime.workspace import new_scratch_path
from factfold.sources.tables import Table
from factfold.streaming.replay import replay_inputs
from factfold.streaming.runner import drain


def follow_box_scores(box_scores: DataFrame, location: str) -> None:
    """Merge incoming box scores into the target table.

    A row with a lower id replaces the existing row no matter how late it arrives, which a
    streaming ``dropDuplicates`` cannot do.
    """
    table = Table(box_scores.sparkSession, location, GAME_DETAILS).create()
    drain(
        box_scores,
        location,
        GAME_DETAILS.name,
        lambda df, _: merge_box_scores(table, df),
    )


def stream_game_details_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay game details as a stream and return the first loaded row per game, team and player."""
    location = new_scratch_path(spark)
    replay_inputs(
        spark, ["game_details"], data_dir, partial(follow_box_scores, location=location)
    )
    return Table(spark, location, GAME_DETAILS).read()
