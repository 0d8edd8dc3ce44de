"""Incrementally update credits and actor history from a stream of credit updates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from factfold.plans.actors.corrections import (
    CREDITS,
    CURRENT_HISTORY,
    upsert_credits,
    get_or_create_credits_table,
    get_or_create_history_table,
    quarantine_null_keys,
    restate_history,
)
from factfold.plans.actors.model import CURRENT_YEAR
from factfold.runtime.workspace import intermediate_steps, new_scratch_path
from factfold.sources.inputs import read_input
from factfold.sources.tables import Table
from factfold.streaming.replay import replay_inputs
from factfold.streaming.runner import drain


def follow_credit_updates(
    updates: DataFrame, location: str, year: int = CURRENT_YEAR
) -> None:
    """Upsert credit updates and restate the affected actors' history. Every step is idempotent."""
    credits_table = Table(updates.sparkSession, location, CREDITS).create()
    history_table = get_or_create_history_table(location, credits_table, year)

    def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with intermediate_steps(credits_table.spark) as materialize:
            valid_df = quarantine_null_keys(location, materialize(batch_df))
            upsert_credits(credits_table, valid_df)
            restate_history(history_table, credits_table, valid_df, year)

    drain(updates, location, CURRENT_HISTORY.name, apply_batch)


def stream_actors_scd(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Replay all credit updates as a stream and return the SCD Type 2 actor history."""
    location = new_scratch_path(spark)
    get_or_create_credits_table(location, read_input(spark, data_dir, "actor_films"))
    run_job = partial(follow_credit_updates, location=location, year=year)
    replay_inputs(spark, ["actor_film_updates"], data_dir, run_job)
    return Table(spark, location, CURRENT_HISTORY).read()
