"""Upserts of late-arriving and revised credits, and the resulting history restatement."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from factfold.operators.dedup import dedup_keep_first
from factfold.operators.joins import KeyFilter
from factfold.operators.merge import delete_matching, upsert
from factfold.operators.scd import diff_histories
from factfold.plans.actors.model import (
    ACTORS_HISTORY,
    CURRENT_YEAR,
    build_history_as_of,
    build_yearly_rollup,
)
from factfold.runtime.workspace import new_scratch_path
from factfold.sources.inputs import INPUT_SCHEMAS, read_input
from factfold.sources.tables import Table, TableSpec

# Each credit stores its update_id so that an older, late-arriving update cannot overwrite it.
CREDITS = TableSpec(
    "actor_films", INPUT_SCHEMAS["actor_film_updates"], key=("actorid", "filmid")
)
UPDATES_QUARANTINE = TableSpec(
    "actor_film_updates_quarantine",
    INPUT_SCHEMAS["actor_film_updates"],
    key=("update_id",),
)
# The history as of a single year. Corrections update it in place.
CURRENT_HISTORY = replace(
    ACTORS_HISTORY, name="actors_history_current", partition_by=None
)


def get_or_create_credits_table(location: str, seed_df: DataFrame) -> Table:
    """Return the credits table, initializing it from ``seed_df`` if it has not been loaded."""
    credits = Table(seed_df.sparkSession, location, CREDITS).create()
    if not credits.is_loaded():
        credits.replace(seed_df.withColumn("update_id", lit(None)))
    return credits


def get_or_create_history_table(location: str, credits: Table, year: int) -> Table:
    """Return the history table, rebuilding it from ``credits`` unless already as of ``year``."""
    history = Table(credits.spark, location, CURRENT_HISTORY).create()
    if history.progress().get("year") != year:
        history.replace(
            build_history_as_of(build_yearly_rollup(credits.read()), year),
            progress={"year": year},
        )
    return history


def quarantine_null_keys(location: str, updates: DataFrame) -> DataFrame:
    """Idempotently quarantine updates with a null actor or film ID and return the valid ones."""
    quarantine = Table(updates.sparkSession, location, UPDATES_QUARANTINE).create()
    has_key = col("actorid").isNotNull() & col("filmid").isNotNull()
    quarantine.append(updates.filter(~has_key))
    return updates.filter(has_key)


def upsert_credits(credits: Table, updates: DataFrame) -> None:
    """Upsert full credit rows, keeping the highest ``update_id`` regardless of arrival order."""
    latest = dedup_keep_first(updates, CREDITS.key, [desc("update_id")])
    credits.merge(
        latest, lambda target, source: upsert(target, source, CREDITS.key, "update_id")
    )


def restate_history(
    history: Table, credits: Table, updates: DataFrame, year: int
) -> None:
    """Rebuild the updated actors' versions from the credits table, leaving others unchanged."""

    def restate(target: DataFrame, actor_ids: DataFrame) -> DataFrame:
        rollup = build_yearly_rollup(
            KeyFilter(actor_ids, ["actorid"]).touched(credits.read())
        )
        rebuilt = build_history_as_of(
            rollup.join(actor_ids, "actorid", "left_semi"), year
        )
        return delete_matching(target, actor_ids, ["actorid"]).unionByName(rebuilt)

    history.merge(updates.select("actorid").distinct(), restate, on=["actorid"])


def actor_films_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert incoming updates into the credits table, quarantining those with null keys."""
    location = location or new_scratch_path(spark)
    credits = get_or_create_credits_table(
        location, read_input(spark, data_dir, "actor_films")
    )
    updates = quarantine_null_keys(
        location, read_input(spark, data_dir, "actor_film_updates")
    )
    upsert_credits(credits, updates)
    return credits.read().drop("update_id")


def actors_scd_restatement(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Restate the history for late-arriving and revised credits and return the changed versions."""
    location = location or new_scratch_path(spark)
    credits = get_or_create_credits_table(
        location, read_input(spark, data_dir, "actor_films")
    )
    history = get_or_create_history_table(location, credits, year)
    previous_history = history.read()
    updates = quarantine_null_keys(
        location, read_input(spark, data_dir, "actor_film_updates")
    )
    upsert_credits(credits, updates)
    restate_history(history, credits, updates, year)
    return diff_histories(previous_history, history.read()).drop("current_year")
