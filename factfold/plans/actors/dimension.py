"""Load the cumulative actors table and its SCD Type 2 history.

Both tables are partitioned by year. An incremental load reads at most one partition of each table
and overwrites only its target partition, so it is idempotent.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, size

from factfold.operators.cumulative import (
    cumulate_as_of,
    cumulate_history,
    cumulate_step,
)
from factfold.operators.scd import add_change_streaks, scd2_backfill, scd2_increment
from factfold.plans.actors.model import (
    ACTOR_STATES,
    ACTORS,
    ACTORS_HISTORY,
    CUMULATION,
    CURRENT_YEAR,
    STATE_CUMULATION,
    VERSIONS,
    build_history_as_of,
    build_yearly_rollup,
    build_yearly_states,
)
from factfold.runtime.workspace import (
    run_in_parallel,
    intermediate_steps,
    new_scratch_path,
)
from factfold.sources.inputs import read_input
from factfold.sources.tables import Table


def seed_snapshot(actors: Table, credits: DataFrame, year: int) -> None:
    """Build and write the snapshot for ``year`` from all credits through that year."""
    actors.replace(
        cumulate_as_of(build_yearly_rollup(credits), CUMULATION, year), [year]
    )


def seed_history(history: Table, credits: DataFrame, year: int) -> None:
    """Build and write the history as of ``year`` from all credits through that year."""
    history.replace(build_history_as_of(build_yearly_rollup(credits), year), [year])


def load_snapshot(actors: Table, credits: DataFrame, year: int) -> None:
    """Incrementally load a year's snapshot from the previous snapshot and that year's credits."""
    previous = _read_year_partitions(actors, year - 1)
    actors.replace(
        cumulate_step(previous, build_yearly_rollup(credits), CUMULATION, year), [year]
    )


def load_history(history: Table, snapshots: Table, year: int) -> None:
    """Incrementally load a year's history from the previous history and that year's snapshot."""
    versions = scd2_increment(
        _read_year_partitions(history, year - 1),
        _read_year_partitions(snapshots, year),
        VERSIONS,
        year,
    )
    history.replace(versions.withColumn("current_year", lit(year)), [year])


def update_actor_history(
    spark: SparkSession,
    location: str,
    year: int,
    mode: Literal["backfill", "increment"],
) -> DataFrame:
    """Write and return the history as of ``year``, using the actors table as the only source.

    ``backfill`` reads all snapshots through ``year``. ``increment`` reads that year's snapshot and
    the previous year's history. Other history partitions are left unchanged.
    """
    actors = Table(spark, location, ACTORS)
    history = Table(spark, location, ACTORS_HISTORY).create()
    if mode == "increment":
        load_history(history, actors, year)
    elif mode == "backfill":
        first_year = min([year, *map(int, actors.partitions())])
        snapshots = _read_year_partitions(actors, *range(first_year, year + 1))
        versions = scd2_backfill(snapshots, VERSIONS)
        history.replace(versions.withColumn("current_year", lit(year)), [year])
    else:
        raise ValueError(f"mode must be 'backfill' or 'increment', not {mode!r}")
    return history.read([year])


def load_pending_years(
    credits: DataFrame,
    location: str,
    first_year: int,
    last_year: int,
    max_loads: int | None = None,
) -> list[tuple[str, int]]:
    """Load both tables through ``last_year`` and return the (table, year) partitions written.

    ``first_year`` is seeded and later years are loaded incrementally. Pending partitions are
    determined from the tables, so calling this again resumes a run that failed or reached
    ``max_loads``.
    """
    actors = Table(credits.sparkSession, location, ACTORS).create()
    history = Table(credits.sparkSession, location, ACTORS_HISTORY).create()
    seed_steps = [(seed_snapshot, actors, credits), (seed_history, history, credits)]
    incremental_steps = [
        (load_snapshot, actors, credits),
        (load_history, history, actors),
    ]
    pending_loads = [
        (load_fn, table, source, year)
        for year in range(first_year, last_year + 1)
        for load_fn, table, source in (
            seed_steps if year == first_year else incremental_steps
        )
        if not table.is_loaded(year)
    ][:max_loads]
    for load_fn, table, source, year in pending_loads:
        load_fn(table, source, year)
    return [(table.spec.name, year) for _, table, _, year in pending_loads]


def _read_year_partitions(table: Table, *years: int) -> DataFrame:
    if missing_years := set(years) - set(map(int, table.partitions())):
        raise LookupError(f"{table.spec.name} has no load for {min(missing_years)}")
    return table.read(years)


def actor_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per actor and year with the films, average rating and quality class."""
    rollup = build_yearly_rollup(read_input(spark, data_dir, "actor_films"))
    return rollup.withColumnRenamed("current_year", "year")


def actors_yearly_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Incrementally load one year into the cumulative actors table and return its snapshot.

    The previous year's partition is seeded first if it is missing.
    """
    credits = read_input(spark, data_dir, "actor_films")
    actors = Table(spark, location or new_scratch_path(spark), ACTORS).create()
    if not actors.is_loaded(year - 1):
        seed_snapshot(actors, credits, year - 1)
    load_snapshot(actors, credits, year)
    return actors.read([year])


def actors_snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Backfill the cumulative actors table for all years at once, including inactive years."""
    rollup = build_yearly_rollup(read_input(spark, data_dir, "actor_films"))
    actors = Table(spark, location or new_scratch_path(spark), ACTORS).create()
    actors.replace(cumulate_history(rollup, CUMULATION, year))
    return actors.read()


def actor_change_streaks(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Flag years in which an actor's class or active status changed, and assign streak IDs."""
    rollup = build_yearly_rollup(read_input(spark, data_dir, "actor_films"))
    return add_change_streaks(build_yearly_states(rollup, year), VERSIONS)


def actors_scd_backfill(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Rebuild the SCD2 history of quality class and active status, overwriting the whole table."""
    rollup = build_yearly_rollup(read_input(spark, data_dir, "actor_films"))
    history = Table(spark, location or new_scratch_path(spark), ACTORS_HISTORY).create()
    history.replace(build_history_as_of(rollup, year))
    return history.read().orderBy("actorid", "start_date")


def actors_scd_increment(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Incrementally update the SCD2 history with one year's snapshot.

    The snapshot is read from the actors table. If it or the previous year's history is missing,
    the missing partitions are seeded from a single rollup of the credits.
    """
    location = location or new_scratch_path(spark)
    history = Table(spark, location, ACTORS_HISTORY).create()
    snapshots = Table(spark, location, ACTORS).create()
    if not snapshots.is_loaded(year):
        snapshots = Table(spark, location, ACTOR_STATES).create()

    def seed_if_missing(table: Table, df: DataFrame, partition_year: int) -> None:
        if not table.is_loaded(partition_year):
            table.replace(df, [partition_year])

    if not (history.is_loaded(year - 1) and snapshots.is_loaded(year)):
        with intermediate_steps(spark) as materialize_step:
            rollup = build_yearly_rollup(read_input(spark, data_dir, "actor_films"))
            rollup = materialize_step(
                rollup.select("actorid", "current_year", "quality_class")
            )
            seed_dfs = build_history_as_of(rollup, year - 1), cumulate_as_of(
                rollup, STATE_CUMULATION, year
            )
            run_in_parallel(
                spark, seed_if_missing, (history, snapshots), seed_dfs, (year - 1, year)
            )
    load_history(history, snapshots, year)
    return history.read([year])


def actors_history_from_stored(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Backfill the previous year's history, then load ``year`` incrementally.

    Both steps use the actors table. Credits are read only if it is missing either year.
    """
    location = location or new_scratch_path(spark)
    actors = Table(spark, location, ACTORS).create()
    if not actors.is_loaded(year - 1):
        credits = read_input(spark, data_dir, "actor_films")
        first_year = credits.agg(least(F.min("year"), lit(year - 1))).first()[0]
        snapshots = cumulate_history(build_yearly_rollup(credits), CUMULATION, year - 1)
        actors.replace(snapshots, range(first_year, year))
    if not actors.is_loaded(year):
        actors_yearly_load(spark, data_dir, location, year)
    previous_history = update_actor_history(spark, location, year - 1, "backfill")
    return previous_history.union(
        update_actor_history(spark, location, year, "increment")
    )


def actors_dimension_catch_up(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    first_year: int = 2018,
    last_year: int = CURRENT_YEAR,
    loads_per_run: int = 5,
) -> DataFrame:
    """Load both actor tables year by year in resumable runs and return counts per year.

    With the defaults, the first run stops after the 2020 snapshot and before the 2020 history.
    """
    location = location or new_scratch_path(spark)
    credits = read_input(spark, data_dir, "actor_films")
    while load_pending_years(credits, location, first_year, last_year, loads_per_run):
        pass

    years = range(first_year, last_year + 1)
    snapshots_by_year = (
        Table(spark, location, ACTORS).read(years).groupBy("current_year")
    )
    versions_by_year = (
        Table(spark, location, ACTORS_HISTORY).read(years).groupBy("current_year")
    )
    snapshot_counts = snapshots_by_year.agg(
        count("*").alias("actors"),
        count_if("is_active").alias("active_actors"),
        F.sum(size("films.votes")).alias("credits"),
    )
    version_counts = versions_by_year.agg(
        count("*").alias("history_rows"),
        count_if(col("start_date") == col("current_year")).alias("opened_rows"),
    )
    return (
        spark.range(first_year, last_year + 1, numPartitions=1)
        .select(col("id").cast("int").alias("current_year"))
        .join(snapshot_counts, "current_year", "left")
        .join(version_counts, "current_year", "left")
        .fillna(0)
    )
