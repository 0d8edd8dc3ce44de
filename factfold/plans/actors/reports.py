"""Reports built on the cumulative actors table and its SCD2 history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    size,
    struct,
    transform,
    try_divide,
    try_subtract,
    when,
)

from factfold.functions.arrays import array_sum
from factfold.operators.graph import compute_shortest_distances
from factfold.operators.ranking import build_ranking_order
from factfold.operators.scd import join_version_as_of, expand_versions
from factfold.plans.actors.dimension import seed_snapshot
from factfold.plans.actors.model import (
    ACTORS,
    CURRENT_YEAR,
    VERSIONS,
    build_history_as_of,
    build_yearly_rollup,
    build_yearly_states,
)
from factfold.runtime.workspace import materialize, new_scratch_path
from factfold.sources.inputs import read_input
from factfold.sources.tables import Table


def _class_label() -> Column:
    return coalesce("quality_class", lit("unrated"))


def credits_with_prior_class(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Join each credit to its actor's SCD2 version as of the year before the film's release."""
    credits = read_input(spark, data_dir, "actor_films")
    history = build_history_as_of(build_yearly_rollup(credits), year)
    facts = credits.select("actorid", "filmid", "year", "rating")
    joined_df = join_version_as_of(
        facts, history, VERSIONS, at=try_subtract("year", lit(1))
    )
    return joined_df.select(
        *facts.columns,
        col("quality_class").alias("prior_class"),
        col("is_active").alias("prior_active"),
        "start_date",
        "end_date",
    )


def actor_class_transitions(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Count actors for each year-over-year quality class transition."""
    states = build_yearly_states(
        build_yearly_rollup(read_input(spark, data_dir, "actor_films")), year
    )
    transitions = states.select(
        "current_year",
        lag(_class_label()).over(VERSIONS.timeline("current_year")).alias("from_class"),
        _class_label().alias("to_class"),
    )
    from_class_window = Window.partitionBy("current_year", "from_class")
    return (
        transitions.filter(col("from_class").isNotNull())
        .groupBy(*transitions.columns)
        .agg(count("*").alias("actors"))
        .withColumn("share", col("actors") / F.sum("actors").over(from_class_window))
    )


def actor_class_headcount(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Count actors by year, class and active status, with their average years so far in that state."""
    history = build_history_as_of(
        build_yearly_rollup(read_input(spark, data_dir, "actor_films")), year
    )
    snapshot_year = col("current_year")
    return (
        expand_versions(history, VERSIONS)
        .groupBy(
            snapshot_year.alias("year"),
            _class_label().alias("quality_class"),
            "is_active",
        )
        .agg(
            count("*").alias("actors"),
            avg(snapshot_year - col("start_date") + 1).alias("avg_years_held"),
        )
    )


def actor_comebacks(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Return inactive periods that ended in a comeback, with the actor's class before and after."""
    history = build_history_as_of(
        build_yearly_rollup(read_input(spark, data_dir, "actor_films")), year
    )
    # An inactive actor's class cannot change, so each inactive period is exactly one version.
    return (
        history.withColumn(
            "class_after", lead("quality_class").over(VERSIONS.timeline("start_date"))
        )
        .filter(~col("is_active") & (col("end_date") < year))
        .select(
            "actorid",
            col("start_date").alias("idle_from"),
            col("end_date").alias("idle_to"),
            (col("end_date") - col("start_date") + 1).alias("idle_years"),
            col("quality_class").alias("class_before"),
            "class_after",
        )
    )


def summarize_careers(snapshot: DataFrame) -> DataFrame:
    """Compute each actor's film count, total votes, vote-weighted rating and best film.

    Uses array functions on ``films`` to avoid a shuffle.
    """

    def get_weight(film: Column) -> Column:
        return when(film["votes"] > 0, film["votes"])

    def get_weighted_tenths(film: Column) -> Column:
        return (film["rating"] * 10).cast("bigint") * get_weight(film)

    def build_sort_key(film: Column) -> Column:
        votes = film["votes"].cast("bigint")
        return struct(
            -film["rating"], votes.isNull(), -votes, film["filmid"].alias("filmid")
        )

    rated_films = col("rated_films")
    total_weight = array_sum(transform(rated_films, get_weight))
    total_weighted_tenths = array_sum(transform(rated_films, get_weighted_tenths))
    return snapshot.withColumn(
        "rated_films", F.filter("films", lambda film: film["rating"].isNotNull())
    ).select(
        "actorid",
        size("films").cast("bigint").alias("film_count"),
        array_sum(col("films.votes")).alias("total_votes"),
        try_divide(total_weighted_tenths, total_weight * 10).alias("weighted_rating"),
        array_min(transform(rated_films, build_sort_key))["filmid"].alias(
            "best_filmid"
        ),
    )


def actor_career_summary(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Summarize each actor's career from the ``year`` snapshot, seeding it first if missing."""
    actors = Table(spark, location or new_scratch_path(spark), ACTORS).create()
    if not actors.is_loaded(year):
        seed_snapshot(actors, read_input(spark, data_dir, "actor_films"), year)
    return summarize_careers(actors.read([year]))


def costar_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's shortest distance from the most credited actor in the co-star graph.

    Each shared film is one hop. The distance is null for unreachable actors.
    """
    credits = read_input(spark, data_dir, "actor_films")
    credit_counts = credits.groupBy("actorid").count()
    source = materialize(
        credit_counts.orderBy(*build_ranking_order("count", "actorid"))
        .limit(1)
        .select("actorid")
    )
    distances = compute_shortest_distances(credits, "actorid", "filmid", source)
    return credit_counts.join(distances, "actorid", "left").select(
        "actorid", source.scalar().alias("source_actorid"), "distance"
    )
