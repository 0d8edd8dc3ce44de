"""Table specs for the actor dimension, and transforms from credits to snapshots and SCD2 versions.

An actor has one snapshot per year, starting with their first credit. They are active if they have
a credit that year, and their quality class is based on the mean rating of their latest rated year.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from factfold.functions.aggregates import BandThresholds
from factfold.operators.cumulative import (
    CumulativeSpec,
    cumulate_history,
    cumulate_spans,
    rollup_by_period,
)
from factfold.operators.scd import Scd2, merge_adjacent_intervals
from factfold.sources.tables import TableSpec

# Default year that the actor jobs load or report through.
CURRENT_YEAR = 2021

# Exclusive lower bound on the yearly mean rating for each quality class.
QUALITY_BANDS = BandThresholds(
    above={"star": 8, "good": 7, "average": 6}, otherwise="bad"
)
# Accepted quality_class values. No load produces 'avg', but legacy rows may contain it.
QUALITY_LABELS = ("star", "good", "average", "bad", "avg")

ACTORS = TableSpec(
    "actors",
    "actorid string, actor string, current_year int, "
    "films array<struct<film:string,votes:int,rating:decimal(3,1),filmid:string>>, "
    "quality_class string, is_active boolean",
    key=("actorid", "current_year"),
    labels={"quality_class": QUALITY_LABELS},
    partition_by="current_year",
)
# Snapshots without actor names and film arrays, which the history does not need.
ACTOR_STATES = replace(
    ACTORS,
    name="actor_states",
    columns="actorid string, current_year int, quality_class string, is_active boolean",
)
ACTORS_HISTORY = TableSpec(
    "actors_history_scd",
    "actorid string, is_active boolean, quality_class string, current_year int, start_date int, "
    "end_date int",
    key=("actorid", "current_year", "start_date"),
    labels={"quality_class": QUALITY_LABELS},
    partition_by="current_year",
)

CUMULATION = CumulativeSpec(
    keys=("actorid",),
    period="current_year",
    appended=("films",),
    first_known=("actor",),
    last_known=("quality_class",),
)
STATE_CUMULATION = replace(CUMULATION, appended=(), first_known=())
VERSIONS = Scd2(
    keys=("actorid",), period="current_year", tracked=("is_active", "quality_class")
)


def build_yearly_rollup(credits: DataFrame) -> DataFrame:
    """Aggregate credits by actor and year into name, films, mean rating and quality class.

    Actors are grouped by ID only, so different spellings of a name never create extra rows.
    """
    rollup = rollup_by_period(
        credits,
        ["actorid"],
        "year",
        F.min("actor").alias("actor"),
        item=["film", "votes", "rating", "filmid"],
        order_by="filmid",
        measure="rating",
        bands=QUALITY_BANDS,
    )
    return rollup.withColumnsRenamed(
        {
            "year": "current_year",
            "items": "films",
            "mean": "avg_rating",
            "band": "quality_class",
        }
    )


def build_yearly_states(rollup: DataFrame, end_year: int) -> DataFrame:
    """Return quality class and active status per actor and year, without building film arrays."""
    snapshots = cumulate_history(rollup, STATE_CUMULATION, end_year)
    return snapshots.select("actorid", "current_year", "quality_class", "is_active")


def build_history_as_of(rollup: DataFrame, year: int) -> DataFrame:
    """Build the full SCD2 history through ``year``, with ``current_year`` set to that year.

    Inactive periods are never exploded into one row per year.
    """
    intervals = cumulate_spans(rollup, STATE_CUMULATION, year).withColumnsRenamed(
        {"first_period": VERSIONS.start, "last_period": VERSIONS.end}
    )
    return merge_adjacent_intervals(intervals, VERSIONS).withColumn(
        "current_year", lit(year)
    )
