"""Data quality audits of raw tables. Issues are reported but never fail the job."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, greatest, lit

from factfold.functions.dates import to_local_date
from factfold.functions.nulls import all_not_null
from factfold.operators.quality import Constraints, count_constraint_violations
from factfold.operators.sketches import find_frequent_values
from factfold.sources.inputs import read_input

# Accepted device_type values in the devices table.
DEVICE_TYPES = ("phone", "desktop", "tablet", "tv", "kiosk", "crawler")

EXPECTED_CONSTRAINTS = {
    "game_details": Constraints(key=("game_id", "team_id", "player_id")),
    "actor_film_updates": Constraints(key=("actorid", "filmid")),
    "match_details": Constraints(key=("match_id", "player_gamertag")),
    "medals_matches_players": Constraints(
        key=("match_id", "player_gamertag", "medal_id")
    ),
    "devices": Constraints(key=("device_id",), labels={"device_type": DEVICE_TYPES}),
}


def raw_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, duplicate keys and invalid labels in each raw table."""
    reports = (
        count_constraint_violations(
            read_input(spark, data_dir, name), constraints
        ).select(lit(name).alias("table_name"), "rule", "violations")
        for name, constraints in EXPECTED_CONSTRAINTS.items()
    )
    return reduce(DataFrame.unionByName, reports)


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hosts, users and devices frequent enough to cause data skew when loading web events."""
    events = read_input(spark, data_dir, "web_events")
    return find_frequent_values(events, ["host", "user_id", "device_id"], share)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily web event completeness by arrival delay, to help size the reload lookback.

    Events missing either timestamp are excluded. Negative delays from clock skew count as on time.
    """
    event_date = to_local_date("event_time")
    days_late = greatest(datediff(to_local_date("received_at"), event_date), lit(0))
    date_window = Window.partitionBy("activity_date")
    cumulative_hits = F.sum("hits").over(date_window.orderBy("days_late"))
    return (
        read_input(spark, data_dir, "web_events")
        .filter(all_not_null("event_time", "received_at"))
        .groupBy(event_date.alias("activity_date"), days_late.alias("days_late"))
        .agg(count("*").alias("hits"))
        .withColumn("complete_share", cumulative_hits / F.sum("hits").over(date_window))
    )
