"""Traffic reports per host."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    struct,
    try_divide,
    when,
)

from factfold.functions.arrays import (
    array_sum,
    array_max_position,
    array_cumulative_sum,
)
from factfold.functions.dates import to_local_date, days_in_month, month_start
from factfold.functions.nulls import all_not_null
from factfold.operators.engagement import find_inactivity_gaps
from factfold.operators.reduced import (
    aggregate_daily_metrics,
    expand_monthly,
    reduce_monthly,
)
from factfold.operators.sketches import build_daily_sketches, estimate_union_cardinality
from factfold.operators.skew import HotKeys, salted_join
from factfold.plans.web.hosts import (
    METRIC_ARRAY_COLUMNS,
    HOST_MONTHS,
    build_host_datelists,
    host_days,
    load_host_days,
)
from factfold.runtime.workspace import new_scratch_path
from factfold.sources.inputs import read_input
from factfold.sources.tables import Table, TableSpec

VISITOR_SKETCHES = TableSpec(
    "host_visitor_sketches",
    "host string, activity_date date, hits bigint, sketch binary",
)


def _read_monthly_arrays(
    spark: SparkSession, data_dir: str, location: str | None
) -> DataFrame:
    table = Table(spark, location or new_scratch_path(spark), HOST_MONTHS).create()
    if not table.is_loaded():
        load_host_days(table, host_days(read_input(spark, data_dir, "web_events")))
    month_length = days_in_month(col("month"))
    return table.read().withColumns(
        {name: F.slice(name, 1, month_length) for name in METRIC_ARRAY_COLUMNS}
    )


def host_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count identified hits, distinct visitors and all hits (including anonymous) per host and day."""
    metrics = {
        "daily_hits": count("user_id"),
        "daily_unique_visitors": count_distinct("user_id"),
        "all_hits": count("*"),
    }
    hits = read_input(spark, data_dir, "web_events")
    return aggregate_daily_metrics(hits, ["host"], to_local_date("event_time"), metrics)


def host_quiet_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inactivity gaps between each host's active dates."""
    return find_inactivity_gaps(
        build_host_datelists(read_input(spark, data_dir, "web_events"), "dates"),
        ["host"],
    )


def host_monthly_trend(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compute each host's monthly hits, peak day, running total and month-over-month growth.

    Reads the monthly array table, running its initial load if needed.
    """
    hit_array = col("hit_array")
    monthly_df = _read_monthly_arrays(spark, data_dir, location).withColumn(
        "hits", array_sum(hit_array)
    )
    previous_row = lag(struct("month", "hits")).over(
        Window.partitionBy("host").orderBy("month")
    )
    previous_month_hits = when(
        add_months(previous_row["month"], 1) == col("month"), previous_row["hits"]
    )
    return monthly_df.select(
        "month",
        "host",
        "hits",
        array_max_position(hit_array).alias("peak_day"),
        array_cumulative_sum(hit_array).alias("running_hits"),
        (try_divide("hits", previous_month_hits) - 1).alias("growth"),
    )


def all_hosts_monthly_arrays(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Sum the monthly arrays element-wise across all hosts.

    Reads the monthly array table, running its initial load if needed.
    """
    aggregations = {
        "hit_array": F.sum("hit_array"),
        "host_visitors_array": F.sum("unique_visitors_array"),
        "active_hosts_array": count_if(col("hit_array") > 0),
    }
    daily_totals = (
        expand_monthly(
            _read_monthly_arrays(spark, data_dir, location), [], METRIC_ARRAY_COLUMNS
        )
        .groupBy("month", "day")
        .agg(
            count("*").alias("hosts"),
            *(expr.alias(name) for name, expr in aggregations.items())
        )
    )
    return reduce_monthly(daily_totals, ["hosts"], list(aggregations))


def host_device_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's monthly hits, visitors and hit share by ``devices.device_type``."""
    hits = (
        read_input(spark, data_dir, "web_events")
        .filter(all_not_null("host", "event_time"))
        .select(
            month_start(to_local_date("event_time")).alias("month"),
            "host",
            "device_id",
            "user_id",
        )
    )
    device_types = (
        read_input(spark, data_dir, "devices")
        .groupBy("device_id")
        .agg(F.min("device_type").alias("device_type"))
    )
    host_hits = F.sum("hits").over(Window.partitionBy("month", "host"))
    hit_counts = hits.groupBy(*hits.columns).count()
    return (
        salted_join(
            hit_counts,
            device_types,
            ["device_id"],
            "left",
            HotKeys.find(hits, "device_id"),
        )
        .fillna({"device_type": "unknown"})
        .groupBy("month", "host", "device_type")
        .agg(F.sum("count").alias("hits"), count_distinct("user_id").alias("visitors"))
        .withColumn("hit_share", col("hits") / host_hits)
    )


def approx_host_visitors(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Estimate each host's distinct visitors per month from stored daily sketches."""
    hits = read_input(spark, data_dir, "web_events")
    sketch_table = Table(
        spark, location or new_scratch_path(spark), VISITOR_SKETCHES
    ).create()
    sketch_table.replace(
        build_daily_sketches(hits, ["host"], to_local_date("event_time"), "user_id")
    )
    return (
        sketch_table.read()
        .groupBy(month_start(col("activity_date")).alias("month"), "host")
        .agg(
            F.sum("hits").alias("hits"),
            count("*").cast("int").alias("active_days"),
            estimate_union_cardinality(col("sketch")).alias("approx_visitors"),
        )
    )
