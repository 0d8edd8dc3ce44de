"""Incrementally update the three web activity tables from a stream of hits."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit

from factfold.functions.dates import to_local_date
from factfold.functions.nulls import all_not_null
from factfold.operators.reduced import aggregate_daily_metrics
from factfold.plans.web.devices import (
    USER_DEVICES,
    build_device_activity,
    load_user_devices,
    with_browser_entries,
)
from factfold.plans.web.hosts import (
    METRIC_ARRAY_COLUMNS,
    HOST_MONTHS,
    HOSTS,
    load_host_days,
    load_hosts,
)
from factfold.runtime.workspace import intermediate_steps, new_scratch_path
from factfold.sources.tables import Table, TableSpec
from factfold.streaming.replay import replay_inputs
from factfold.streaming.runner import apply_batch_once, drain

# Columns each job selects up front, as Spark does not push column pruning through foreachBatch.
_HOST_COLUMNS = ("host", "event_time")
_DEVICE_COLUMNS = ("user_id", "device_id", "browser_type", "event_time")
_VISIT_COLUMNS = ("host", "user_id", "event_time")

COUNTED_VISITS = TableSpec(
    "host_counted_visits",
    "visit_date date, host string, user_id bigint",
    partition_by="visit_date",
)


def follow_hosts(hits: DataFrame, location: str) -> None:
    """Merge activity dates from incoming hits into ``hosts_cumulated``."""
    table = Table(hits.sparkSession, location, HOSTS).create()
    host_hits_df = hits.select(*_HOST_COLUMNS)
    drain(host_hits_df, location, HOSTS.name, lambda df, _: load_hosts(table, df))


def follow_user_devices(hits: DataFrame, location: str) -> None:
    """Merge activity dates from incoming hits into ``user_devices_cumulated``."""
    table = Table(hits.sparkSession, location, USER_DEVICES).create()
    drain(
        hits.select(*_DEVICE_COLUMNS),
        location,
        USER_DEVICES.name,
        lambda df, _: load_user_devices(table, build_device_activity(df)),
    )


def follow_host_months(hits: DataFrame, location: str) -> None:
    """Add incoming hits to ``host_activity_reduced``, counting unique visitors per host and day.

    Visits are deduplicated against an append-only table rather than streaming state, which could
    never be evicted. Each batch reads only the date partitions it has hits for. Counts are applied
    as increments, so the table rejects loads from the batch jobs.
    """
    monthly_table = Table(hits.sparkSession, location, HOST_MONTHS).create()
    visits_table = Table(hits.sparkSession, location, COUNTED_VISITS).create()
    visit_key = ["visit_date", "host", "user_id"]

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_dates = batch_df.agg(collect_set("visit_date")).first()[0]
        seen_df = visits_table.read(batch_dates).withColumn("known", lit(True))
        is_new = col("known").isNull()
        with intermediate_steps(monthly_table.spark) as materialize:
            visits_df = materialize(
                batch_df.groupBy(*visit_key).count().join(seen_df, visit_key, "left")
            )
            metrics = dict(
                zip(METRIC_ARRAY_COLUMNS, [F.sum("count"), count_if(is_new)])
            )
            increments_df = aggregate_daily_metrics(
                visits_df, ["host"], col("visit_date"), metrics
            )
            new_visits_df = visits_df.filter(is_new)
            # Commit metrics first, so a retry after a failure between the two writes sees the
            # same new visits.
            apply_batch_once(
                monthly_table,
                batch_id,
                partial(load_host_days, monthly_table, increments_df, "add"),
            )
            apply_batch_once(
                visits_table, batch_id, partial(visits_table.append, new_visits_df)
            )

    visits_df = hits.select(
        to_local_date("event_time").alias("visit_date"), "host", "user_id"
    )
    drain(
        visits_df.filter(all_not_null(*visit_key)),
        location,
        HOST_MONTHS.name,
        apply_batch,
    )


def stream_hosts_cumulated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay web events as a stream and return each host's active dates."""
    location = new_scratch_path(spark)
    run_job = partial(follow_hosts, location=location)
    replay_inputs(spark, ["web_events"], data_dir, run_job, _HOST_COLUMNS)
    return Table(spark, location, HOSTS).read()


def stream_user_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay web events as a stream and return active dates per user, device and browser."""
    location = new_scratch_path(spark)
    run_job = partial(follow_user_devices, location=location)
    replay_inputs(spark, ["web_events"], data_dir, run_job, _DEVICE_COLUMNS)
    return with_browser_entries(Table(spark, location, USER_DEVICES).read())


def stream_host_activity_reduced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay web events as a stream and return monthly arrays of exact hit and visitor counts."""
    location = new_scratch_path(spark)
    run_job = partial(follow_host_months, location=location)
    replay_inputs(spark, ["web_events"], data_dir, run_job, _VISIT_COLUMNS)
    return Table(spark, location, HOST_MONTHS).read()
