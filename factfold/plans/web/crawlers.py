"""Remove crawler traffic from the stored web tables without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    coalesce,
    col,
    count_if,
    dayofmonth,
    lit,
    size,
    when,
)

from factfold.functions.aggregates import sorted_set, total
from factfold.functions.dates import to_local_date, month_start
from factfold.functions.nulls import all_not_null
from factfold.operators.joins import KeyFilter, broadcast_enrich
from factfold.plans.web.daily_run import TARGETS, load_web_facts
from factfold.plans.web.hosts import (
    METRIC_ARRAY_COLUMNS,
    HOST_DATELIST_COLUMN,
    load_host_days,
)
from factfold.runtime.workspace import intermediate_steps, materialize, new_scratch_path
from factfold.sources.inputs import read_input
from factfold.sources.tables import Table

_HOST_DAY_KEY = ("host", "activity_date")


def purge_devices(hits: DataFrame, device_ids: DataFrame, location: str) -> DataFrame:
    """Remove the devices' hits from the three web tables, which must have been loaded from ``hits``.

    Recomputes and returns only the affected (host, date) pairs. The purge is idempotent: a rerun,
    even after a partial failure, leaves the tables as if those hits had never been loaded.
    """
    devices_table, hosts_table, monthly_table = (
        Table(hits.sparkSession, location, spec) for spec in TARGETS
    )
    with intermediate_steps(hits.sparkSession) as materialize_step:
        purge_ids = materialize_step(
            device_ids.select("device_id", lit(True).alias("purged")).distinct()
        )
        hits = hits.select(
            "host",
            to_local_date("event_time").alias("activity_date"),
            *devices_table.spec.key
        )
        hits = hits.filter(all_not_null(*_HOST_DAY_KEY))
        affected_days = materialize_step(
            broadcast_enrich(hits, purge_ids, "device_id")
            .select(*_HOST_DAY_KEY)
            .distinct()
        )
        hit_counts = (
            KeyFilter(affected_days, _HOST_DAY_KEY)
            .touched(hits)
            .groupBy(*hits.columns)
            .count()
        )
        recomputed = materialize(
            _recompute_affected_days(
                broadcast_enrich(hit_counts, purge_ids, "device_id", "left")
            )
        )
        devices_table.replace(
            broadcast_enrich(devices_table.read(), purge_ids, "device_id", "left_anti")
        )

    inactive_by_host = recomputed.filter(~col("still_active")).groupBy("host")
    hosts_table.merge(
        inactive_by_host.agg(sorted_set("activity_date").alias("idle")),
        _remove_inactive_dates,
    )
    activity_date = col("activity_date")
    daily_metrics = recomputed.select(
        month_start(activity_date),
        "host",
        dayofmonth(activity_date),
        "hits",
        "visitors",
    )
    load_host_days(
        monthly_table, daily_metrics.toDF("month", "host", "day", *METRIC_ARRAY_COLUMNS)
    )
    return recomputed


def _recompute_affected_days(hit_counts: DataFrame) -> DataFrame:
    is_purged = col("purged").isNotNull()
    has_user_id = col("user_id").isNotNull()
    per_user = hit_counts.groupBy(*_HOST_DAY_KEY, "user_id").agg(
        total(when(~is_purged, col("count"))).alias("kept"),
        total(when(is_purged, col("count"))).alias("removed"),
    )
    retained_hits = col("kept")
    removed_hits = col("removed")
    per_day = per_user.groupBy(*_HOST_DAY_KEY).agg(
        total(when(has_user_id, retained_hits)).alias("hits"),
        count_if(has_user_id & (retained_hits > 0)).alias("visitors"),
        total(when(has_user_id, removed_hits)).alias("removed_hits"),
        count_if(has_user_id & (retained_hits == 0)).alias("removed_visitors"),
        bool_or(retained_hits > 0).alias("still_active"),
        bool_or(removed_hits > 0).alias("affected"),
    )
    return per_day.filter("affected").drop("affected")


def _remove_inactive_dates(stored: DataFrame, idle: DataFrame) -> DataFrame:
    remaining_dates = array_except(HOST_DATELIST_COLUMN, coalesce("idle", array()))
    hosts = stored.join(idle, "host", "left").withColumn(
        HOST_DATELIST_COLUMN, remaining_dates
    )
    return hosts.filter(size(HOST_DATELIST_COLUMN) > 0)


def web_facts_crawler_purge(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    label: str = "crawler",
) -> DataFrame:
    """Purge hits from devices classified as crawlers and return the corrected daily host metrics.

    Runs an initial load first if any of the three web tables has not been loaded.
    """
    location = location or new_scratch_path(spark)
    hits = read_input(spark, data_dir, "web_events")
    if not all(Table(spark, location, spec).create().is_loaded() for spec in TARGETS):
        load_web_facts(hits, location)
    crawlers = read_input(spark, data_dir, "devices").filter(
        col("device_type") == label
    )
    return purge_devices(hits, crawlers, location)
