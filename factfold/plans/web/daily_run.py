"""Scheduled load of the device, host and monthly tables from web events."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    explode,
    flatten,
    get,
    lit,
    map_values,
    size,
    transform,
    when,
)

from factfold.functions.arrays import array_sum
from factfold.functions.dates import month_start, is_in_date_range
from factfold.plans.web.devices import (
    ACTIVITY_COLUMN,
    USER_DEVICE_KEY,
    USER_DEVICES,
    build_device_activity,
    load_user_devices,
)
from factfold.plans.web.hosts import (
    METRIC_ARRAY_COLUMNS,
    HOST_DATELIST_COLUMN,
    HOST_MONTHS,
    HOSTS,
    host_days,
    load_host_days,
    load_hosts,
)
from factfold.runtime.workspace import run_in_parallel, new_scratch_path
from factfold.sources.inputs import INPUT_SCHEMAS, read_input
from factfold.sources.tables import Table

TARGETS = (USER_DEVICES, HOSTS, HOST_MONTHS)

_LOADERS = {
    USER_DEVICES.name: lambda table, hits: load_user_devices(
        table, build_device_activity(hits)
    ),
    HOSTS.name: load_hosts,
    HOST_MONTHS.name: lambda table, hits: load_host_days(table, host_days(hits)),
}


def load_web_facts(
    hits: DataFrame,
    location: str,
    first_day: date | None = None,
    last_day: date | None = None,
    max_targets: int | None = None,
) -> list[str]:
    """Load complete days into the three target tables and return the names of the loaded tables.

    All three loads are idempotent, so none is skipped on a rerun. Rerun to resume after a failure
    or a run limited by ``max_targets``, or to ingest late-arriving hits.
    """
    spark = hits.sparkSession
    batch = hits.filter(is_in_date_range("event_time", first_day, last_day))

    def load_table(table: Table) -> str:
        _LOADERS[table.spec.name](table, batch)
        return table.spec.name

    tables = [Table(spark, location, spec).create() for spec in TARGETS]
    return run_in_parallel(spark, load_table, tables[:max_targets])


def load_web_day(
    spark: SparkSession, day: date, hits_path: str, location: str
) -> DataFrame:
    """Load one day's hits from Parquet files into the three web tables and return their rows.

    ``change_type`` is 'inserted' if the row has activity only on that day, 'kept' if it has none on
    that day, and 'updated' otherwise. The files must contain all of the day's hits and may include
    other days.
    """
    hits = spark.read.schema(INPUT_SCHEMAS["web_events"]).parquet(hits_path)
    load_web_facts(hits, location, day, day)
    devices_df, hosts_df, monthly_df = (
        Table(spark, location, spec).read() for spec in TARGETS
    )
    target_dfs = [
        devices_df.select(
            *USER_DEVICE_KEY, explode(ACTIVITY_COLUMN).alias("browser_type", "dates")
        ),
        hosts_df.withColumnRenamed(HOST_DATELIST_COLUMN, "dates"),
        monthly_df,
    ]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            df.withColumn("target", lit(spec.name))
            for spec, df in zip(TARGETS, target_dfs)
        ),
    )

    load_date = lit(day.isoformat()).cast("date")
    dates = col("dates")
    hit_array = col("hit_array")
    has_hits_on_day = (col("month") == month_start(load_date)) & (
        get(hit_array, day.day - 1) > 0
    )
    is_affected = coalesce(array_contains(dates, load_date), has_hits_on_day)
    active_days = coalesce(array_size(dates), array_size(array_remove(hit_array, 0)))
    change_type = (
        when(~is_affected, "kept")
        .when(active_days == 1, "inserted")
        .otherwise("updated")
    )
    keys = (*USER_DEVICE_KEY, "browser_type", "host", "month")
    return combined_df.select(
        "target", *keys, dates, *METRIC_ARRAY_COLUMNS, change_type.alias("change_type")
    )


def count_web_facts(spark: SparkSession, location: str) -> DataFrame:
    """Count active keys, daily entries and (where stored) hits per target table and month."""
    devices_table, hosts_table, monthly_table = (
        Table(spark, location, spec) for spec in TARGETS
    )

    def count_dates_by_month(table: Table, dates: Column) -> DataFrame:
        entry_months = table.read().select(
            transform(dates, month_start).alias("months")
        )
        return entry_months.withColumn(
            "month", explode(array_distinct("months"))
        ).select(
            lit(table.spec.name).alias("target"),
            "month",
            (size("months") - size(array_remove("months", col("month")))).alias(
                "entries"
            ),
            lit(None).alias("hits"),
        )

    hit_array = col("hit_array")
    monthly_counts = [
        count_dates_by_month(devices_table, flatten(map_values(ACTIVITY_COLUMN))),
        count_dates_by_month(hosts_table, col(HOST_DATELIST_COLUMN)),
        monthly_table.read().select(
            lit(monthly_table.spec.name).alias("target"),
            "month",
            size(array_remove(hit_array, 0)).alias("entries"),
            array_sum(hit_array).alias("hits"),
        ),
    ]
    return (
        reduce(DataFrame.unionByName, monthly_counts)
        .groupBy("target", "month")
        .agg(
            count("*").alias("active_keys"),
            F.sum("entries").alias("entries"),
            F.sum("hits").alias("hits"),
        )
    )


def web_facts_daily_run(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    second_from: date = date(2023, 3, 1),
) -> DataFrame:
    """Load all days into the three web tables in two runs and return monthly counts per table.

    The second run stops after its first target and is then resumed.
    """
    location = location or new_scratch_path(spark)
    hits = read_input(spark, data_dir, "web_events")
    load_web_facts(hits, location, last_day=second_from - timedelta(days=1))
    load_web_facts(hits, location, first_day=second_from, max_targets=1)
    load_web_facts(hits, location, first_day=second_from)
    return count_web_facts(spark, location)


def web_facts_one_day_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    day: date = date(2023, 3, 5),
) -> DataFrame:
    """Load one day into the three web tables and return their rows with a ``change_type``.

    Any table that has not been loaded is first backfilled from all other days.
    """
    location = location or new_scratch_path(spark)
    hits = read_input(spark, data_dir, "web_events")
    backfill_hits = hits.filter(~is_in_date_range("event_time", day, day))
    tables = (Table(spark, location, spec).create() for spec in TARGETS)
    new_tables = [table for table in tables if not table.is_loaded()]
    run_in_parallel(
        spark, lambda table: _LOADERS[table.spec.name](table, backfill_hits), new_tables
    )
    return load_web_day(spark, day, f"{data_dir}/web_events.parquet", location)
