"""Loaders for the two host tables: active dates, and monthly arrays of daily hits and visitors."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_xor,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    date_add,
    lit,
    xxhash64,
)

from factfold.functions.dates import to_local_date, is_in_date_range
from factfold.functions.nulls import all_not_null
from factfold.operators.activity import build_activity_datelist, cumulate_datelist
from factfold.operators.joins import KeyFilter
from factfold.operators.reduced import (
    aggregate_daily_metrics,
    expand_monthly,
    reduce_monthly,
)
from factfold.runtime.workspace import intermediate_steps, new_scratch_path
from factfold.sources.inputs import read_input
from factfold.sources.tables import Table, TableSpec

HOST_DATELIST_COLUMN = "host_activity_datelist"
METRIC_ARRAY_COLUMNS = ("hit_array", "unique_visitors_array")

HOSTS = TableSpec(
    "hosts_cumulated", f"host string, {HOST_DATELIST_COLUMN} array<date>", key=("host",)
)
HOST_MONTHS = TableSpec(
    "host_activity_reduced",
    "month date, host string, hit_array array<bigint> NOT NULL, "
    "unique_visitors_array array<bigint> NOT NULL",
    key=("month", "host"),
    partition_by="month",
)
HOST_MONTHS_ALL_HITS = replace(HOST_MONTHS, name="host_activity_reduced_all_hits")

# Default arrival date cutoff between the first and second loads.
SECOND_LOAD_START_DATE = date(2023, 2, 1)


def build_host_datelists(
    hits: DataFrame, name: str = HOST_DATELIST_COLUMN
) -> DataFrame:
    """Collect each host's active dates, including dates with only anonymous hits."""
    return build_activity_datelist(hits, ["host"], to_local_date("event_time"), name)


def host_days(
    hits: DataFrame,
    count_anonymous: bool = False,
    split_by: Sequence[str] = (),
    **extra_metrics: Column,
) -> DataFrame:
    """Count hits and distinct visitors per month, host and day, aliased to their target arrays.

    ``split_by`` adds grouping columns and ``extra_metrics`` adds aggregates.
    """
    filtered_hits = hits if count_anonymous else hits.filter(all_not_null("user_id"))
    metrics = dict(
        zip(METRIC_ARRAY_COLUMNS, [count("*"), count_distinct("user_id")]),
        **extra_metrics,
    )
    return aggregate_daily_metrics(
        filtered_hits, ["host", *split_by], to_local_date("event_time"), metrics
    )


def load_hosts(table: Table, hits: DataFrame) -> None:
    """Merge the hits' event dates into ``hosts_cumulated``. The merge is idempotent."""
    table.merge(
        build_host_datelists(hits),
        lambda stored, incoming: cumulate_datelist(stored, incoming, HOSTS.key),
    )


def load_host_days(
    table: Table,
    days: DataFrame,
    mode: Literal["replace", "add"] = "replace",
    pad: bool = False,
    progress: Mapping | None = None,
    months: Sequence[date] | None = None,
) -> None:
    """Merge daily counts into ``host_activity_reduced``, rewriting only the affected partitions.

    Rows left with no hits are deleted. ``mode`` and ``pad`` must match the table's first load,
    since mixing them would double-count. Pass the affected ``months`` if they are known.
    """
    load_format = _form(mode, pad)
    if (stored_format := table.progress().get("form", load_format)) != load_format:
        raise ValueError(
            f"{table.path} is loaded by {stored_format}, not by {load_format}"
        )

    def merge_metric_arrays(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        merged = reduce_monthly(
            incoming, ["host"], METRIC_ARRAY_COLUMNS, stored, mode, pad
        )
        return merged.filter(array_max("hit_array") > 0)

    table.merge(
        days,
        merge_metric_arrays,
        {"form": load_format, **(progress or {})},
        partitions=months,
    )


def _form(mode: str, pad: bool) -> str:
    return f"'{mode}' into {'31 slots' if pad else 'one slot a day'}"


def accumulate_arrival_batches(
    table: Table, hits: DataFrame, batch_id: str = ""
) -> None:
    """Add each arrival batch's counts to 31-element arrays, skipping batches already loaded.

    An arrival batch is all hits with the same received date, which may be null. Distinct visitors
    are counted per batch, so a visitor whose hits for one day span two batches is counted twice.
    Replaying a batch with different counts raises ``ValueError``; to add more hits for a loaded
    arrival date, pass them with a new ``batch_id``.
    """
    stored_checksums = table.progress().get("deliveries", {})
    arrival_date = coalesce(to_local_date("received_at").cast("string"), lit("undated"))
    tagged_hits = hits.withColumn("delivery", concat(lit(f"{batch_id}/"), arrival_date))
    with intermediate_steps(table.spark) as materialize_step:
        counts = materialize_step(host_days(tagged_hits, split_by=["delivery"]))
        checksums = dict(
            counts.groupBy("delivery").agg(bit_xor(xxhash64("*"))).collect()
        )
        if changed_batches := [
            name
            for name, checksum in checksums.items()
            if stored_checksums.get(name, checksum) != checksum
        ]:
            raise ValueError(
                f"deliveries {sorted(changed_batches)} were added before with other hits"
            )
        new_counts = counts.filter(~col("delivery").isin(list(stored_checksums)))
        daily_metrics = new_counts.groupBy("month", "host", "day").agg(
            *(F.sum(c).alias(c) for c in METRIC_ARRAY_COLUMNS)
        )
        load_host_days(
            table,
            daily_metrics,
            "add",
            pad=True,
            progress={"deliveries": stored_checksums | checksums},
        )


def is_late() -> Column:
    """Return whether a hit was received after its event date."""
    return coalesce(
        to_local_date("received_at") > to_local_date("event_time"), lit(False)
    )


def restate_late_days(table: Table, hits: DataFrame) -> None:
    """Recompute only the (host, date) pairs with late-arriving hits, using all of their hits."""
    hits = hits.withColumn("event_date", to_local_date("event_time"))
    with intermediate_steps(table.spark) as materialize_step:
        late_days = materialize_step(
            hits.filter(is_late()).select("host", "event_date").distinct()
        )
        candidate_hits = KeyFilter(late_days, late_days.columns).touched(hits)
        daily_metrics = host_days(candidate_hits, has_late_hit=bool_or(is_late()))
        load_host_days(table, daily_metrics.filter("has_late_hit"))


def _split_by_arrival(
    hits: DataFrame, second_from: date
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = is_in_date_range(
        "received_at", last=second_from - timedelta(days=1)
    )
    return hits.filter(is_before_cutoff), hits.filter(~is_before_cutoff)


def hosts_cumulated_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    second_from: date = SECOND_LOAD_START_DATE,
) -> DataFrame:
    """Load each host's active dates from hits received before ``second_from``, then merge the rest."""
    table = Table(spark, location or new_scratch_path(spark), HOSTS).create()
    for batch in _split_by_arrival(
        read_input(spark, data_dir, "web_events"), second_from
    ):
        load_hosts(table, batch)
    return table.read()


def host_activity_reduced_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    daily_from: date = date(2023, 2, 28),
    daily_to: date = date(2023, 3, 1),
) -> DataFrame:
    """Load the monthly hit and visitor arrays from complete days. The load is idempotent.

    Backfills the days before ``daily_from``, loads each day through ``daily_to`` individually,
    reloads ``daily_to``, and then loads all later days.
    """
    hits = read_input(spark, data_dir, "web_events")
    table = Table(spark, location or new_scratch_path(spark), HOST_MONTHS).create()
    one_day = timedelta(days=1)
    load_dates = [
        daily_from + n * one_day for n in range((daily_to - daily_from).days + 1)
    ]

    backfill_hits = hits.filter(
        is_in_date_range("event_time", last=daily_from - one_day)
    )
    load_host_days(table, host_days(backfill_hits))
    with intermediate_steps(spark) as materialize_step:
        # Aggregate recent days once for all incremental loads, as the log may not be sorted by time.
        recent_metrics = materialize_step(
            host_days(hits.filter(is_in_date_range("event_time", first=daily_from)))
        )
        recent_metrics = recent_metrics.withColumn(
            "date", date_add("month", col("day") - 1)
        )
        for day in [*load_dates, daily_to]:
            daily_metrics = recent_metrics.filter(is_in_date_range("date", day, day))
            load_host_days(table, daily_metrics, months=[day.replace(day=1)])
        load_host_days(
            table,
            recent_metrics.filter(is_in_date_range("date", first=daily_to + one_day)),
        )
    return table.read()


def host_activity_reduced_additive(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    second_from: date = SECOND_LOAD_START_DATE,
    batch_id: str = "",
) -> DataFrame:
    """Build 31-element monthly arrays by accumulating arrival batches over two loads.

    Additional hits for an arrival date that is already loaded require a new ``batch_id``.
    """
    table = Table(spark, location or new_scratch_path(spark), HOST_MONTHS).create()
    for hits in _split_by_arrival(
        read_input(spark, data_dir, "web_events"), second_from
    ):
        accumulate_arrival_batches(table, hits, batch_id)
    return table.read()


def host_late_restatement(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load monthly arrays from on-time hits, restate them for late arrivals and return the changes."""
    hits = read_input(spark, data_dir, "web_events")
    table = Table(spark, location or new_scratch_path(spark), HOST_MONTHS).create()
    on_time_metrics = reduce_monthly(
        host_days(hits.filter(~is_late())), ["host"], METRIC_ARRAY_COLUMNS
    )
    table.replace(on_time_metrics, progress={"form": _form("replace", pad=False)})
    before = table.read().toDF("month", "host", "hits_before", "visitors_before")
    restate_late_days(table, hits)
    after = table.read().toDF("month", "host", "hits_after", "visitors_after")

    count_columns = ["hits_before", "hits_after", "visitors_before", "visitors_after"]
    joined = after.join(before, ["month", "host"], "left").withColumns(
        {name: coalesce(name, array()) for name in count_columns}
    )
    return (
        expand_monthly(joined, ["host"], count_columns)
        .fillna(0, count_columns)
        .filter(col("hits_after") != col("hits_before"))
        .select(
            "host",
            date_add("month", col("day") - 1).alias("activity_date"),
            *count_columns,
        )
    )


def host_activity_reduced_all_hits(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load a separate monthly array table whose hit counts include anonymous hits."""
    hits = read_input(spark, data_dir, "web_events")
    table = Table(
        spark, location or new_scratch_path(spark), HOST_MONTHS_ALL_HITS
    ).create()
    load_host_days(table, host_days(hits, count_anonymous=True))
    return table.read()
