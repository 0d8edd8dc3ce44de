"""Reduced facts: one row per key and ``month``, with an array of daily values for each metric."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    dayofmonth,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from factfold.functions.dates import days_in_month, month_start
from factfold.functions.nulls import all_not_null

MAX_DAYS_IN_MONTH = 31


def aggregate_daily_metrics(
    events: DataFrame,
    keys: Sequence[str],
    event_date: Column,
    metrics: Mapping[str, Column],
) -> DataFrame:
    """Compute the named aggregates per ``month``, key and ``day`` of the month.

    Events with a null key or date are skipped.
    """
    return (
        events.filter(all_not_null(*keys, event_date))
        .groupBy(*keys, event_date.alias("_date"))
        .agg(*(aggregate.alias(name) for name, aggregate in metrics.items()))
        .select(
            month_start(col("_date")).alias("month"),
            *keys,
            dayofmonth("_date").alias("day"),
            *metrics,
        )
    )


def reduce_monthly(
    daily: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    state: DataFrame | None = None,
    mode: Literal["replace", "add"] = "replace",
    pad: bool = False,
) -> DataFrame:
    """Roll daily counts up into monthly arrays of the same names, merged with any prior ``state``.

    ``daily`` must be unique on month, key and day. 'replace' overwrites the values for its days,
    so it requires complete days and is idempotent; 'add' increments them. Days without activity
    are 0. With ``pad``, arrays are padded with nulls to 31 elements. Existing rows with no new
    days are returned unchanged.
    """
    if mode not in ("replace", "add"):
        raise ValueError(f"mode must be 'replace' or 'add', not {mode!r}")
    metrics_by_day = map_from_entries(collect_list(struct("day", struct(*metrics))))
    monthly = daily.groupBy("month", *keys).agg(metrics_by_day.alias("_by_day"))
    if state is not None:
        monthly = state.join(monthly, ["month", *keys], "full")
    num_days = days_in_month(col("month"))
    zero = lit(0).cast("bigint")

    def merge_day(metric: str, day: Column) -> Column:
        new = try_element_at("_by_day", day)[metric]
        old = zero if state is None else coalesce(try_element_at(metric, day), zero)
        return old + coalesce(new, zero) if mode == "add" else coalesce(new, old)

    def build_array(metric: str) -> Column:
        values = transform(
            sequence(lit(1), num_days), lambda day: merge_day(metric, day)
        )
        padding = array_repeat(lit(None).cast("bigint"), MAX_DAYS_IN_MONTH - num_days)
        values = concat(values, padding) if pad else values
        if state is None:
            return values
        return when(col("_by_day").isNull(), col(metric)).otherwise(values)

    return monthly.select(
        "month", *keys, *(build_array(metric).alias(metric) for metric in metrics)
    )


def expand_monthly(
    monthly: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Invert ``reduce_monthly``: return one row per month, key and day, including inactive days."""
    exploded_days = posexplode(arrays_zip(*metrics)).alias("_index", "_slot")
    return monthly.select("month", *keys, exploded_days).select(
        "month", *keys, (col("_index") + 1).alias("day"), "_slot.*"
    )
