"""Approximate aggregations using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    when,
)

from factfold.functions.nulls import all_not_null

# 2^14 HyperLogLog buckets: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
# A single task merges every partition's frequent-items sketch, so cap the partition count.
_MAX_MERGED_SKETCHES = 8_192


def build_daily_sketches(
    events: DataFrame, keys: Sequence[str], event_date: Column, value_col: str
) -> DataFrame:
    """Compute exact ``hits`` and an HLL ``sketch`` of ``value_col`` per key and ``activity_date``.

    Unlike distinct counts, sketches can be merged across days. Events with a null key, date or
    value are skipped.
    """
    return (
        events.filter(all_not_null(*keys, event_date, value_col))
        .groupBy(*keys, event_date.alias("activity_date"))
        .agg(
            count("*").alias("hits"),
            hll_sketch_agg(value_col, SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_union_cardinality(sketch: Column) -> Column:
    """Return an aggregate expression that estimates the distinct count across all sketches."""
    return hll_sketch_estimate(hll_union_agg(sketch, allowDifferentLgConfigK=True))


def estimate_rolling_distinct_counts(
    sketches: DataFrame, keys: Sequence[str], window_days: Sequence[int], prefix: str
) -> DataFrame:
    """Return daily hits and estimated trailing-window distinct counts per key and active date."""
    age_days = col("_age")
    return (
        sketches.withColumn(
            "_age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(*keys, date_add("activity_date", age_days).alias("activity_date"))
        .agg(
            F.sum(when(age_days == 0, col("hits"))).alias("hits"),
            *(
                estimate_union_cardinality(when(age_days < days, col("sketch"))).alias(
                    f"{prefix}_{days}d"
                )
                for days in window_days
            ),
        )
        .filter(col("hits").isNotNull())
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find each column's non-null values with a relative frequency of at least ``min_support``.

    Counts come from a frequent-items sketch built in a single scan. Regardless of row order, the
    frequency error is less than ``min_support / 4``, so no qualifying value is missed and no
    value below ``min_support / 2`` is reported.
    """
    k = int(2 / min_support) + 1
    top_k_aggs = (
        call_function("approx_top_k", col(name), lit(k), lit(10 * k))
        .cast("array<struct<key_value:string,approx_rows:bigint>>")
        .alias(name)
        for name in columns
    )
    return (
        df.coalesce(_MAX_MERGED_SKETCHES)
        .agg(count("*").alias("total_rows"), *top_k_aggs)
        .unpivot("total_rows", list(columns), "key_column", "_frequent")
        .select("key_column", inline("_frequent"), "total_rows")
        .filter(col("key_value").isNotNull())
        .filter(col("approx_rows") >= col("total_rows") * (0.75 * min_support))
    )
