"""Deduplication with an explicit rule for which row is kept. Null keys are treated as equal."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, first, struct, xxhash64

from factfold.operators.joins import broadcast_enrich
from factfold.operators.ranking import add_row_number
from factfold.operators.skew import HotKeys


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark plans this as a group limit on both sides of the shuffle, so each task shuffles at most
    one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def dedup_with_counts(
    df: DataFrame, arrival_col: str, sender: Sequence[str]
) -> DataFrame:
    """Deduplicate on all columns but ``arrival_col``, keeping its minimum and counting ``copies``.

    Rows are sorted, then partitioned by the ``sender`` columns only. Rows from one sender are
    similar, so they compress far better co-located than hash-partitioned on every column. Hot
    senders are still spread across partitions, with duplicates pre-aggregated before the shuffle.
    """
    keys = df.drop(arrival_col).columns
    sender_hash = xxhash64(*sender)
    hot_keys = HotKeys.find(df.select(sender_hash.alias("_hash")), "_hash")
    is_hot = sender_hash.isin(hot_keys.values)

    window = Window.partitionBy(*keys).orderBy(asc_nulls_last(arrival_col))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(window)
    copies = count("*").over(full_window)
    deduplicated = (
        df.filter(~is_hot)
        .sortWithinPartitions(*dict.fromkeys([*sender, *keys]))
        .repartition(*sender)
        .withColumns({"_place": row_number, "copies": copies})
        .filter(col("_place") == 1)
        .select(*keys, arrival_col, "copies")
    )
    if not hot_keys:
        return deduplicated
    aggs = F.min(arrival_col).alias(arrival_col), count("*").alias("copies")
    return deduplicated.unionByName(df.filter(is_hot).groupBy(*keys).agg(*aggs))


def find_duplicate_rows(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Return the duplicates that would be dropped by keeping the lowest unique ``row_id`` per key.

    Adds ``row_num``, the row number within the group, and ``kept``, the retained row as a struct.
    Regular keys use a single window. Hot keys are numbered in ranges across multiple tasks.
    """
    key_hash = xxhash64(*keys)
    hot_keys = HotKeys.find(df.select(key_hash.alias("_hash")), "_hash")
    is_hot = key_hash.isin(hot_keys.values)
    row_struct = struct(*df.columns)

    window = Window.partitionBy(*keys).orderBy(row_id)
    numbered = df.filter(~is_hot).withColumns(
        {
            "row_num": F.row_number().over(window).cast("bigint"),
            "kept": first(row_struct).over(window),
        }
    )
    if hot_keys:
        hot_rows = df.filter(is_hot).withColumn("_group", struct(*keys))
        first_rows = dedup_keep_first(hot_rows, keys, [row_id])
        first_rows = first_rows.select("_group", row_struct.alias("kept"))
        hot_rows = broadcast_enrich(
            add_row_number(hot_rows, [row_id], keys, "row_num"), first_rows, "_group"
        )
        numbered = numbered.unionByName(hot_rows.drop("_group"))
    return numbered.filter(col("row_num") > 1)
