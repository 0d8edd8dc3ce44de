"""Row numbering and top-k ranking without sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from factfold.runtime.workspace import materialize


def build_ranking_order(score_col: str, tiebreaker_col: str) -> list[Column]:
    """Return a sort order of score descending, then tiebreaker ascending, both with nulls last."""
    return [desc_nulls_last(score_col), asc_nulls_last(tiebreaker_col)]


def add_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number, globally or per group, following a total order.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by their
    group's row count in preceding partitions. The partitions are materialized because Spark picks
    range boundaries by sampling, so recomputation could change them.
    """
    ranged = df.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    # The lower 33 bits of this ID are the 0-based row index within the partition.
    partition_row_num = monotonically_increasing_id().bitwiseAND(2**33 - 1) + 1
    ranged = ranged.withColumns(
        {"_range": spark_partition_id(), "_place": partition_row_num}
    )
    ranged = materialize(ranged).withColumn("_piece", struct("_range", *within))
    group_row_num = row_number().over(
        Window.partitionBy("_range", *within).orderBy("_place")
    )
    local_row_num = group_row_num.cast("bigint") if within else col("_place")
    # Partitions are written to separate files, so one file means one partition and no offsets.
    if len(ranged.inputFiles()) == 1:
        return ranged.select(*df.columns, local_row_num.alias(name))

    group_window = Window.partitionBy(*within).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    # There is at most one offset per partition, since only its first group can have preceding rows.
    offsets = (
        ranged.groupBy("_range", *within)
        .count()
        .withColumn("_offset", F.sum("count").over(preceding_window))
        .filter(col("_offset").isNotNull())
        .select(struct("_range", *within).alias("_piece"), "_offset")
    )
    return ranged.join(broadcast(offsets), "_piece", "left").select(
        *df.columns, (coalesce("_offset", lit(0)) + local_row_num).alias(name)
    )


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, globally or per group, with a ``position`` column.

    Each task emits only its local top ``k``, so large groups do not become a bottleneck.
    """
    if not within:
        df = df.orderBy(*order_by).limit(k)
    position = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)
