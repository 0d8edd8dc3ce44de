"""Salted joins that distribute hot keys across many tasks.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle, which rules out bucketed and freshly aggregated inputs. These joins do not rely on AQE.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

MAX_HOT_KEYS = 1_000
MIN_PART_ROWS = 5_000
# Salt buckets grow beyond MIN_PART_ROWS when the hot keys would need more than this many in total.
_MAX_SALT_BUCKETS = 10_000
_SAMPLE_FRACTION = 0.01
# Approximate rows per salt bucket on each side, for keys that are frequent on both sides of a join.
_MANY_TO_MANY_ROWS_PER_BUCKET = 250


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of a column, each mapped to its number of salt buckets."""

    column: str
    parts: Mapping[Any, int]

    @classmethod
    def find(cls, rows: DataFrame, column: str) -> Self:
        """Detect the column's hot keys, including null, from a sample.

        Streaming DataFrames cannot be sampled in advance and are assumed to have no hot keys.
        """
        if rows.isStreaming:
            return cls(column, {})
        # Grouping by a struct keeps Spark from reading a bucketed table with one task per bucket.
        sampled_keys = rows.select(struct(column).alias("_key")).sample(
            _SAMPLE_FRACTION, seed=0
        )
        counts = sampled_keys.groupBy("_key").agg(
            (count("*") / _SAMPLE_FRACTION).alias("_rows")
        )
        return cls.from_counts(counts.select("_key.*", "_rows"), column, "_rows")

    @classmethod
    def from_counts(cls, counts: DataFrame, column: str, count_col: str) -> Self:
        """Select the most frequent keys, up to ``MAX_HOT_KEYS``, from per-key row counts."""
        candidates = counts.filter(col(count_col) > MIN_PART_ROWS).orderBy(
            desc(count_col)
        )
        row_counts = dict(candidates.select(column, count_col).take(MAX_HOT_KEYS))
        bucket_size = max(MIN_PART_ROWS, sum(row_counts.values()) / _MAX_SALT_BUCKETS)
        salt_bits = {
            key: math.ceil(math.log2(n / bucket_size)) for key, n in row_counts.items()
        }
        return cls(
            column, {key: 2**bits for key, bits in salt_bits.items() if bits > 0}
        )

    def __bool__(self) -> bool:
        return bool(self.parts)

    @property
    def values(self) -> list:
        """The non-null hot key values."""
        return [value for value in self.parts if value is not None]

    def split(self, rows: DataFrame, salt: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets."""
        # Unlike a random salt, a hash is deterministic across task retries. The partition ID
        # spreads duplicate rows across buckets.
        row_hash = xxhash64(*rows.columns, spark_partition_id())
        return rows.withColumn(salt, pmod(row_hash, self._part_count()).cast("int"))

    def replicate(self, rows: DataFrame, salt: str) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return rows.withColumn(salt, explode(sequence(lit(0), self._part_count() - 1)))

    def _part_count(self) -> Column:
        key = col(self.column)
        num_buckets = when(key.isNull(), self.parts.get(None, 1))
        for n in sorted({self.parts[value] for value in self.values}):
            num_buckets = num_buckets.when(
                key.isin([v for v in self.values if self.parts[v] == n]), n
            )
        return num_buckets.otherwise(1)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    left_hot_keys: HotKeys | None = None,
    right_hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the result of ``left.join(right, on, how)``, salting hot keys to mitigate skew.

    Rows with a hot key are split into salt buckets and their matches are replicated to each
    bucket; all other keys are joined as usual. If ``left_hot_keys`` is omitted, hot keys are
    detected in the first join column of ``left``. The choice of hot keys affects only
    performance, never the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti") or (
        right_hot_keys and how != "inner"
    ):
        raise ValueError(f"a {how} join would show the repeated rows")
    if left_hot_keys is None and isinstance(left.schema[on[0]].dataType, StructType):
        # Hot keys are matched as literals. A struct cannot be a literal, so use its hash instead.
        left, right = (
            df.withColumn("_struct", xxhash64(on[0])) for df in (left, right)
        )
        return salted_join(
            left, right, ["_struct", *on], how, None, right_hot_keys
        ).drop("_struct")
    if left_hot_keys is None:
        left_hot_keys = HotKeys.find(left, on[0])
    salt_cols = []
    if left_hot_keys:
        left, right = left_hot_keys.split(left, "_left_salt"), left_hot_keys.replicate(
            right, "_left_salt"
        )
        salt_cols.append("_left_salt")
    if right_hot_keys:
        right = right_hot_keys.split(right, "_right_salt")
        left = right_hot_keys.replicate(left, "_right_salt")
        salt_cols.append("_right_salt")
    if salt_cols:
        # Wrap the join keys in a no-op expression so Spark cannot reuse an existing partitioning
        # on them, which would ignore the salt.
        wrapped_keys = {name: when(col(salt_cols[0]) >= 0, col(name)) for name in on}
        left, right = left.withColumns(wrapped_keys), right.withColumns(wrapped_keys)
    return left.join(right, [*on, *salt_cols], how).drop(*salt_cols)


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames that may have hot keys on either or both sides.

    Keys are counted on both sides, since a few thousand rows on each produce millions of pairs.
    Skew is measured on the composite join key: a value that is frequent in only one column is
    already distributed by the others, so replicating its many matches would be wasteful.
    """
    key_hash = xxhash64(
        *(col(name).try_cast(left.schema[name].dataType) for name in on)
    )
    left, right = left.withColumn("_hash", key_hash), right.withColumn(
        "_hash", key_hash
    )
    side_counts = [df.groupBy("_hash").count() for df in (left, right)]
    counts = side_counts[0].join(side_counts[1], "_hash").toDF("_hash", "left", "right")

    def find_hot_keys(side: str, other_side: str) -> HotKeys:
        fanout = least(other_side, lit(_MANY_TO_MANY_ROWS_PER_BUCKET))
        cost = col(side) * greatest(
            lit(1), fanout * MIN_PART_ROWS / _MANY_TO_MANY_ROWS_PER_BUCKET**2
        )
        return HotKeys.from_counts(counts.withColumn("work", cost), "_hash", "work")

    hot_keys = find_hot_keys("left", "right"), find_hot_keys("right", "left")
    return salted_join(left, right, [*on, "_hash"], "inner", *hot_keys).drop("_hash")
