"""Broadcast and bucketed joins that avoid shuffling fact tables."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from factfold.functions.aggregates import total
from factfold.operators.skew import HotKeys, many_to_many_join, salted_join

MAX_BROADCAST_BYTES = 32 << 20
MAX_BROADCAST_KEYS = 1_000_000


class KeyFilter:
    """Filters a large table to the rows that may match a batch's keys, without a shuffle.

    Key hashes are broadcast, so matching is null-safe and rare false positives are possible. A
    batch of more than ``MAX_BROADCAST_KEYS`` rows is treated as matching every row. The batch is
    read on each use, and counted unless ``size`` is given, so it should be materialized.
    """

    def __init__(self, batch: DataFrame, keys: Sequence[str], size: int | None = None):
        self._batch, self._keys = batch, keys
        self.is_selective = (
            batch.count() if size is None else size
        ) <= MAX_BROADCAST_KEYS

    def touched(self, rows: DataFrame) -> DataFrame:
        """Return all rows that match a batch key, possibly with false positives."""
        return self._join(rows, "left_semi") if self.is_selective else rows

    def untouched(self, rows: DataFrame) -> DataFrame:
        """Return the rows that ``touched`` excludes."""
        return self._join(rows, "left_anti") if self.is_selective else rows.limit(0)

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        keys = (col(name).try_cast(rows.schema[name].dataType) for name in self._keys)
        hashes = broadcast(self._batch.select(xxhash64(*keys).alias("_key_hash")))
        return rows.join(hashes, xxhash64(*self._keys) == col("_key_hash"), how)


def broadcast_enrich(
    facts: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "inner",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Broadcast-join a lookup table, regardless of the session's auto-broadcast threshold.

    The lookup's size is first estimated as uncompressed text. Above ``max_bytes``, this falls back
    to a salted shuffle join.
    """
    row_bytes = octet_length(to_json(struct("*"), {"ignoreNullFields": "false"}))
    if lookup.agg(total(row_bytes)).first()[0] <= max_bytes:
        return facts.join(broadcast(lookup), on, how)
    return salted_join(facts, lookup, [on], how)


def bucketed_join(parent: DataFrame, facts: Sequence[DataFrame], key: str) -> DataFrame:
    """Inner-join a table that is unique on ``key`` with its fact tables, on all shared columns.

    Tables bucketed identically on the key are sort-merge joined per bucket without a shuffle. Each
    bucket is one task, so hot keys that produce many output rows use a separate salted join.
    Fact tables that share additional columns avoid the shuffle only if
    ``spark.sql.requireAllClusterKeysForCoPartition`` is disabled, as it is in ``build_session``.
    """
    hot_values = HotKeys.from_counts(
        _count_join_rows_per_key(facts, key), key, "_rows"
    ).values
    is_hot = col(key).isin(hot_values)

    def get_join_keys(left: DataFrame, right: DataFrame) -> list[str]:
        return [
            key,
            *(name for name in left.columns if name in right.columns and name != key),
        ]

    def merge_join(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right.hint("merge"), get_join_keys(left, right))

    def skew_join(left: DataFrame, right: DataFrame) -> DataFrame:
        return many_to_many_join(left, right, get_join_keys(left, right))

    tables = [parent, *facts]
    joined = reduce(merge_join, (table.filter(~is_hot) for table in tables))
    if not hot_values:
        return joined
    return joined.unionByName(
        reduce(skew_join, (table.filter(is_hot) for table in tables))
    )


def _count_join_rows_per_key(facts: Sequence[DataFrame], key: str) -> DataFrame:
    """Multiply the tables' row counts per key. Bucketed tables are counted without a shuffle."""
    count_cols = [f"_rows{i}" for i in range(len(facts))]
    counts = [
        fact.groupBy(key).count().toDF(key, name)
        for fact, name in zip(facts, count_cols)
    ]
    product = math.prod(col(name).cast("double") for name in count_cols)
    joined = reduce(lambda left, right: left.join(right.hint("merge"), key), counts)
    return joined.select(key, product.alias("_rows"))
