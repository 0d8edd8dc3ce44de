"""Row-level merge operations, each returning the updated table as a DataFrame.

Keys are compared with SQL equality semantics, so they should not be null.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last, struct, when

from factfold.operators.dedup import dedup_keep_first


def delete_matching(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target`` without the rows whose key appears in ``source``."""
    return target.join(source.select(*keys), list(keys), "left_anti").select(
        *target.columns
    )


def insert_ignore(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert one source row for each new key and leave existing keys unchanged."""
    return target.unionByName(
        delete_matching(source.dropDuplicates(list(keys)), target, keys)
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    version: str | None = None,
) -> DataFrame:
    """Replace rows with matching keys and insert rows with new keys.

    If a ``version`` column is given, the row with the highest version across both sides is kept,
    so the source may contain duplicate keys and arrive out of order.
    """
    if version:
        return dedup_keep_first(
            target.unionByName(source), keys, [desc_nulls_last(version)]
        )
    return delete_matching(target, source, keys).unionByName(source)


def upsert_with_combiners(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    combiners: Mapping[str, Callable[[Column, Column], Column]],
) -> DataFrame:
    """Merge two tables that are unique on their keys, using a single join.

    For each column in ``combiners``, a value that is non-null on only one side is kept unchanged.
    Two non-null values are merged with ``combiners[column](target_value, source_value)``.
    """
    value_cols = list(combiners)
    joined = target.select(*keys, struct(*value_cols).alias("_old")).join(
        source.select(*keys, struct(*value_cols).alias("_new")), list(keys), "full"
    )

    def merge_column(name: str) -> Column:
        old = col("_old")[name]
        new = col("_new")[name]
        combined = combiners[name](old, new)
        return when(old.isNull(), new).when(new.isNull(), old).otherwise(combined)

    return joined.select(
        *keys, *(merge_column(name).alias(name) for name in value_cols)
    )
