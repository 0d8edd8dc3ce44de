"""Allow or block URLs by host and path rules, using sort-merge range joins.

With its labels reversed, a host is a prefix of all its subdomains, and keys that share a prefix
form an interval in sorted order. One sweep matches each URL to its host and parent domains that
have rules; a second matches rules by path prefix. The rules table can be arbitrarily large.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode_outer,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    split,
    struct,
    translate,
    try_element_at,
    xxhash64,
)

from factfold.llm.execution import (
    Batches,
    Columns,
    batch_to_columns,
    map_groups,
    map_partitions,
    get_shuffle_partitions,
    stored_steps,
)
from factfold.llm.rows import sanitize_text
from factfold.operators.skew import salted_join
from factfold.runtime.workspace import materialize

RULE_SCHEMA = "host string, path string, verdict string"
ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SAMPLES_PER_RANGE = 50
# This byte never occurs in UTF-8, so a prefix followed by it sorts after all keys with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page's ``host``, ``path``, highest-precedence matching ``rule`` and ``verdict``.

    The host follows the first ``://`` and has A-Z lower-cased; the path ends at ``?`` or ``#``.
    Both are empty for a URL that is null or lacks ``://``. A rule matches its ``host`` and all
    subdomains if the page's path starts with the rule's ``path`` (null matches any path). The
    longest rule takes precedence, with ties broken by longer host, then ``block`` over ``allow``.
    If no rule matches, ``rule`` is null and the verdict is ``default``. Rules without a host or
    verdict are ignored.
    """
    url = sanitize_text("url")
    parsed_urls = pages.select(
        monotonically_increasing_id().alias("number"),
        col("page_id").cast("bigint").alias("page_id"),
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )

    with stored_steps(pages.sparkSession) as store:
        rules = store(_normalize_rules(rules))
        # Materialize for stable row IDs, which distinguish duplicates and spread them across tasks.
        by_host = store(parsed_urls.withColumn("key", _host_key(col("host"))))
        host_matches = add_matching_prefixes(
            by_host, rules.select("host_key").distinct()
        )
        by_path = store(
            host_matches.withColumn("host_key", explode_outer("prefixes")).select(
                *parsed_urls.columns, coalesce(_path_key(), lit("")).alias("key")
            )
        )
        longest_matches = add_matching_prefixes(by_path, rules.select("key")).select(
            *parsed_urls.columns, try_element_at("prefixes", lit(-1)).alias("key")
        )
        resolved = (
            salted_join(
                store(longest_matches), rules.select("key", "ruling"), ["key"], "left"
            )
            .groupBy(*parsed_urls.columns)
            .agg(F.max("ruling").alias("ruling"))
        )
        verdict = coalesce("ruling.verdict", lit(default)).alias("verdict")
        return materialize(
            resolved.select("page_id", "host", "path", "ruling.rule", verdict)
        )


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())


def _host_key(host: Column) -> Column:
    """Map ``www.example.com`` to ``com.example.www.``; the final dot forces whole-label matches."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key() -> Column:
    return concat("host_key", lit("#"), "path")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules to one row per ``key``, with a ``ruling`` that sorts by precedence."""
    rule = concat("host", "path")
    precedence = struct(length(rule), length("host"), "verdict", rule.alias("rule"))
    host = _ascii_lower(col("host")).alias("host")
    path = sanitize_text("path").alias("path")
    return (
        rules.select(host, path, "verdict")
        .filter((col("host") != "") & col("verdict").isNotNull())
        .withColumn("host_key", _host_key(col("host")))
        .groupBy("host_key", _path_key().alias("key"))
        .agg(F.max(precedence).alias("ruling"))
    )


def add_matching_prefixes(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add to every row the ``prefixes`` that its ``key`` starts with, shortest first.

    ``prefixes`` is a single column of distinct strings. Rows are range-partitioned, and one key may
    span several partitions. Each prefix is replicated to every partition its interval overlaps.
    """
    spark = df.sparkSession
    n_partitions = get_shuffle_partitions(df.sparkSession)
    points = df.select(
        col("key").cast("binary"),
        xxhash64("*").alias("spread"),
        struct("*").alias("row"),
    )
    intervals = prefixes.toDF("key").select(col("key").cast("binary"))
    events = points.unionByName(intervals, allowMissingColumns=True)

    fraction = min(1.0, _SAMPLES_PER_RANGE * n_partitions / max(1, events.count()))
    sample = (
        events.select("key", coalesce("spread", lit(0)))
        .sample(fraction, seed=0)
        .collect()
    )
    sample = sorted((bytes(key), salt) for key, salt in sample)
    bounds = [
        sample[len(sample) * i // n_partitions]
        for i in range(1, n_partitions)
        if sample
    ]

    def get_range_ids(key: bytes, salt: int | None) -> range:
        if salt is None:
            return range(
                bisect_left(bounds, (key,)),
                bisect_left(bounds, (key + _UPPER_BOUND_SENTINEL,)) + 1,
            )
        range_id = bisect_right(bounds, (key, salt))
        return range(range_id, range_id + 1)

    def assign_ranges(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            range_ids = map(
                get_range_ids, batch["key"].to_pylist(), batch["spread"].to_pylist()
            )
            range_ids = pa.array(map(list, range_ids), pa.list_(pa.int32()))
            replicated = batch.take(range_ids.value_parent_indices())
            yield batch_to_columns(replicated) | {"range": range_ids.flatten()}

    assigned = map_partitions(
        events, assign_ranges, f"range int, {events.schema.toNullable().toDDL()}"
    )
    output_schema = f"{df.schema.toNullable().toDDL()}, prefixes array<string>"
    # Nulls sort first, so a prefix precedes the rows with the same key.
    return map_groups(
        assigned, "range", _sweep_prefixes, output_schema, order=["key", "spread"]
    )


def _sweep_prefixes(batches: Batches) -> Iterator[Columns]:
    """Match sorted rows to their prefixes. Prefix intervals nest, so a stack tracks open ones."""
    stack: list[bytes] = []
    for batch in batches:
        matches, row_mask = [], batch["spread"].is_valid()
        for key, is_row in zip(batch["key"].to_pylist(), row_mask.to_pylist()):
            while stack and not key.startswith(stack[-1]):
                stack.pop()
            if is_row:
                matches.append(stack.copy())
            else:
                stack.append(key)
        rows = pa.RecordBatch.from_struct_array(batch["row"].filter(row_mask))
        yield batch_to_columns(rows) | {"prefixes": matches}
