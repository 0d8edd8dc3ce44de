"""Exact deduplication using Grace hash partitioning.

Texts are spilled to shared storage and hash-partitioned into buckets. Buckets that exceed the
memory limit are spilled and recursively repartitioned with a new hash until each fits in a hash
table. Digests are used only for partitioning; equality is always checked on the full text.
"""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    xxhash64,
)

from factfold.functions.aggregates import total
from factfold.llm.execution import (
    Batches,
    Columns,
    Store,
    map_groups,
    map_texts,
    get_shuffle_partitions,
    stored_steps,
)
from factfold.llm.ragged import list_array, lengths_to_offsets
from factfold.llm.rows import MAX_DOC_ID, select_keyed_texts
from factfold.operators.joins import broadcast_enrich
from factfold.operators.skew import HotKeys
from factfold.runtime.workspace import materialize

BUCKET_BYTES = 64 << 20
MAX_FAN_OUT = 1 << 22
# Per-record memory overhead in the hash table, excluding the text itself.
_RECORD_BYTES = 128
# Matches whitespace runs, skipping single spaces because they are already normalised.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_RECORD_SCHEMA = (
    "digest string, content binary, size bigint, first_id bigint, copies bigint, "
    "members array<struct<doc_id: bigint, row_hash: bigint>>"
)
_GROUP_SCHEMA = "record bigint, leader bigint, first_id bigint, copies bigint"


def find_exact_duplicates(
    documents: DataFrame,
    bucket_bytes: int = BUCKET_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Group documents whose text is identical after collapsing whitespace runs to one space.

    Each output row has its group's minimum ID as ``keep_id``, the ``group_size``, and the
    ``text_sha256`` of its normalised text. Exactly one row per group is marked ``kept``, even if
    several rows share the minimum ID. Null and empty texts form a single group.

    Each hash table is limited to ``bucket_bytes``, unless it holds a single larger text. Each
    recursion level splits a bucket into at most ``max_fan_out`` sub-buckets.
    """
    if max_fan_out < 2:
        raise ValueError("max_fan_out must be at least 2")
    with stored_steps(documents.sparkSession) as store:
        records = map_texts(
            select_keyed_texts(documents),
            _preaggregate_batch,
            _RECORD_SCHEMA,
            slice_bytes=8 << 20,
        )
        records = store(records.withColumn("record", monotonically_increasing_id()))
        groups = _GraceHashGrouper(store, bucket_bytes, max_fan_out).group(records)
        members = (
            records.select("record", "digest", "members")
            .join(groups, "record")
            .select("*", posexplode("members").alias("place", "member"))
        )
        return materialize(
            members.select(
                "member.doc_id",
                col("first_id").alias("keep_id"),
                col("copies").alias("group_size"),
                ((col("record") == col("leader")) & (col("place") == 0)).alias("kept"),
                col("digest").alias("text_sha256"),
                "member.row_hash",
            )
        )


class ContentHashTable:
    """Open-addressing hash table (linear probing) that maps distinct contents to IDs from 0."""

    def __init__(self) -> None:
        self._slots: list[int | None] = [None] * 16
        self._entries: list[tuple[int, bytes]] = []

    def number(self, hash_code: int, content: bytes) -> int:
        """Return the ID of ``content`` given its hash, assigning the next ID if it is new."""
        entry = hash_code, content
        slot = self._probe(entry)
        if self._slots[slot] is not None:
            return self._slots[slot]
        self._slots[slot] = len(self._entries)
        self._entries.append(entry)
        if 2 * len(self._entries) > len(self._slots):
            self._grow()
        return len(self._entries) - 1

    def _probe(self, entry: tuple[int, bytes]) -> int:
        slot = entry[0] % len(self._slots)
        while (
            self._slots[slot] is not None and self._entries[self._slots[slot]] != entry
        ):
            slot = (slot + 1) % len(self._slots)
        return slot

    def _grow(self) -> None:
        self._slots = [None] * (4 * len(self._slots))
        for entry_id, entry in enumerate(self._entries):
            self._slots[self._probe(entry)] = entry_id


class _GraceHashGrouper:
    """Maps each record to its group's ``leader`` record, ``first_id`` and ``copies`` count."""

    def __init__(self, store: Store, bucket_bytes: int, max_fan_out: int):
        self._store = store
        self._bucket_bytes = bucket_bytes
        self._max_fan_out = max_fan_out

    def group(self, records: DataFrame) -> DataFrame:
        """Group records by content.

        Rehashing cannot split identical texts, so hot keys are salted and pre-aggregated first.
        """
        initial_columns = {"bucket": lit(0), "salt": lit(0)}
        records = records.drop("members").withColumns(initial_columns)
        hot_keys = HotKeys.from_counts(
            records.groupBy("digest").count(), "digest", "count"
        )
        if not hot_keys:
            return self._divide(records)

        is_hot = col("digest").isin(hot_keys.values)
        salt = pmod(xxhash64("record"), lit(max(hot_keys.parts.values())))
        partial_groups = self._store(
            self._divide(records.filter(is_hot).withColumn("salt", salt))
        )
        leaders = (
            records.filter(is_hot)
            .drop("first_id", "copies")
            .join(partial_groups, "record")
        )
        leaders = self._store(
            leaders.filter(col("record") == col("leader")).drop("leader")
        )
        merged_groups = self._divide(leaders).withColumnRenamed("record", "part")
        hot_groups = partial_groups.select("record", col("leader").alias("part")).join(
            merged_groups, "part"
        )
        return self._divide(records.filter(~is_hot)).unionByName(
            hot_groups.drop("part")
        )

    def _divide(self, records: DataFrame, level: int = 0) -> DataFrame:
        """Repartition each bucket, probe sub-buckets that fit, and spill and recurse on the rest."""
        sub_bucket = pmod(xxhash64(lit(level), "digest"), lit(self._fan_out(records)))
        records = records.withColumn(
            "bucket", shiftright(xxhash64("bucket", "salt"), 1) + sub_bucket
        )
        oversized_buckets = self._store(
            records.groupBy("bucket")
            .agg(
                F.sum("size").alias("size"),
                (F.min("digest") < F.max("digest")).alias("mixed"),
            )
            .filter(col("mixed") & (col("size") > self._bucket_bytes))
            .select("bucket")
        )
        if oversized_buckets.isEmpty():
            return map_groups(records, "bucket", _probe_bucket, _GROUP_SCHEMA)
        probe_records = broadcast_enrich(
            records, oversized_buckets, "bucket", "left_anti"
        )
        spilled = self._store(
            broadcast_enrich(records, oversized_buckets, "bucket", "left_semi")
        )
        spilled_groups = self._divide(spilled, level + 1)
        return map_groups(probe_records, "bucket", _probe_bucket, _GROUP_SCHEMA).union(
            spilled_groups
        )

    def _fan_out(self, records: DataFrame) -> int:
        """Return a fan-out that leaves the largest bucket's sub-buckets about half full.

        It is rounded up to a multiple of the task count to balance load, then capped at
        ``max_fan_out``.
        """
        bucket_sizes = records.groupBy("bucket").agg(total("size").alias("size"))
        max_size = bucket_sizes.agg(F.max("size")).first()[0] or 1
        num_tasks = max(2, get_shuffle_partitions(records.sparkSession))
        return min(
            self._max_fan_out,
            num_tasks * math.ceil(2 * max_size / self._bucket_bytes / num_tasks),
        )


def _sort_by_group_and_id(
    group_ids: np.ndarray, doc_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices sorted by group and document ID, and each group's first row index."""
    order = np.lexsort((doc_ids.fill_null(MAX_DOC_ID).to_numpy(), group_ids))
    return order, order[lengths_to_offsets(np.bincount(group_ids))[:-1]]


def _preaggregate_batch(batch: pa.RecordBatch) -> Columns:
    """Aggregate a batch to one record per distinct text, so it never spills a text twice."""
    normalised = pc.replace_substring_regex(
        batch["text"], _WHITESPACE_PATTERN, " "
    ).cast(pa.binary())
    contents = normalised.to_pylist()
    table = ContentHashTable()
    group_ids = np.array([table.number(hash(content), content) for content in contents])
    order, leader_indices = _sort_by_group_and_id(group_ids, batch["doc_id"])
    members = batch.select(["doc_id", "row_hash"]).take(order).to_struct_array()
    return {
        "digest": [hashlib.sha256(contents[i]).hexdigest() for i in leader_indices],
        "content": normalised.take(leader_indices),
        "size": [len(contents[i]) + _RECORD_BYTES for i in leader_indices],
        "first_id": batch["doc_id"].take(leader_indices),
        "copies": np.bincount(group_ids),
        "members": list_array(members, np.bincount(group_ids)),
    }


def _probe_bucket(batches: Batches) -> Iterator[Columns]:
    table = ContentHashTable()
    group_ids = []
    record_ids = []
    doc_ids = []
    copy_counts = []
    for batch in batches:
        group_ids += [
            table.number(hash(content), content)
            for content in batch["content"].to_pylist()
        ]
        record_ids += batch["record"].to_pylist()
        doc_ids += batch["first_id"].to_pylist()
        copy_counts += batch["copies"].to_pylist()
    group_ids = np.array(group_ids)
    doc_ids = pa.array(doc_ids, pa.int64())
    leader_indices = _sort_by_group_and_id(group_ids, doc_ids)[1][group_ids]
    yield {
        "record": record_ids,
        "leader": np.array(record_ids)[leader_indices],
        "first_id": doc_ids.take(leader_indices),
        "copies": np.bincount(group_ids, copy_counts).astype(np.int64)[group_ids],
    }
