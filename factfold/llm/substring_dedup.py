"""Substring deduplication with suffix arrays: remove passages that occur in an earlier document.

Suffixes are sharded by the minimizer of their leading bytes, so suffixes with a long common prefix
are always co-located. Each shard receives its text in batches, in document order, and adds it to an
``IncrementalSuffixIndex``. Text that shares no minimizer with another document cannot match and is
filtered out before sharding.

A minimizer is sharded by its leader, a representative document that contains it. The minimizers of
a duplicated passage have the same leader, so the passage is shuffled intact. Only text that would
cause shard skew is split into overlapping runs and partitioned by minimizer hash.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    lit,
    octet_length,
    pmod,
    struct,
)

from factfold.functions.aggregates import total
from factfold.llm.execution import (
    Batches,
    Columns,
    Store,
    batch_to_columns,
    map_groups,
    map_texts,
    get_shuffle_partitions,
    stored_steps,
)
from factfold.llm.ragged import (
    binary_array,
    get_bytes_and_offsets,
    extract_byte_ranges,
    list_array,
    merge_spans,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_lengths,
    run_starts,
    scale,
    slice_batches,
)
from factfold.llm.rows import MAX_DOC_ID, ROW_KEY_SCHEMA, select_keyed_texts
from factfold.llm.shared_keys import NO_LEADER, Entries, find_shared_keys
from factfold.llm.suffix_arrays import (
    IncrementalSuffixIndex,
    MinimizerRuns,
    find_minimizer_runs,
    windows_per_run,
)
from factfold.operators.joins import MAX_BROADCAST_KEYS, broadcast_enrich
from factfold.runtime.workspace import materialize

# A minimizer is hot if its runs would fill this fraction of a shard. The sample is sized to contain
# this many runs of a minimizer at that threshold.
_HOT_SHARE, _HOT_SAMPLED_RUNS = 0.05, 50
# Sorting copies every window, so cap the number of windows per region and per index batch.
_REGION_WINDOWS, _BATCH_WINDOWS = 1 << 13, 1 << 17
_SPAN_SCHEMA = "rank bigint, row_hash bigint, start int, end int"
_REGION_SCHEMA = f"leader bigint, {_SPAN_SCHEMA}, text binary"
_RESULT_SCHEMA = f"{ROW_KEY_SCHEMA}, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary"


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 1 << 20,
    batch_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Each output row has its UTF-8 length ``n_bytes``, the maximal ``removed`` spans (end exclusive)
    and the ``kept`` bytes, which may split a multibyte character. Substrings are matched against
    the original input and never cross document boundaries. Duplicates within a document or between
    rows with the same id are retained, and texts shorter than ``min_bytes`` are unchanged.

    Each shard indexes the suffixes of about ``shard_bytes`` of text, ``batch_bytes`` at a time.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    spark = documents.sparkSession
    texts = select_keyed_texts(documents).withColumn(
        "rank", coalesce("doc_id", lit(MAX_DOC_ID))
    )
    with stored_steps(spark) as store:
        regions = _find_candidate_regions(texts, min_bytes, store)
        matches = _find_duplicate_spans(
            regions, min_bytes, shard_bytes, batch_bytes, store
        )
        spans = materialize(
            matches.repartition("rank", "row_hash")
            .groupBy("rank", "row_hash")
            .agg(collect_set(struct("start", "end")).alias("spans"))
        )
    return map_texts(
        texts.join(spans, ["rank", "row_hash"], "left"), _remove_spans, _RESULT_SCHEMA
    )


def _screening_gram_length(depth: int) -> int:
    """Return about two thirds of the window size; long minimizers rarely match by chance."""
    return 8 * max(1, depth // 12)


def _sharding_gram_length(depth: int) -> int:
    """Return about half the window size; shorter minimizers give longer runs and less overlap."""
    return 8 * max(1, depth // 16)


def _find_candidate_regions(texts: DataFrame, depth: int, store: Store) -> DataFrame:
    """Materialize the text regions whose windows may also occur in another row."""
    n_bytes = texts.agg(total(octet_length("text"))).first()[0]
    n_keys = n_bytes / windows_per_run(depth, _screening_gram_length(depth))
    extract_entries = partial(_minimizer_entries, depth=depth)
    with stored_steps(texts.sparkSession) as temp_store:
        shared_keys = temp_store(
            find_shared_keys(texts, extract_entries, n_keys, with_leaders=True)
        )
        candidates = texts.join(
            shared_keys.withColumnRenamed("owner", "row_hash"), "row_hash"
        )
        return store(
            map_texts(
                candidates, partial(_extract_regions, depth=depth), _REGION_SCHEMA
            )
        )


def _find_duplicate_spans(
    regions: DataFrame, depth: int, shard_bytes: int, batch_bytes: int, store: Store
) -> DataFrame:
    """Return the spans of windows that also occur at a lower rank. Spans may overlap."""
    num_tasks = get_shuffle_partitions(regions.sparkSession)
    size = total(col("end") - col("start")).alias("size")
    n_bytes = regions.agg(size).first()[0]
    shards = num_tasks * max(1, math.ceil(n_bytes / shard_bytes / num_tasks))
    skewed_leaders = store(
        regions.groupBy("leader").agg(size).filter(col("size") > n_bytes / shards)
    )
    regions = broadcast_enrich(regions, skewed_leaders, "leader", "left")
    is_skewed = col("size").isNotNull() | (col("leader") == NO_LEADER)
    unskewed_regions = regions.filter(~is_skewed).withColumn(
        "shard", pmod("leader", lit(shards)).cast("int")
    )
    skewed_regions = regions.filter(is_skewed).drop("leader", "size")

    runs_per_shard = shard_bytes / windows_per_run(depth, _sharding_gram_length(depth))
    hot_minimizers = _estimate_hot_minimizers(
        skewed_regions, depth, _HOT_SHARE * runs_per_shard
    )
    assign_shards = partial(_shard_runs, depth=depth, shards=shards, hot=hot_minimizers)
    runs = map_texts(
        skewed_regions,
        assign_shards,
        f"shard int, {_SPAN_SCHEMA}, text binary",
        slice_bytes=2 << 20,
    )
    runs = runs.union(unskewed_regions.select(runs.columns))
    index_shard = partial(_index_shard, depth=depth, batch_bytes=batch_bytes)
    return map_groups(runs, "shard", index_shard, _SPAN_SCHEMA, order=["rank"])


def _estimate_hot_minimizers(
    regions: DataFrame, depth: int, run_threshold: float
) -> Broadcast:
    """Broadcast the minimizers that would cause skew: those of common phrases in varying contexts.

    They are estimated from a sample, which affects only the partitioning, not the result.
    """

    def extract_keys(batch: pa.RecordBatch) -> Columns:
        runs = find_minimizer_runs(
            *get_bytes_and_offsets(batch["text"]), depth, _sharding_gram_length(depth)
        )
        return {"key": _deduplicate_runs(batch, runs)[0].keys.view(np.int64)}

    fraction = min(1.0, _HOT_SAMPLED_RUNS / run_threshold)
    key_counts = (
        map_texts(regions.sample(fraction, seed=0), extract_keys, "key bigint")
        .groupBy("key")
        .count()
    )
    hot_key_counts = key_counts.filter(col("count") > fraction * run_threshold).orderBy(
        desc("count")
    )
    hot_keys = hot_key_counts.limit(MAX_BROADCAST_KEYS).toArrow()["key"].to_numpy()
    return regions.sparkSession.sparkContext.broadcast(
        np.sort(hot_keys.view(np.uint64))
    )


def _minimizer_entries(batch: pa.RecordBatch, depth: int) -> Entries:
    runs = find_minimizer_runs(
        *get_bytes_and_offsets(batch["text"]), depth, _screening_gram_length(depth)
    )
    return runs.keys, batch["row_hash"].to_numpy()[runs.rows]


def _to_document_spans(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Convert batch-relative byte spans to spans within the source documents."""
    shift = -get_bytes_and_offsets(batch["text"])[1][rows]
    if "start" in batch.schema.names:
        shift += batch["start"].to_numpy()[rows]
    key_columns = batch_to_columns(batch.select(["rank", "row_hash"]).take(rows))
    return key_columns | {"start": starts + shift, "end": ends + shift}


def _extract_regions(batch: pa.RecordBatch, depth: int) -> Columns:
    """Extract regions whose shared minimizers have the same leader, ignoring duplicate rows."""
    batch = batch.take(
        run_starts(batch["rank"].to_numpy(), batch["row_hash"].to_numpy())
    )
    data, offsets = get_bytes_and_offsets(batch["text"])
    runs = find_minimizer_runs(data, offsets, depth, _screening_gram_length(depth))
    key_indices = (
        pc.index_in(runs.keys.view(np.int64), batch["keys"].flatten())
        .fill_null(-1)
        .to_numpy()
    )
    leaders = np.repeat(
        batch["leaders"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
    )
    runs = runs[key_indices >= 0]
    leaders = leaders[key_indices[key_indices >= 0]]

    order = np.argsort(leaders, kind="stable")
    runs, leaders = runs[order], leaders[order]
    group_starts = run_starts(
        leaders, runs.rows, (runs.starts - offsets[runs.rows]) // _REGION_WINDOWS
    )
    group_ids = np.repeat(group_starts, run_lengths(group_starts, len(leaders)))
    group_starts, starts, ends = merge_spans(group_ids, runs.starts, runs.ends)
    spans = _to_document_spans(batch, runs.rows[group_starts], starts, ends)
    return spans | {
        "leader": leaders[group_starts],
        "text": extract_byte_ranges(data, starts, ends),
    }


def _is_later_duplicate(texts: pa.Array, ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the texts that also occur at a lower rank."""
    codes = texts.dictionary_encode().indices.to_numpy()
    min_ranks = np.full(len(texts), MAX_DOC_ID)
    np.minimum.at(min_ranks, codes, ranks)
    return ranks > min_ranks[codes]


def _deduplicate_runs(
    batch: pa.RecordBatch, runs: MinimizerRuns
) -> tuple[MinimizerRuns, pa.Array, MinimizerRuns]:
    """Return the batch's lowest-rank runs per distinct text, their texts, and the duplicates."""
    texts = extract_byte_ranges(
        get_bytes_and_offsets(batch["text"])[0], runs.starts, runs.ends
    )
    is_duplicate = _is_later_duplicate(texts, batch["rank"].to_numpy()[runs.rows])
    return runs[~is_duplicate], texts.filter(~is_duplicate), runs[is_duplicate]


def _shard_runs(
    batch: pa.RecordBatch, depth: int, shards: int, hot: Broadcast
) -> Columns:
    """Shard runs by minimizer, or by individual window if the minimizer is hot.

    Identical runs are deduplicated map-side so that a common passage does not cause skew. Later
    copies are already known duplicates, so they are emitted with null text and sharded by document.
    """
    data, offsets = get_bytes_and_offsets(batch["text"])
    runs = find_minimizer_runs(data, offsets, depth, _sharding_gram_length(depth))
    runs, texts, duplicate_runs = _deduplicate_runs(batch, runs)
    is_hot = np.searchsorted(hot.value, runs.keys) < np.searchsorted(
        hot.value, runs.keys, "right"
    )
    windows, window_texts, duplicate_windows = _deduplicate_runs(
        batch, runs[is_hot].single_windows(data, depth)
    )
    to_index = runs[~is_hot] + windows
    duplicates = duplicate_runs + duplicate_windows

    duplicate_spans = merge_spans(duplicates.rows, duplicates.starts, duplicates.ends)
    row_hashes = batch["row_hash"].to_numpy().view(np.uint64)[duplicate_spans[0]]
    null_texts = pa.nulls(len(row_hashes), pa.binary())
    return _to_document_spans(
        batch,
        *map(
            np.append, (to_index.rows, to_index.starts, to_index.ends), duplicate_spans
        ),
    ) | {
        "shard": scale(np.append(to_index.keys, row_hashes), shards),
        "text": pa.concat_arrays([texts.filter(~is_hot), window_texts, null_texts]),
    }


def _split_index_batches(batches: Batches, depth: int, batch_bytes: int) -> Batches:
    """Split a shard's runs into batches bounded by byte size and window count."""
    for batch in slice_batches(batches, "text", batch_bytes):
        window_counts = np.maximum(
            np.diff(get_bytes_and_offsets(batch["text"])[1]) - depth + 1, 0
        )
        starts = run_starts(lengths_to_offsets(window_counts)[:-1] // _BATCH_WINDOWS)
        yield from map(batch.slice, starts, run_lengths(starts, len(batch)))


def _index_shard(batches: Batches, depth: int, batch_bytes: int) -> Iterator[Columns]:
    """Index one shard's runs and yield the duplicate spans. The input must be sorted by rank."""
    index = IncrementalSuffixIndex(depth)
    # All indexed text before offset ``rank_start`` has a rank below ``last_rank``.
    last_rank, rank_start = None, 0
    for batch in _split_index_batches(batches, depth, batch_bytes):
        is_known_duplicate = batch["text"].is_null().to_numpy(zero_copy_only=False)
        is_known_duplicate |= _is_later_duplicate(
            batch["text"].fill_null(b""), batch["rank"].to_numpy()
        )
        yield batch_to_columns(batch.filter(is_known_duplicate))
        if is_known_duplicate.all():
            continue

        batch = batch.filter(~is_known_duplicate)
        data, offsets = get_bytes_and_offsets(batch["text"])
        ranks = batch["rank"].to_numpy()
        rank_starts = len(index) + offsets[np.searchsorted(ranks, ranks)]
        rank_starts[ranks == last_rank] = rank_start
        last_rank, rank_start = ranks[-1], rank_starts[-1]

        window_counts = np.diff(offsets) - depth + 1
        rows = lengths_to_parent_indices(window_counts)
        starts = concat_ranges(offsets[:-1], window_counts)
        is_match = index.add(data, starts) < rank_starts[rows]
        yield _to_document_spans(
            batch,
            *merge_spans(rows[is_match], starts[is_match], starts[is_match] + depth),
        )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    data, offsets = get_bytes_and_offsets(batch["text"])
    spans = batch["spans"].flatten()
    rows, starts, ends = merge_spans(
        lengths_to_parent_indices(
            batch["spans"].value_lengths().fill_null(0).to_numpy()
        ),
        spans.field("start").to_numpy(),
        spans.field("end").to_numpy(),
    )
    boundaries = np.column_stack([offsets[rows] + starts, offsets[rows] + ends]).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    n_removed = np.bincount(rows, ends - starts, len(batch)).astype(np.int64)
    removed = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return batch_to_columns(batch) | {
        "n_bytes": np.diff(offsets),
        "removed": list_array(removed, np.bincount(rows, minlength=len(batch))),
        "kept": binary_array(data[keep_mask], np.diff(offsets) - n_removed),
    }
