"""Find the 64-bit keys that have more than one owner, at corpus scale.

Deduplication generates a key for every few words of a corpus, and nearly all are unique. One row
per key would cost far more than the text itself, so keys are shuffled as packed arrays, one per
logical hash partition (``lane``). Shared keys are then repartitioned by owner in the same format.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from factfold.llm.execution import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    get_shuffle_partitions,
)
from factfold.llm.ragged import (
    binary_array,
    get_bytes_and_offsets,
    list_array,
    mix64,
    run_lengths,
    run_starts,
    scale,
    slice_batches,
)

Entries = tuple[np.ndarray, np.ndarray]

NO_LEADER = 0

# The number of keys that are sorted at once, before and after the shuffle.
_KEYS_PER_PARTITION = 1_000_000
# A key is hot if it has more than this many owners within one map-side batch.
_HOT_KEY_THRESHOLD = 8
_SHUFFLE_BLOCK_SCHEMA = "lane bigint, settled boolean, keys binary, owners binary"
_OWNER_KEYS_SCHEMA = "owner bigint, keys array<bigint>"


def find_shared_keys(
    texts: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Entries],
    expected_keys: float,
    with_leaders: bool = False,
) -> DataFrame:
    """Return the ``keys`` each ``owner`` shares with other owners, omitting owners with none.

    ``extract_entries`` maps a batch of ``select_keyed_texts`` output to uniformly hashed keys and
    their owners, both 64-bit. ``expected_keys`` estimates the total key count and only affects the
    number of partitions.

    A key's leader is a single representative among its owners, or ``NO_LEADER`` for a hot key.
    ``with_leaders`` adds each key's leader, run-length encoded as ``leaders`` and ``counts``.
    """
    num_tasks = get_shuffle_partitions(texts.sparkSession)
    lanes = num_tasks * max(
        1, math.ceil(expected_keys / _KEYS_PER_PARTITION / num_tasks)
    )

    def build_shuffle_blocks(batches: Batches) -> Iterator[Columns]:
        for keys, owners in _coalesce_entries(
            map(extract_entries, slice_batches(batches, "text", 1 << 20))
        ):
            yield from _partition_entries(keys, owners, lanes)

    # An entry's partition depends on the rest of its batch, so sort to make retries deterministic.
    blocks = map_partitions(
        texts.sortWithinPartitions("row_hash"),
        build_shuffle_blocks,
        _SHUFFLE_BLOCK_SCHEMA,
    )
    find_shared = partial(
        _find_shared_in_partition, lanes=lanes, with_leaders=with_leaders
    )
    if not with_leaders:
        return map_groups(
            map_groups(blocks, "lane", find_shared, _SHUFFLE_BLOCK_SCHEMA),
            "lane",
            _group_keys_by_owner,
            _OWNER_KEYS_SCHEMA,
        )
    shared_blocks = map_groups(
        blocks, "lane", find_shared, f"{_SHUFFLE_BLOCK_SCHEMA}, leaders array<bigint>"
    )
    schema = f"{_OWNER_KEYS_SCHEMA}, leaders array<bigint>, counts array<int>"
    return map_groups(shared_blocks, "lane", _group_keys_by_owner, schema)


def _coalesce_entries(chunks: Iterable[Entries]) -> Iterator[Entries]:
    def flush() -> Entries:
        keys, owners = (
            np.concatenate(column).view(np.uint64) for column in zip(*buffer)
        )
        buffer.clear()
        return keys, owners

    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(len(keys) for keys, _ in buffer) >= _KEYS_PER_PARTITION:
            yield flush()
    if buffer:
        yield flush()


def _compare_owners(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one entry per key, and all entries whose key has multiple owners."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    owners = owners[order]
    has_multiple_owners = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(
        owners, starts
    )
    is_first, is_shared = np.zeros((2, len(keys)), bool)
    is_first[order[starts]] = True
    is_shared[order[np.repeat(has_multiple_owners, run_lengths(starts, len(keys)))]] = (
        True
    )
    return is_first, is_shared


def _deduplicate_entries(
    keys: np.ndarray, owners: np.ndarray, *key_attributes: np.ndarray
) -> list[np.ndarray]:
    """Deduplicate (key, owner) entries, sorting by owner, then ``key_attributes``, then key."""
    order = np.lexsort((keys, *key_attributes, owners))
    order = order[run_starts(keys[order], owners[order])]
    return [column[order] for column in (keys, owners, *key_attributes)]


def _partition_entries(
    keys: np.ndarray, owners: np.ndarray, lanes: int
) -> Iterator[Columns]:
    """Partition distinct entries by key, salting hot keys with their owner to avoid skew.

    Hot entries are flagged ``settled`` (known to be shared). Each call leaves one entry per hot key
    unsalted, so the key's own partition also learns that it is hot.
    """
    first, is_shared = _compare_owners(keys, owners)
    is_single_owner = first & ~is_shared
    yield _pack_shuffle_blocks(
        keys[is_single_owner],
        owners[is_single_owner],
        scale(keys[is_single_owner], lanes),
        settled=False,
    )
    keys, owners = _deduplicate_entries(keys[is_shared], owners[is_shared])
    _, first, inverse, n_owners = np.unique_all(keys)
    is_hot = n_owners[inverse] > _HOT_KEY_THRESHOLD
    partition_ids = scale(np.where(is_hot, mix64(keys ^ owners), keys), lanes)
    partition_ids[first] = scale(keys[first], lanes)
    yield _pack_shuffle_blocks(
        keys[~is_hot], owners[~is_hot], partition_ids[~is_hot], settled=False
    )
    yield _pack_shuffle_blocks(
        keys[is_hot], owners[is_hot], partition_ids[is_hot], settled=True
    )


def _pack_shuffle_blocks(
    keys: np.ndarray, owners: np.ndarray, lanes: np.ndarray, settled: bool
) -> Columns:
    # A stable sort keeps each owner's entries contiguous, which improves compression.
    order = np.argsort(
        lanes.astype(np.min_scalar_type(lanes.max(initial=0))), kind="stable"
    )
    starts = run_starts(lanes[order])
    lengths = run_lengths(starts, len(order))
    return {
        "lane": lanes[order[starts]],
        "settled": np.full(len(starts), settled),
        "keys": binary_array(keys[order], lengths),
        "owners": binary_array(owners[order], lengths),
    }


def _unpack_shuffle_blocks(
    batches: Batches,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    blocks = pa.concat_batches(list(batches))
    keys, offsets = get_bytes_and_offsets(blocks["keys"])
    is_known_shared = np.repeat(
        blocks["settled"].to_numpy(zero_copy_only=False), np.diff(offsets) // 8
    )
    return (
        keys.view(np.uint64),
        get_bytes_and_offsets(blocks["owners"])[0].view(np.uint64),
        is_known_shared,
    )


def _collect_lists_by_group(values: np.ndarray, group_ids: np.ndarray) -> pa.Array:
    """Collect values into one int64 list per run of equal ``group_ids``."""
    return list_array(
        values.view(np.int64), run_lengths(run_starts(group_ids), len(group_ids))
    )


def _find_shared_in_partition(
    batches: Batches, lanes: int, with_leaders: bool
) -> Iterator[Columns]:
    keys, owners, is_known_shared = _unpack_shuffle_blocks(batches)
    is_shared = is_known_shared | _compare_owners(keys, owners)[1]
    hot_keys = keys[is_known_shared]
    keys, owners = _deduplicate_entries(keys[is_shared], owners[is_shared])
    partition_ids = scale(owners, lanes)
    blocks = _pack_shuffle_blocks(keys, owners, partition_ids, settled=True)
    if with_leaders:
        # Entries are sorted by owner, matching the blocks, so a key's first owner is its smallest.
        _, first, inverse, _ = np.unique_all(keys)
        leaders = np.where(np.isin(keys[first], hot_keys), NO_LEADER, owners[first])
        blocks |= {"leaders": _collect_lists_by_group(leaders[inverse], partition_ids)}
    yield blocks


def _group_keys_by_owner(batches: Batches) -> Iterator[Columns]:
    blocks = pa.Table.from_batches(batches)
    keys, owners, _ = _unpack_shuffle_blocks(blocks.to_batches())
    leader_columns = {}
    if "leaders" in blocks.column_names:
        leaders = pc.list_flatten(blocks["leaders"]).to_numpy()
        keys, owners, leaders = _deduplicate_entries(keys, owners, leaders)
        starts = run_starts(owners, leaders)
        leader_columns["leaders"] = _collect_lists_by_group(
            leaders[starts], owners[starts]
        )
        leader_columns["counts"] = _collect_lists_by_group(
            run_lengths(starts, len(keys)), owners[starts]
        )
    else:
        keys, owners = _deduplicate_entries(keys, owners)
    yield {
        "owner": owners[run_starts(owners)].view(np.int64),
        "keys": _collect_lists_by_group(keys, owners),
    } | leader_columns
