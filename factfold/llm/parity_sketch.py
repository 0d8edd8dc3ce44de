"""Shingle sets and their parity sketches.

Each shingle flips the sketch bit indexed by its 64-bit hash. Shingles shared by two sets flip the
same bits, so the Hamming distance between two sketches is at most the size of the sets' symmetric
difference. A sketch is never stored at full width. It is either partitioned into blocks, each
represented by the XOR of its set bit positions, or folded to a few bits per shingle. Neither
operation can increase the distance.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from factfold.llm.ragged import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_starts,
    scale,
)
from factfold.llm.words import WHITESPACE_TABLE, split_words

# Enough blocks that even small sets rarely need an empty block as a join key.
_MIN_BLOCKS = 256
_FOLDED_BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class ShingleSets:
    """A ragged array of shingle sets: set ``i`` is a sorted run of ``sizes[i]`` ``hashes``."""

    hashes: np.ndarray
    sizes: np.ndarray

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit fingerprint of each set."""
        return [
            xxh3_128_digest(self.hashes[start:end])
            for start, end in pairwise(lengths_to_offsets(self.sizes))
        ]


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the hashes of each text's distinct ``width``-word shingles.

    A non-empty text with fewer than ``width`` words yields one shingle of all its words.
    """
    words = split_words(texts, WHITESPACE_TABLE)
    # Zero-pad each text so that a short text still forms one complete shingle.
    offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    window_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        window_hashes = (
            window_hashes ^ window_hashes >> 29
        ) * GOLDEN_RATIO_64 + padded[shift : shift + len(window_hashes)]

    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    hashes = mix64(window_hashes[concat_ranges(offsets[:-1], counts)])
    rows = lengths_to_parent_indices(counts)
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        hashes[start:end].sort()
    distinct = run_starts(hashes, rows)
    return ShingleSets(
        hashes[distinct], np.bincount(rows[distinct], minlength=len(texts))
    )


@dataclass(frozen=True)
class BlockKeys:
    """Join keys for prefix filtering, stored as a ragged array.

    Sketch ``i`` represents set ``rows[i]`` in one size band and has ``counts[i]`` consecutive keys.
    Under any global key order, two similar sets still share a key after each sketch drops its last
    ``spare[i]`` keys. ``owners`` contains the sketch ids, which are equal for identical sets.
    """

    rows: np.ndarray
    owners: np.ndarray
    spare: np.ndarray
    counts: np.ndarray
    keys: np.ndarray


def compute_block_keys(sets: ShingleSets, threshold_pct: int) -> BlockKeys:
    """Compute block keys for finding sets with at least ``threshold_pct`` % Jaccard similarity.

    Band ``b`` joins the pairs whose smaller set has more than ``2 ** (b - 1)`` and at most
    ``2 ** b`` shingles. Sketches at distance ``d`` differ in at most ``d`` blocks, so by the
    pigeonhole principle they match on at least one of any ``d + 1`` blocks.
    """
    min_band = _size_band(-(-sets.sizes * threshold_pct // 100))
    max_band = _size_band(sets.sizes)
    n_bands = np.where(sets.sizes > 0, max_band - min_band + 1, 0)
    rows = lengths_to_parent_indices(n_bands)
    bands = concat_ranges(min_band, n_bands)
    sizes, band_limits = sets.sizes[rows], 1 << bands
    max_candidate_size = np.where(
        sizes > band_limits, band_limits, sizes * 100 // threshold_pct
    )
    prefix_lengths = (sizes + max_candidate_size) * (100 - threshold_pct) // (
        100 + threshold_pct
    ) + 1
    n_blocks = np.maximum(
        _MIN_BLOCKS, 2 * (band_limits * (100 - threshold_pct) // threshold_pct + 1)
    )

    hashes = sets.hashes[concat_ranges(lengths_to_offsets(sets.sizes)[rows], sizes)]
    sketch_indices = lengths_to_parent_indices(sizes)
    blocks = scale(hashes, np.repeat(n_blocks, sizes))
    starts = run_starts(blocks, sketch_indices)
    parities, blocks = np.bitwise_xor.reduceat(hashes, starts), blocks[starts]
    counts = np.bincount(sketch_indices[starts], minlength=len(rows))

    # Empty blocks sort last in the key order and are added only when needed to fill the prefix.
    underfilled = np.flatnonzero(counts < prefix_lengths)
    offsets = lengths_to_offsets(counts)
    if len(underfilled):
        n_missing = (prefix_lengths - counts)[underfilled]
        empty_blocks = [
            np.setdiff1d(
                np.arange(prefix_lengths[i]), blocks[offsets[i] : offsets[i + 1]]
            )[:count]
            for i, count in zip(underfilled, n_missing)
        ]
        insert_positions = np.repeat(offsets[underfilled + 1], n_missing)
        blocks = np.insert(blocks, insert_positions, np.concatenate(empty_blocks))
        parities = np.insert(parities, insert_positions, 0)
        counts = np.maximum(counts, prefix_lengths)

    keys = mix64(parities ^ mix64(np.repeat(bands << 40, counts) + blocks))
    set_ids = np.frombuffer(b"".join(sets.fingerprints()), np.int64)[::2]
    return BlockKeys(rows, set_ids[rows] ^ bands, counts - prefix_lengths, counts, keys)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(1 << np.arange(40), sizes)


def build_folded_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the sketches folded to a common width, as one row of 64-bit words per set."""
    sizes = np.array([len(hashes) for hashes in sets])
    n_words = int(sizes.mean()) * _FOLDED_BITS_PER_SHINGLE // 64 + 1
    hashes = np.concatenate(sets)
    sketches = np.zeros(len(sets) * n_words, np.uint64)
    np.bitwise_xor.at(
        sketches,
        lengths_to_parent_indices(sizes) * n_words + scale(hashes, n_words),
        1 << (hashes & 63),
    )
    return sketches.reshape(len(sets), n_words)


def find_spanning_edges(
    sets: Sequence[np.ndarray],
    keys: Sequence[Sequence[int]],
    labels: Sequence[Hashable],
    threshold_pct: int,
) -> Iterator[tuple[Hashable, Hashable]]:
    """Yield label pairs that connect all similar sets sharing a key.

    Sets with the same label are already connected. The traversal compares each set only with
    unvisited sets, so a group of near-duplicates takes one comparison per member. Groups of sets
    are stored as integer bitsets.
    """
    nodes_by_key = defaultdict(int)
    nodes_by_label = defaultdict(int)
    for node, (label, node_keys) in enumerate(zip(labels, keys)):
        bit = 1 << node
        nodes_by_label[label] |= bit
        for key in node_keys:
            nodes_by_key[key] |= bit
    sketches = build_folded_sketches(sets)
    sizes = np.array([len(hashes) for hashes in sets])

    def filter_by_hamming_distance(node: int, others: np.ndarray) -> np.ndarray:
        distances = np.bitwise_count(sketches[others] ^ sketches[node]).sum(axis=1)
        max_distances = (
            (sizes[node] + sizes[others])
            * (100 - threshold_pct)
            // (100 + threshold_pct)
        )
        return others[distances <= max_distances]

    def meets_jaccard_threshold(node: int, other: int) -> bool:
        n_common = len(np.intersect1d(sets[node], sets[other], assume_unique=True))
        return 100 * n_common >= threshold_pct * (sizes[node] + sizes[other] - n_common)

    unvisited = (1 << len(sets)) - 1
    while unvisited:
        root = labels[unvisited.bit_length() - 1]
        frontier = nodes_by_label[root]
        unvisited &= ~frontier
        while frontier and unvisited:
            node = frontier.bit_length() - 1
            frontier ^= 1 << node
            if not (
                candidates := reduce(or_, map(nodes_by_key.get, keys[node]), 0)
                & unvisited
            ):
                continue
            for other in filter_by_hamming_distance(
                node, _bitset_to_indices(candidates)
            ).tolist():
                if unvisited >> other & 1 and meets_jaccard_threshold(node, other):
                    frontier |= nodes_by_label[labels[other]]
                    unvisited &= ~frontier
                    yield labels[other], root


def _bitset_to_indices(bits: int) -> np.ndarray:
    packed = np.frombuffer(
        bits.to_bytes(bits.bit_length() // 8 + 1, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(packed, bitorder="little"))
