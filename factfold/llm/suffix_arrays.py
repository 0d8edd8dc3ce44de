"""Suffix arrays sorted to a fixed depth, and an incremental index built from them.

A *window* is the first ``depth`` bytes of a suffix. Two suffixes have a common prefix of at least
``depth`` bytes if and only if their windows are equal, so sorting by window is sufficient.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from factfold.llm.ragged import (
    GOLDEN_RATIO_64,
    mix64,
    sliding_byte_view,
    concat_ranges,
    run_lengths,
    run_starts,
)

_SCAN_BLOCK_SIZE = 1 << 16


@dataclass(frozen=True)
class _Level:
    suffixes: np.ndarray
    batches: int


class IncrementalSuffixIndex:
    """An append-only text index, stored as levels of suffix arrays over 1, 2, 4, ... batches.

    This is the logarithmic method of Bentley and Saxe (1980): a new batch is compared with
    O(log n) levels, and each suffix takes part in O(log n) merges. Only the first occurrence of a
    window is indexed.
    """

    def __init__(self, depth: int):
        self._window = f"S{depth}"
        self._text = np.zeros(0, np.uint8)
        self._levels: list[_Level] = []

    def __len__(self) -> int:
        return len(self._text)

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [level.batches for level in self._levels]

    def add(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Append a batch and return the first global offset of each window at ``starts``."""
        positions = starts + len(self)
        self._text = np.concatenate([self._text, data])
        order = self._sort(positions)
        group_starts = run_starts(self._windows(positions[order]))
        suffixes = np.minimum.reduceat(positions[order], group_starts)

        first_positions = suffixes.copy()
        unmatched = np.arange(len(suffixes))
        for level in self._levels:
            ranks, is_match = self._merge_scan(level.suffixes, suffixes[unmatched])
            first_positions[unmatched[is_match]] = level.suffixes[ranks[is_match]]
            unmatched = unmatched[~is_match]
        self._push(_Level(suffixes[unmatched], batches=1))

        positions[order] = np.repeat(
            first_positions, run_lengths(group_starts, len(order))
        )
        return positions

    def _windows(self, positions: np.ndarray) -> np.ndarray:
        return sliding_byte_view(self._text, self._window)[positions]

    def _sort(self, positions: np.ndarray) -> np.ndarray:
        """Argsort by window, presorting on an 8-byte integer prefix to speed up the string sort."""
        prefix_order = np.argsort(
            sliding_byte_view(self._text, ">u8")[positions].astype(np.uint64)
        )
        return prefix_order[
            np.argsort(self._windows(positions[prefix_order]), kind="stable")
        ]

    def _merge_scan(
        self, level: np.ndarray, suffixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge-scan two suffix arrays; return each suffix's rank in ``level`` and a match mask."""
        queries = self._windows(suffixes)
        ranks = np.full(len(queries), len(level))
        is_match = np.zeros(len(queries), bool)
        cursor = 0
        for block_start in range(0, len(level), _SCAN_BLOCK_SIZE):
            block = self._windows(level[block_start : block_start + _SCAN_BLOCK_SIZE])
            query_slice = slice(
                cursor, np.searchsorted(queries, block[-1:], "right")[0]
            )
            indices = np.searchsorted(block, queries[query_slice])
            ranks[query_slice], is_match[query_slice] = (
                block_start + indices,
                block[indices] == queries[query_slice],
            )
            cursor = query_slice.stop
        return ranks, is_match

    def _push(self, level: _Level) -> None:
        while self._levels and self._levels[-1].batches == level.batches:
            older = self._levels.pop()
            ranks, _ = self._merge_scan(older.suffixes, level.suffixes)
            level = _Level(
                np.insert(older.suffixes, ranks, level.suffixes), 2 * level.batches
            )
        self._levels.append(level)


@dataclass(frozen=True)
class MinimizerRuns:
    """Byte ranges ``starts[i]:ends[i]`` from row ``rows[i]`` whose windows all have ``keys[i]``."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray

    def __getitem__(self, indexer: np.ndarray) -> Self:
        return type(self)(*(column[indexer] for column in vars(self).values()))

    def __add__(self, other: Self) -> Self:
        return type(self)(*map(np.append, vars(self).values(), vars(other).values()))

    def single_windows(self, data: np.ndarray, depth: int) -> Self:
        """Explode into one run per window, keyed by a hash of the whole window."""
        counts = self.ends - self.starts - depth + 1
        starts = concat_ranges(self.starts, counts)
        keys = np.zeros(len(starts), np.uint64)
        for shift in [*range(0, depth - 8, 8), depth - 8]:
            keys = mix64(keys + sliding_byte_view(data, "<u8")[starts + shift])
        return type(self)(np.repeat(self.rows, counts), starts, starts + depth, keys)


def windows_per_run(depth: int, gram: int) -> float:
    """Return the expected number of consecutive windows that share a minimizer."""
    anchor_length = _anchor_bytes(depth, gram)
    return (depth - anchor_length + 2) / (
        2 + (gram - anchor_length) / (depth - gram + 1)
    )


def find_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, depth: int, gram: int
) -> MinimizerRuns:
    """Group the windows of each text ``data[offsets[i]:offsets[i + 1]]`` into runs by minimizer.

    A window's key is the hash of its minimizer, one of its ``gram``-byte substrings (Roberts
    et al., 2004). Equal windows have equal keys, as do most adjacent windows.

    The minimizer's position is that of the *anchor* (a shorter substring) with the smallest hash,
    modulo the number of possible positions (Groot Koerkamp and Pibiri, 2024). A long minimizer
    then changes less often than if it were selected by its own hash.
    """
    num_windows = max(0, len(data) - depth + 1)
    change_points = [np.zeros(0, np.int64)]
    minimizers = [np.zeros(0, np.uint64)]
    for block_start in range(0, num_windows, _SCAN_BLOCK_SIZE):
        block = _minimizers(
            data[block_start : block_start + _SCAN_BLOCK_SIZE + depth - 1], depth, gram
        )
        starts = run_starts(block)
        change_points.append(block_start + starts)
        minimizers.append(block[starts])
    change_points = np.concatenate(change_points)
    minimizers = np.concatenate(minimizers)

    is_run_start = np.zeros(num_windows + 1, bool)
    is_run_start[change_points] = True
    is_run_start[np.clip([offsets, offsets - depth + 1], 0, num_windows)] = True
    starts = np.flatnonzero(is_run_start[:-1])
    ends = starts + run_lengths(starts, num_windows) + depth - 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = ends <= offsets[rows + 1]
    keys = minimizers[np.searchsorted(change_points, starts[in_bounds], "right") - 1]
    return MinimizerRuns(
        rows[in_bounds], starts[in_bounds], ends[in_bounds], mix64(keys)
    )


def _anchor_bytes(depth: int, gram: int) -> int:
    """Return the smallest length >= 8 for which a window's gram count divides its anchor count."""
    return 8 + (gram - 8) % (depth - gram + 1)


def _minimizers(data: np.ndarray, depth: int, gram: int) -> np.ndarray:
    base_hashes = sliding_byte_view(data, "<u8") * GOLDEN_RATIO_64
    base_hashes ^= base_hashes >> 32
    anchor_length = _anchor_bytes(depth, gram)
    num_grams = depth - gram + 1
    anchor_starts = _sliding_argmin(
        _substring_hashes(base_hashes, anchor_length), depth - anchor_length + 1
    )
    window_starts = np.arange(len(anchor_starts), dtype=np.uint32)
    return _substring_hashes(base_hashes, gram).take(
        anchor_starts - (anchor_starts - window_starts) // num_grams * num_grams
    )


def _substring_hashes(base_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every ``length``-byte substring by combining the hashes of 8-byte substrings."""
    hashes = np.zeros(len(base_hashes) - length + 8, np.uint64)
    for shift in [*range(0, length - 8, 8), length - 8]:
        hashes += base_hashes[shift : shift + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of every ``width`` consecutive hashes, by their upper 32 bits."""
    packed = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint32)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed = np.minimum(packed[:-step], packed[step:])
        current_width += step
    return packed.astype(np.uint32)
