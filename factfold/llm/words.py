"""Vectorised word splitting and hashing for batches of texts, without a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factfold.llm.ragged import (
    GOLDEN_RATIO_64,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    sliding_byte_view,
    concat_ranges,
)

SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_separator_table(pattern: bytes) -> bytes:
    """Build a byte translation table that lower-cases A-Z, then maps regex matches to spaces."""
    return re.sub(pattern, b" ", bytes(range(256)).lower())


WHITESPACE_TABLE = build_separator_table(rb"[\x20\x09-\x0D]")
NON_ALPHANUMERIC_TABLE = build_separator_table(rb"[^a-z0-9\x80-\xFF]")
_NON_LETTER_TABLE = build_separator_table(rb"[^a-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has ``counts[t]`` consecutive words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across processes."""
        chunks = sliding_byte_view(self.data, "<u8")
        lengths = self.ends - self.starts
        first_chunks = chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_chunks + lengths.view(np.uint64) * GOLDEN_RATIO_64)

        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        chunk_ids = concat_ranges(1, n_tail_chunks)
        offsets = np.repeat(self.starts[long_words], n_tail_chunks) + 8 * chunk_ids
        chunk_sizes = np.minimum(
            np.repeat(self.ends[long_words], n_tail_chunks) - offsets, 8
        )
        tail_hashes = mix64(
            (chunks[offsets] & _LOW_BYTE_MASKS[chunk_sizes])
            - chunk_ids.view(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
        )
        return hashes

    def between(self, start: int, end: int) -> list[bytes]:
        """Return words ``start .. end - 1``. The range must be non-empty and within one text."""
        return self.data[self.starts[start] : self.ends[end - 1]].tobytes().split()


def split_words(texts: pa.Array, table: bytes) -> Words:
    """Translate text bytes with a table from ``build_separator_table`` and split on spaces."""
    raw, offsets = get_bytes_and_offsets(texts)
    # Pad so that eight bytes can be read from the start of any word.
    data = np.frombuffer(raw.tobytes().translate(table) + b" " * 8, np.uint8)
    in_word = data != SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))


def split_unicode_words(texts: pa.Array, digits: bool = False) -> Words:
    """Split texts into lower-cased runs of Unicode letters, marks and, optionally, digits."""
    separator_pattern = r"[^\x00-\x7F\pL\pM\pN]+" if digits else r"[^\x00-\x7F\pL\pM]+"
    cleaned = pc.replace_substring_regex(pc.utf8_lower(texts), separator_pattern, " ")
    return split_words(cleaned, NON_ALPHANUMERIC_TABLE if digits else _NON_LETTER_TABLE)
