"""Latent semantic analysis of passages: TF-IDF weights and a distributed randomised SVD.

Feature hashing maps words to a fixed number of terms, which bounds the size of everything that is
collected or broadcast. A passage is a row of term ids, padded with term 0, which has zero weight.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factfold.llm.execution import Batches, Columns, map_partitions
from factfold.llm.ragged import (
    binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_lengths,
    run_starts,
    scale,
    slice_batches,
)
from factfold.llm.words import split_unicode_words

NUM_TERMS = 1 << 16
_OVERSAMPLING = 10
_ROW_BATCH_SIZE = 2_048
# Small enough that the gathered rows are still in the CPU cache when they are summed.
_CACHE_BLOCK_ROWS = 2_048
_PASSAGE_BATCH_SIZE = 50_000
_TERMS_PER_BLOCK = 256
_TERM_ROWS_SCHEMA = "block int, terms binary, rows binary"


@dataclass(frozen=True)
class TfIdfRows:
    """L2-normalised TF-IDF vectors, stored as half-passages so overlaps are computed only once.

    Passage ``p`` consists of the terms in ``halves[firsts[p]]`` and the following half. Its vector
    is normalised by ``norms[p]``.
    """

    halves: np.ndarray
    firsts: np.ndarray
    norms: np.ndarray


@dataclass(frozen=True)
class Passages:
    """Overlapping sliding windows of words that cover a batch of texts.

    Text ``t`` has the word hashes ``words[offsets[t]:offsets[t + 1]]``. Passage ``p`` belongs to
    text ``rows[p]``, spans ``lengths[p]`` words starting at ``words[starts[p]]``, and has the
    sorted term ids ``terms[p]``.
    """

    words: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Self:
        """Split texts into passages of ``width`` words with 50% overlap.

        ``width`` must be even. A shorter text becomes a single passage.
        """
        tokens = split_unicode_words(texts, digits=True)
        stride = width // 2
        word_hashes = tokens.hashes()
        offsets = lengths_to_offsets(tokens.counts)
        last_starts = np.maximum(tokens.counts - width, 0)
        passage_counts = np.where(tokens.counts > 0, -(-last_starts // stride) + 1, 0)
        row_indices = lengths_to_parent_indices(passage_counts)
        starts = offsets[row_indices] + np.minimum(
            concat_ranges(0, passage_counts) * stride, last_starts[row_indices]
        )
        lengths = np.minimum(tokens.counts, width)[row_indices]
        terms = _extract_terms(word_hashes, starts, lengths, width)
        terms.sort(axis=1)
        return cls(word_hashes, offsets, row_indices, starts, lengths, terms)

    def tfidf(self, weights: np.ndarray) -> Iterator[TfIdfRows]:
        """Yield the TF-IDF vectors of all passages in order, in batches of bounded size."""
        half_width = self.terms.shape[1] // 2
        shares_half = (np.diff(self.starts, prepend=0) == half_width) & (
            np.diff(self.rows, prepend=-1) == 0
        )
        half_offsets = lengths_to_offsets(2 - shares_half)
        first_half_ids = half_offsets[1:] - 2
        starts, lengths = np.zeros((2, half_offsets[-1]), np.int64)
        starts[first_half_ids], starts[first_half_ids + 1] = (
            self.starts,
            self.starts + half_width,
        )
        lengths[first_half_ids], lengths[first_half_ids + 1] = (
            self.lengths,
            self.lengths - half_width,
        )
        halves = _extract_terms(self.words, starts, lengths, half_width)
        for batch_start in range(0, len(first_half_ids), _PASSAGE_BATCH_SIZE):
            batch_half_ids = first_half_ids[
                batch_start : batch_start + _PASSAGE_BATCH_SIZE
            ]
            norms = tfidf_norms(
                self.terms[batch_start : batch_start + _PASSAGE_BATCH_SIZE], weights
            )
            yield TfIdfRows(
                halves[batch_half_ids[0] : batch_half_ids[-1] + 2],
                batch_half_ids - batch_half_ids[0],
                norms,
            )


def _extract_terms(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    # Pad the array, as the second half of a short final text can start past the last word.
    padded_terms = np.zeros(len(word_hashes) + 2 * width, np.int32)
    padded_terms[: len(word_hashes)] = scale(word_hashes, NUM_TERMS - 1) + 1
    terms = np.lib.stride_tricks.sliding_window_view(padded_terms, width)[starts]
    short_rows = np.flatnonzero(lengths < width)
    terms[short_rows] *= np.arange(width) < lengths[short_rows, None]
    return terms


def compute_idf(texts: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return each term's IDF over all passages in the ``text`` column, and the passage count."""

    def count_passages_per_term(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(NUM_TERMS, np.int64)
        for batch in slice_batches(batches, "text", 1 << 20):
            terms = Passages.of(batch["text"], width).terms
            terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
            # Term 0 is only padding, so reuse its slot for the total passage count.
            counts[1:] += np.bincount(terms.ravel(), minlength=NUM_TERMS)[1:]
            counts[0] += len(terms)
        yield {"term": np.flatnonzero(counts), "passages": counts[counts > 0]}

    partial_counts = map_partitions(
        texts.select("text"), count_passages_per_term, "term int, passages bigint"
    )
    totals = (
        partial_counts.groupBy("term")
        .agg(F.sum("passages").alias("passages"))
        .toArrow()
    )
    counts = np.zeros(NUM_TERMS)
    counts[totals["term"].to_numpy()] = totals["passages"].to_numpy()
    weights = np.log1p((1 + counts[0]) / (1 + counts)).astype(np.float32)
    weights[0] = 0
    return weights, int(counts[0])


def tfidf_norms(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each passage's TF-IDF vector."""
    # The n-th repeat of a term increases its squared count by 2n + 1.
    columns = np.ascontiguousarray(terms.T)
    increments = np.ones(len(terms), np.float32)
    squares = np.square(weights).take(columns)
    for position in range(1, len(columns)):
        increments = (increments + 1) * (columns[position] == columns[position - 1]) + 1
        squares[position] *= increments
    return np.sqrt(squares.sum(axis=0))


def embed(tfidf: TfIdfRows, term_vectors: np.ndarray) -> np.ndarray:
    """Multiply normalised TF-IDF vectors by ``term_vectors``, whose rows must be IDF-weighted."""
    embeddings = np.empty((len(tfidf.firsts), term_vectors.shape[1]), np.float32)
    for block in _iter_cache_blocks(len(embeddings), tfidf.halves.shape[1]):
        first_half_ids = tfidf.firsts[block]
        sums = term_vectors.take(
            tfidf.halves[first_half_ids[0] : first_half_ids[-1] + 2].T, axis=0
        )
        sums = sums.sum(axis=0, dtype=sums.dtype)
        sums = (sums[:-1] + sums[1:]).take(first_half_ids - first_half_ids[0], axis=0)
        np.multiply(sums, 1 / tfidf.norms[block, None], out=embeddings[block])
    return embeddings


def sketch_texts(
    texts: DataFrame, weights: np.ndarray, rank: int, width: int
) -> np.ndarray:
    """Compute a matrix sketch of all passages in the ``text`` column for ``randomised_svd``.

    Sketches are additive, and scaling one reweights its passages. Each task emits up to one row
    per term, so the input should have large partitions.
    """

    def vectorize_passages(batches: Batches) -> Iterator[TfIdfRows]:
        for batch in slice_batches(batches, "text", 2 << 20):
            yield from Passages.of(batch["text"], width).tfidf(weights)

    return _compute_sketch(texts.select("text"), vectorize_passages, weights, rank)


def randomised_svd(
    passages: DataFrame,
    weights: np.ndarray,
    rank: int,
    width: int,
    background_sketch: np.ndarray | None = None,
) -> np.ndarray:
    """Return the top right singular vectors of the passages' TF-IDF matrix, as columns.

    ``passages`` holds rows of ``width`` term ids in its binary ``terms`` column and is never
    collected. A ``background_sketch`` from ``sketch_texts`` adds its passages to the matrix. A
    single pass multiplies the Gram matrix by random vectors, and the Nystrom approximation recovers
    its eigenvectors from that product (Tropp et al., 2017). Zero-variance components are dropped.
    """

    def deserialize_passages(batches: Batches) -> Iterator[TfIdfRows]:
        for batch in slice_batches(batches, "terms", 1 << 20):
            terms = (
                get_bytes_and_offsets(batch["terms"])[0]
                .view(np.int32)
                .reshape(-1, width)
            )
            halves = terms.reshape(-1, width // 2)
            yield TfIdfRows(
                halves, np.arange(0, len(halves), 2), tfidf_norms(terms, weights)
            )

    basis = _compute_sketch(passages, deserialize_passages, weights, rank)
    if background_sketch is not None:
        basis += background_sketch
    eigenvalues, eigenvectors = _principal_axes(_random_vectors(weights, rank), basis)
    basis *= weights[:, None]
    basis = basis @ np.float32(eigenvectors / np.sqrt(eigenvalues))
    eigenvalues, eigenvectors = _principal_axes(basis, basis)
    return basis @ np.float32(eigenvectors / np.sqrt(eigenvalues))[:, :rank]


def _random_vectors(weights: np.ndarray, rank: int) -> np.ndarray:
    """Build a random projection matrix with one IDF-weighted row per term.

    The fixed seed makes it identical in every process. Entries are small integers, so sums are
    fast, and exact for passages of up to 64 words.
    """
    projection = np.random.default_rng(0).random(
        (NUM_TERMS, rank + _OVERSAMPLING), np.float32
    )
    projection -= 0.5
    projection *= 1_000 / weights.max() * weights[:, None]
    return projection.astype(np.int16)


def _principal_axes(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return non-negligible eigenvalues of ``left.T @ right``, descending, with eigenvectors."""
    product = sum(
        left[start : start + _ROW_BATCH_SIZE].T.astype(float)
        @ right[start : start + _ROW_BATCH_SIZE]
        for start in range(0, len(left), _ROW_BATCH_SIZE)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(product)
    top_indices = np.flatnonzero(eigenvalues > 1e-5 * eigenvalues[-1])[::-1]
    return eigenvalues[top_indices], eigenvectors[:, top_indices]


def _compute_sketch(
    source: DataFrame,
    to_tfidf: Callable[[Batches], Iterator[TfIdfRows]],
    weights: np.ndarray,
    rank: int,
) -> np.ndarray:
    """Multiply ``A.T @ A`` by the random projection matrix, leaving the output rows unweighted.

    The rows of ``A`` are the passages' L2-normalised TF-IDF vectors.
    """
    num_columns = rank + _OVERSAMPLING

    def sketch_partition(batches: Batches) -> Iterator[Columns]:
        projection = _random_vectors(weights, rank)
        sums = np.zeros((NUM_TERMS, num_columns), np.float32)
        for tfidf in to_tfidf(batches):
            _scatter_add_rows(
                sums,
                tfidf.halves,
                _sum_vectors_by_half(tfidf, embed(tfidf, projection)),
            )
        yield from _serialize_term_rows(sums)

    def merge_sketches(batches: Batches) -> Iterator[Columns]:
        sums = np.zeros((NUM_TERMS, num_columns), np.float32)
        for batch in batches:
            terms, rows = _deserialize_term_rows(batch, num_columns)
            _scatter_add_rows(sums, terms[:, None], rows)
        yield from _serialize_term_rows(sums)

    num_partitions = min(
        source.sparkSession.sparkContext.defaultParallelism,
        NUM_TERMS // _TERMS_PER_BLOCK,
    )
    partial_sketches = map_partitions(
        source, sketch_partition, _TERM_ROWS_SCHEMA
    ).repartition(num_partitions, "block")
    sketch = np.zeros((NUM_TERMS, num_columns), np.float32)
    for batch in (
        map_partitions(partial_sketches, merge_sketches, _TERM_ROWS_SCHEMA)
        .toArrow()
        .to_batches()
    ):
        terms, rows = _deserialize_term_rows(batch, num_columns)
        sketch[terms] = rows
    return sketch


def _iter_cache_blocks(num_items: int, rows_per_item: int) -> Iterator[slice]:
    block_size = _CACHE_BLOCK_ROWS // rows_per_item + 1
    return (
        slice(start, start + block_size) for start in range(0, num_items, block_size)
    )


def _sum_vectors_by_half(tfidf: TfIdfRows, vectors: np.ndarray) -> np.ndarray:
    """Sum the vectors of the passages containing each half, dividing each by its passage norm."""
    passage_indices = np.zeros(len(tfidf.halves) + 1, int)
    scales = np.zeros(len(tfidf.halves) + 1, np.float32)
    passage_indices[tfidf.firsts + 1], scales[tfidf.firsts + 1] = (
        np.arange(len(vectors)),
        1 / tfidf.norms,
    )
    sums = np.empty((len(tfidf.halves), vectors.shape[1]), np.float32)
    for block in _iter_cache_blocks(len(sums), 8):
        scaled = vectors.take(passage_indices[block.start : block.stop + 1], axis=0)
        scaled *= scales[block.start : block.stop + 1, None]
        np.add(scaled[:-1], scaled[1:], out=sums[block])
    return sums


def _scatter_add_rows(sums: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Add ``rows[i]`` to ``sums`` in place at each index in ``indices[i]``.

    Indices with the same number of occurrences are processed together.
    """
    source_indices = np.argsort(
        indices.astype(np.min_scalar_type(len(sums) - 1)), axis=None, kind="stable"
    )
    source_indices //= indices.shape[1]
    counts = np.bincount(indices.ravel())
    starts = lengths_to_offsets(counts)
    targets = np.flatnonzero(counts)
    targets = targets[np.argsort(counts[targets], kind="stable")]
    for target_group in np.split(targets, run_starts(counts[targets]))[1:]:
        occurrence_offsets = np.arange(counts[target_group[0]])[:, None]
        for block in _iter_cache_blocks(len(target_group), len(occurrence_offsets) + 2):
            updates = rows.take(
                source_indices[starts[target_group[block]] + occurrence_offsets], axis=0
            )
            updates = updates.sum(axis=0) if len(occurrence_offsets) > 1 else updates[0]
            updates += sums.take(target_group[block], axis=0)
            sums[target_group[block]] = updates


def _serialize_term_rows(matrix: np.ndarray) -> Iterator[Columns]:
    """Serialize the non-zero rows of a matrix with one row per term, grouped by term block."""
    nonzero_terms = np.flatnonzero(matrix.any(axis=1))
    for batch_terms in np.split(
        nonzero_terms, range(0, len(nonzero_terms), _ROW_BATCH_SIZE)
    )[1:]:
        block_ids = batch_terms // _TERMS_PER_BLOCK
        starts = run_starts(block_ids)
        lengths = run_lengths(starts, len(batch_terms))
        yield {
            "block": block_ids[starts],
            "terms": binary_array(batch_terms, lengths),
            "rows": binary_array(
                matrix[batch_terms].ravel(), lengths * matrix.shape[1]
            ),
        }


def _deserialize_term_rows(
    batch: pa.RecordBatch, num_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    rows = (
        get_bytes_and_offsets(batch["rows"])[0]
        .view(np.float32)
        .reshape(-1, num_columns)
    )
    return get_bytes_and_offsets(batch["terms"])[0].view(np.int64), rows
