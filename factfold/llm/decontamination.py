"""Detect benchmark contamination in a corpus, including paraphrased items.

Document and benchmark passages are embedded in a shared latent space. Pairs with high cosine
similarity become candidates. A candidate is a leak if the document contains most of the item
passage's words in order, or a smaller fraction of them together with the item's answer.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    lit,
    max_by,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from factfold.functions.aggregates import total
from factfold.llm.execution import Columns, map_texts, stored_steps
from factfold.llm.latent_space import (
    Passages,
    embed,
    compute_idf,
    randomised_svd,
    sketch_texts,
)
from factfold.llm.ragged import binary_array, lengths_to_offsets
from factfold.llm.rows import ROW_KEY_SCHEMA, select_keyed_texts, row_key, sanitize_text
from factfold.llm.words import split_unicode_words
from factfold.runtime.workspace import materialize

# Document passages overlap by 50%, so a quoted item passage always fully contains one of them.
DOCUMENT_WORDS, ITEM_WORDS = 16, 24
# Number of trailing words used as the answer when an item has no separate answer.
SUFFIX_WORDS = 5
_CONTEXT_WORDS = DOCUMENT_WORDS + 2 * ITEM_WORDS
_SCORE_BATCH_SIZE = 1 << 20
_PASSAGE_BATCH_SIZE = 1_024
# Prevents rounding errors from pruning a pair right at the cosine threshold.
_NORM_MARGIN = 1.001
_CANDIDATE_BATCH_SIZE = 1_024
_WORD_HASH_BUCKETS = 1 << 10
_FITTED_PASSAGES_PER_TASK = 4_000_000
_LEAK_FIELDS = {
    "item_id": "bigint",
    "overlap": "double",
    "cosine": "double",
    "has_answer": "boolean",
}


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for flagging a benchmark passage as leaked.

    Candidates need a latent cosine similarity of at least ``min_cosine``. Overlap is the length of
    the longest common subsequence (LCS) with the surrounding document words, divided by the item
    passage length. It must reach ``min_overlap``, or ``min_overlap_with_answer`` if the item's
    answer appears nearby. An LCS shorter than ``min_words`` is insufficient evidence, so shorter
    items never match.
    """

    min_cosine: float = 0.3
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_words: int = 7


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    rank: int = 128,
    corpus_weight: float = 1_000,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Return each document's ``contaminated`` flag, matching ``item_ids`` and best match.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``, which defaults to the last
    words of the text. Matching ignores case and punctuation. The best match's ``item_id``,
    ``overlap``, ``cosine`` and ``has_answer`` are null for a clean document; ties are broken by the
    smaller item id. Items without words never match.

    The benchmark is processed in blocks of about ``block_bytes``, each with a latent space of
    ``rank`` dimensions. IDF weighting, fitting and searching all use every passage of every
    document. During fitting, corpus passages are weighted equally and their total weight is capped
    at that of ``corpus_weight`` benchmark passages, so a large corpus does not dominate the fit.
    """
    spark = documents.sparkSession
    texts_df = select_keyed_texts(documents)
    answer = sanitize_text("answer") if "answer" in benchmark.columns else lit("")
    items_df = benchmark.select(
        col("item_id").cast("bigint"),
        sanitize_text("text").alias("text"),
        answer.alias("answer"),
    ).distinct()
    n_bytes = items_df.agg(
        total(octet_length("text") + octet_length("answer"))
    ).first()[0]
    n_blocks = max(1, math.ceil(n_bytes / block_bytes))
    weights, n_passages = compute_idf(texts_df, DOCUMENT_WORDS)

    with stored_steps(spark) as store:
        n_tasks = max(
            spark.sparkContext.defaultParallelism,
            n_passages // _FITTED_PASSAGES_PER_TASK,
        )
        corpus_sketch = sketch_texts(
            texts_df.coalesce(n_tasks), weights, rank, DOCUMENT_WORDS
        )
        corpus_sketch *= min(1, corpus_weight / max(1, n_passages))
        leak_dfs = []
        for block_id in range(n_blocks):
            block_df = items_df.filter(pmod(xxhash64("*"), lit(n_blocks)) == block_id)
            searcher = _LeakSearcher.fit(
                block_df, corpus_sketch, weights, rank, criteria
            )
            searcher_bc = spark.sparkContext.broadcast(searcher)
            schema = ", ".join([ROW_KEY_SCHEMA, *map(" ".join, _LEAK_FIELDS.items())])
            leak_dfs.append(
                store(
                    map_texts(
                        texts_df, lambda batch: searcher_bc.value.leaks(batch), schema
                    )
                )
            )
            searcher_bc.destroy()
        leaks_df = materialize(
            _aggregate_leaks_by_document(reduce(DataFrame.union, leak_dfs))
        )
    return (
        texts_df.select(row_key())
        .join(leaks_df, "row_key", "left")
        .select(
            "row_key.*",
            col("best").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            *(f"best.{name}" for name in _LEAK_FIELDS),
        )
    )


def compute_lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the longest common subsequence length for each pair of corresponding rows.

    Uses the bit-parallel algorithm of Crochemore et al. (2001), vectorised across rows. ``left``
    must have fewer than 64 columns.
    """
    right = np.ascontiguousarray(right.T)
    full_mask = (1 << left.shape[1]) - 1
    mask_dtype = np.min_scalar_type(2 * full_mask)
    match_masks = np.zeros(right.shape, mask_dtype)
    for position, words in enumerate(left.T):
        match_masks += (right == words.copy()) * mask_dtype.type(1 << position)
    unmatched = np.full(len(left), full_mask, mask_dtype)
    for match_mask in match_masks:
        matches = unmatched & match_mask
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return left.shape[1] - np.bitwise_count(unmatched)


def _lcs_upper_bound(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a cheap upper bound on ``compute_lcs_lengths`` from low hash bits, ignoring order."""
    row_offsets = np.arange(len(left))[:, None] * _WORD_HASH_BUCKETS
    present = np.zeros(len(left) * _WORD_HASH_BUCKETS, bool)
    present[row_offsets + (right.view(np.int64) & _WORD_HASH_BUCKETS - 1)] = True
    return present[row_offsets + (left.view(np.int64) & _WORD_HASH_BUCKETS - 1)].sum(
        axis=1
    )


def _extract_padded_windows(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int, filler: int
) -> np.ndarray:
    """Extract ``width`` words per span, padding with ``filler``, which must not be a word hash."""
    positions = starts[:, None] + np.arange(width)
    return np.where(
        positions < ends[:, None], words.take(positions, mode="clip"), filler
    )


def _column_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->j", vectors, vectors) + 1e-12)


def _sort_by_norm_desc(
    vectors: np.ndarray, axis_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and norms by descending norm. ``axis_weights`` scales squared components."""
    norms = np.sqrt(np.square(vectors) @ axis_weights)
    order = np.argsort(-norms)
    return order, norms[order]


def _build_term_table(texts_df: DataFrame) -> DataFrame:
    def extract_passage_terms(batch: pa.RecordBatch) -> Columns:
        terms = Passages.of(batch["text"], ITEM_WORDS).terms
        return {"terms": binary_array(terms.ravel(), np.full(len(terms), ITEM_WORDS))}

    return map_texts(texts_df.select("text"), extract_passage_terms, "terms binary")


def _aggregate_leaks_by_document(leaks_df: DataFrame) -> DataFrame:
    sort_key = struct("overlap", bitwise_not("item_id"), "has_answer", "cosine")
    return leaks_df.groupBy(row_key()).agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        max_by(struct(*_LEAK_FIELDS), sort_key).alias("best"),
    )


@dataclass(frozen=True)
class _LeakSearcher:
    """One block of benchmark items and its latent space. ``probes`` has a row per item passage."""

    item_ids: list[int | None]
    answers: list[np.ndarray]
    items: Passages
    weights: np.ndarray
    term_vectors: np.ndarray
    probes: np.ndarray
    criteria: LeakCriteria

    @classmethod
    def fit(
        cls,
        block_df: DataFrame,
        corpus_sketch: np.ndarray,
        weights: np.ndarray,
        rank: int,
        criteria: LeakCriteria,
    ) -> Self:
        block = block_df.toArrow()
        items = Passages.of(block["text"].combine_chunks(), ITEM_WORDS)
        term_vectors = np.zeros((len(weights), 0), np.float32)
        if len(items.rows):
            terms_df = _build_term_table(block_df)
            term_vectors = randomised_svd(
                terms_df, weights, rank, ITEM_WORDS, corpus_sketch
            )
            term_vectors *= weights[:, None]
        probes = [embed(rows, term_vectors) for rows in items.tfidf(weights)]
        probes = np.concatenate([term_vectors[:0], *probes])
        # Compensate for the norm lost in projection so each passage has cosine 1 with itself.
        probes /= np.maximum(np.square(probes).sum(axis=1, keepdims=True), 1e-12)
        answers = split_unicode_words(block["answer"].combine_chunks(), digits=True)
        answers = np.split(answers.hashes(), lengths_to_offsets(answers.counts)[1:-1])
        item_words = np.split(items.words, items.offsets[1:-1])
        answers = [
            answer if len(answer) else words[-SUFFIX_WORDS:]
            for answer, words in zip(answers, item_words)
        ]
        item_ids = block["item_id"].to_pylist()
        return cls(item_ids, answers, items, weights, term_vectors, probes, criteria)

    def leaks(self, batch: pa.RecordBatch) -> Columns:
        passages = Passages.of(batch["text"], DOCUMENT_WORDS)
        candidates = self._candidates(passages)
        leaks = [
            leak for pairs in candidates for leak in self._verify(passages, *pairs)
        ]
        rows = np.array([leak["row"] for leak in leaks], np.int64)
        doc_keys = batch.select(["doc_id", "row_hash"]).take(rows).to_pydict()
        return doc_keys | {
            name: [leak[name] for leak in leaks] for name in _LEAK_FIELDS
        }

    def _candidates(self, passages: Passages) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidate batches as (document passage indices, item passage indices, cosines)."""
        buffer, n_buffered = [], 0
        for pairs in self._close_pairs(passages):
            if n_buffered + len(pairs[0]) > _CANDIDATE_BATCH_SIZE:
                yield tuple(map(np.concatenate, zip(*buffer)))
                buffer, n_buffered = [], 0
            buffer.append(pairs)
            n_buffered += len(pairs[0])
        if buffer:
            yield tuple(map(np.concatenate, zip(*buffer)))

    def _close_pairs(self, passages: Passages) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield pairs that reach ``min_cosine``, pruning by vector norm before scoring."""
        min_cosine, offset = self.criteria.min_cosine, 0
        batch_size = min(
            _PASSAGE_BATCH_SIZE, _SCORE_BATCH_SIZE // max(1, len(self.probes)) + 1
        )
        for rows in passages.tfidf(self.weights):
            vectors = embed(rows, self.term_vectors)
            # Scaling an axis up on one side and down on the other preserves dot products.
            # The norm bound is tightest when both sides have the same spread along every axis.
            axis_weights = _column_norms(self.probes) / _column_norms(vectors)
            order, norms = _sort_by_norm_desc(vectors, axis_weights)
            probe_order, probe_norms = _sort_by_norm_desc(self.probes, 1 / axis_weights)
            probes = self.probes[probe_order]
            for start in range(0, len(order), batch_size):
                batch_idx = order[start : start + batch_size]
                n_probes = np.count_nonzero(
                    _NORM_MARGIN * norms[start] * probe_norms >= min_cosine
                )
                cosines = vectors[batch_idx] @ probes[:n_probes].T
                matches = np.flatnonzero(cosines >= min_cosine)
                for chunk in np.split(
                    matches, range(0, len(matches), _CANDIDATE_BATCH_SIZE)
                )[1:]:
                    passage_idx, probe_idx = np.unravel_index(chunk, cosines.shape)
                    cosine = np.minimum(cosines[passage_idx, probe_idx], 1)
                    yield offset + batch_idx[passage_idx], probe_order[
                        probe_idx
                    ], cosine
            offset += len(vectors)

    def _verify(
        self,
        passages: Passages,
        passage_idx: np.ndarray,
        probe_idx: np.ndarray,
        cosines: np.ndarray,
    ) -> Iterator[dict]:
        criteria = self.criteria
        rows = passages.rows[passage_idx]
        starts = passages.starts[passage_idx]
        item_rows, item_starts, item_lengths = (
            column[probe_idx]
            for column in (self.items.rows, self.items.starts, self.items.lengths)
        )

        def get_context_bounds(
            margin: int | np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray]:
            ends = np.minimum(
                starts + DOCUMENT_WORDS + margin, passages.offsets[rows + 1]
            )
            return np.maximum(starts - margin, passages.offsets[rows]), ends

        item_windows = _extract_padded_windows(
            self.items.words,
            item_starts,
            item_starts + item_lengths,
            ITEM_WORDS,
            filler=0,
        )
        doc_windows = _extract_padded_windows(
            passages.words, *get_context_bounds(ITEM_WORDS), _CONTEXT_WORDS, filler=1
        )
        overlap_threshold = min(criteria.min_overlap, criteria.min_overlap_with_answer)
        may_match = (
            _lcs_upper_bound(item_windows, doc_windows) / item_lengths
            >= overlap_threshold
        )
        lcs_lengths = np.zeros(len(passage_idx), np.int64)
        lcs_lengths[may_match] = compute_lcs_lengths(
            item_windows[may_match], doc_windows[may_match]
        )
        overlaps = np.where(
            lcs_lengths >= criteria.min_words, lcs_lengths / item_lengths, 0
        )
        context_starts, context_ends = get_context_bounds(
            _CONTEXT_WORDS + np.diff(self.items.offsets)[item_rows]
        )
        for pair in np.flatnonzero(overlaps >= overlap_threshold):
            answer = self.answers[item_rows[pair]]
            context_words = passages.words[context_starts[pair] : context_ends[pair]]
            has_answer = answer.tobytes() in context_words.tobytes()
            if has_answer or overlaps[pair] >= criteria.min_overlap:
                leak = (
                    self.item_ids[item_rows[pair]],
                    overlaps[pair],
                    float(cosines[pair]),
                    has_answer,
                )
                yield dict(zip(_LEAK_FIELDS, leak), row=rows[pair])
