"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word
gets the mean score of its longest known n-grams. A text's score is the sum of its word scores.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, log

from factfold.llm.execution import (
    Batches,
    Columns,
    batch_to_columns,
    map_partitions,
    map_texts,
    stored_steps,
)
from factfold.llm.ragged import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_starts,
    slice_batches,
)
from factfold.llm.rows import ROW_KEY_SCHEMA, select_keyed_texts, sanitize_text
from factfold.llm.words import SPACE, Words, split_unicode_words

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000
MAX_MODEL_ENTRIES = 4_000_000

_WHOLE_WORD_GRAM = 0
_NGRAM_LENGTHS = 4, 3, 2, 1
# A feature unseen in a language is treated as this many times rarer than the frequency cutoff.
_UNSEEN_PENALTY = 10
_COUNT_SCHEMA = "lang string, gram int, feature bigint, n bigint"
_PREDICTION_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, has_letters boolean, lang_pred string, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A sparse feature-by-language matrix of log frequencies, in CSR format.

    ``features`` holds the sorted hashes of words and n-grams. The entries for feature ``i`` are at
    ``offsets[i]:offsets[i + 1]`` in ``speakers`` (indices into ``languages``) and ``gains`` (log
    frequencies relative to an unseen feature).
    """

    languages: list[str]
    features: np.ndarray
    offsets: np.ndarray
    speakers: np.ndarray
    gains: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame, min_frequency: float = 2e-6) -> Self:
        """Fit on word and n-gram counts from the ``text`` of documents with a non-null ``lang``.

        A feature is kept if its relative frequency among a language's words, or among its n-grams
        of the same length, is at least ``min_frequency``. The cutoff is raised if the model could
        exceed ``MAX_MODEL_ENTRIES``.
        """
        labelled = documents.filter(col("lang").isNotNull())
        labelled = labelled.select("lang", sanitize_text("text").alias("text"))
        partial_counts = map_partitions(
            labelled, _count_features_by_language, _COUNT_SCHEMA
        )
        with stored_steps(documents.sparkSession) as store:
            counts = store(
                partial_counts.groupBy("lang", "gram", "feature").agg(
                    F.sum("n").alias("n")
                )
            )
            totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("total"))
            word_totals = totals.filter(col("gram") == _WHOLE_WORD_GRAM).orderBy(
                desc("total"), "lang"
            )
            languages = [row.lang for row in word_totals.take(MAX_LANGUAGES + 1)]
            if len(languages) > MAX_LANGUAGES:
                raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
            num_tables = len(languages) * (1 + len(_NGRAM_LENGTHS))
            cutoff = max(min_frequency, num_tables / MAX_MODEL_ENTRIES)
            frequency = col("n") / col("total")
            entries = (
                counts.join(broadcast(totals), ["lang", "gram"])
                .filter(frequency >= cutoff)
                .select("feature", "lang", log(frequency).alias("log_frequency"))
                .toArrow()
                .sort_by("feature")
            )
        features = entries["feature"].to_numpy()
        starts = run_starts(features)
        return cls(
            languages,
            features[starts],
            np.append(starts, len(features)),
            pc.index_in(entries["lang"], pa.array(languages, pa.string())).to_numpy(),
            np.float32(
                entries["log_frequency"].to_numpy() - math.log(cutoff / _UNSEEN_PENALTY)
            ),
        )

    def predict(self, texts: pa.Array) -> Columns:
        """Return ``has_letters``, ``lang_pred`` and ``score``; see ``identify_languages``."""
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predicted_ids = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        if len(self.features):
            words = split_unicode_words(texts)
            hashes, word_indices, vocab_ids = _build_vocabulary(words)
            word_scores = self._word_gains(words, hashes, word_indices)
            row_indices = lengths_to_parent_indices(words.counts)
            text_scores = np.array(
                [
                    np.bincount(row_indices, lang_scores[vocab_ids], len(texts))
                    for lang_scores in word_scores.T
                ]
            )
            known_word_counts = np.bincount(
                row_indices, word_scores.any(axis=1)[vocab_ids], len(texts)
            )
            probability = 1 / np.exp(text_scores - text_scores.max(axis=0)).sum(axis=0)
            predicted_ids = np.where(has_letters, text_scores.argmax(axis=0), -1)
            score = (
                has_letters
                * probability
                * known_word_counts
                / np.maximum(words.counts, 1)
            )
        labels = np.array([*self.languages, UNDETERMINED], object)
        return {
            "has_letters": has_letters,
            "lang_pred": labels[predicted_ids],
            "score": score,
        }

    def _word_gains(
        self, words: Words, hashes: np.ndarray, word_indices: np.ndarray
    ) -> np.ndarray:
        """Score each distinct word in each language, backing off to n-grams for unknown words."""
        scores = self._mean_gains(hashes, np.arange(len(hashes)), len(hashes))
        for ngram_length in _NGRAM_LENGTHS:
            unknown_ids = np.flatnonzero(~scores.any(axis=1))
            ngrams, parent_indices = _hash_ngrams(
                *_to_padded_code_points(words, word_indices[unknown_ids]), ngram_length
            )
            scores[unknown_ids] = self._mean_gains(
                ngrams, parent_indices, len(unknown_ids)
            )
        return scores

    def _mean_gains(
        self, features: np.ndarray, parent_indices: np.ndarray, num_words: int
    ) -> np.ndarray:
        """Average the scores of each word's known features per language, or 0 if it has none."""
        feature_ids = np.searchsorted(self.features[:-1], features)
        is_known = self.features[feature_ids] == features
        feature_ids = feature_ids[is_known]
        parent_indices = parent_indices[is_known]
        entry_counts = self.offsets[feature_ids + 1] - self.offsets[feature_ids]
        num_languages = len(self.languages)
        entry_indices = concat_ranges(self.offsets[feature_ids], entry_counts)
        flat_indices = (
            np.repeat(parent_indices, entry_counts) * num_languages
            + self.speakers[entry_indices]
        )
        sums = np.bincount(
            flat_indices, self.gains[entry_indices], num_words * num_languages
        ).reshape(num_words, num_languages)
        return (
            sums
            / np.maximum(np.bincount(parent_indices, minlength=num_words), 1)[:, None]
        )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's most likely language, ``lang_pred``, from its text alone.

    ``score`` is that language's probability times the fraction of words with at least one known
    feature, so it is 0 for an unknown script. Ties go to the language with the most training
    words. A text without letters, or any text if the model is empty, gets ``und`` with score 0.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        return batch_to_columns(batch) | broadcast_model.value.predict(batch["text"])

    # Each slice holds a score per distinct word and language, so shrink it for many languages.
    slice_bytes = min(4 << 20, (64 << 20) // max(1, len(model.languages)))
    return map_texts(
        select_keyed_texts(documents),
        predict_batch,
        _PREDICTION_SCHEMA,
        slice_bytes=slice_bytes,
    )


def _build_vocabulary(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashes, the index of one occurrence of each, and each word's vocab id."""
    hashes, vocab_ids = np.unique(words.hashes().view(np.int64), return_inverse=True)
    word_indices = np.empty(len(hashes), np.int64)
    word_indices[vocab_ids] = np.arange(len(vocab_ids))
    return hashes, word_indices, vocab_ids


def _to_padded_code_points(
    words: Words, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the space-padded code points of the selected words and their parent word indices."""
    sizes = words.ends[word_indices] - words.starts[word_indices] + 2
    data = words.data[concat_ranges(words.starts[word_indices] - 1, sizes)]
    offsets = lengths_to_offsets(sizes)
    data[offsets[:-1]] = data[offsets[1:] - 1] = SPACE
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return code_points, lengths_to_parent_indices(sizes)[data & 0xC0 != 0x80]


def _hash_ngrams(
    code_points: np.ndarray, parent_indices: np.ndarray, ngram_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed character n-grams within padded words and their parent word indices."""
    num_windows = max(0, len(code_points) - ngram_length + 1)
    hashes = np.full(num_windows, ngram_length, np.uint64)
    for offset in range(ngram_length):
        hashes = hashes * GOLDEN_RATIO_64 + code_points[offset : offset + num_windows]
    is_valid = (
        parent_indices[:num_windows] == parent_indices[ngram_length - 1 :]
        if ngram_length > 1
        else code_points != SPACE
    )
    return hashes[is_valid].view(np.int64), parent_indices[:num_windows][is_valid]


def _count_features_by_language(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for batch_slice in slice_batches(
                [batch.filter(pc.equal(batch["lang"], lang))], "text", 4 << 20
            ):
                for ngram_length, features, counts in _count_features(
                    split_unicode_words(batch_slice["text"])
                ):
                    yield {
                        "lang": pa.repeat(lang, len(features)),
                        "gram": np.full(len(features), ngram_length),
                        "feature": features,
                        "n": counts,
                    }


def _count_features(words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    hashes, word_indices, vocab_ids = _build_vocabulary(words)
    word_counts = np.bincount(vocab_ids)
    padded_words = _to_padded_code_points(words, word_indices)
    yield _WHOLE_WORD_GRAM, hashes, word_counts
    for ngram_length in _NGRAM_LENGTHS:
        ngrams, parent_indices = _hash_ngrams(*padded_words, ngram_length)
        ngrams, vocab_ids = np.unique(ngrams, return_inverse=True)
        yield ngram_length, ngrams, np.bincount(
            vocab_ids, word_counts[parent_indices]
        ).astype(np.int64)
