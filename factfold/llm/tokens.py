"""Batch tokenization with a word-level cache to avoid re-encoding repeated words."""

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from factfold.llm.ragged import (
    binary_array,
    get_bytes_and_offsets,
    run_lengths,
    slice_batches,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_CACHED_BYTES = 32 << 20
_BYTES_PER_CALL = 1 << 14
_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.uint32())})

_BYTES = np.arange(256, dtype=np.uint8)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in _BYTES])
_IS_WHITESPACE = np.array([bytes([byte]).isspace() for byte in _BYTES])
_IS_ASCII_NON_LETTER = (_BYTES < 0x80) & ~_IS_LETTER
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IN_MULTIBYTE_WHITESPACE = np.isin(_BYTES, [0x80, 0x81, 0x9A, 0xC2])


class Encoder:
    """Encodes texts to the tokenizer's ids, without special tokens, truncation or padding.

    A plain byte-level tokenizer never merges across word boundaries, so texts are split into words
    and their token ids are cached. Any other tokenizer receives the full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = _is_plain_byte_level(config)
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._known = pa.table({"word": [], "ids": []}, _CACHE_SCHEMA)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            self._cut_after_words(data, is_boundary)
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary[:-1])
        words = binary_array(data, run_lengths(starts, len(data))).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        id_offsets = ids.offsets.to_numpy()[np.searchsorted(starts, offsets)]
        return ids.values.to_numpy().astype(
            TOKEN_ID_DTYPE, copy=False
        ), id_offsets.astype(np.int64)

    def _cut_after_words(self, data: np.ndarray, is_boundary: np.ndarray) -> None:
        """Mark word boundaries where whitespace begins or an ASCII non-letter follows a letter."""
        is_whitespace = _IS_WHITESPACE[data]
        maybe_whitespace = is_whitespace.copy()
        maybe_whitespace[1:] |= _IN_MULTIBYTE_WHITESPACE[data[:-1]] & (data[1:] >= 0x80)
        is_boundary[1:-1] = (is_whitespace[1:] & ~maybe_whitespace[:-1]) | (
            _IS_LETTER[data[:-1]] & _IS_ASCII_NON_LETTER[data[1:]]
        )
        raw_bytes = data.tobytes()
        for token in self._added:
            start = -1
            while (start := raw_bytes.find(token, start + 1)) >= 0:
                is_boundary[start + 1 : start + len(token)] = False

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words. If the cache is full, evict all other words."""
        cache_hits = self._known.filter(pc.is_in(self._known["word"], words))
        cache_misses = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        batches = slice_batches(
            [pa.record_batch({"word": cache_misses})], "word", _BYTES_PER_CALL
        )
        new_entries = pa.Table.from_batches(
            map(self._tokenise, batches), _CACHE_SCHEMA
        ).combine_chunks()
        retained_entries = (
            self._known if self._known.nbytes < _MAX_CACHED_BYTES else cache_hits
        )
        self._known = pa.concat_tables([retained_entries, new_entries]).combine_chunks()
        entries = pa.concat_tables([cache_hits, new_entries])
        return entries["ids"].take(pc.index_in(words, entries["word"])).combine_chunks()

    def _tokenise(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["word"].cast(pa.string()).to_numpy(zero_copy_only=False)
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return pa.record_batch([batch["word"], ids], schema=_CACHE_SCHEMA)


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return the process-wide encoder, so its word cache is reused across tasks."""
    return Encoder(definition)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    flags = "lstrip", "rstrip", "single_word"
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(token[flag] for token in config["added_tokens"] for flag in flags)
    )
