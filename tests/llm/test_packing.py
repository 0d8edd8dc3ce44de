"""Sequence packing preserves every document's token IDs and keeps the padding ratio low."""

import os
import random
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from factfold.llm.cutting_stock import plan_cutting, price_patterns, solve_relaxation
from factfold.llm.packing import DEFAULT_TOKENIZER, assemble_sequences, pack_documents
from factfold.llm.tokens import Encoder
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text

FRAGMENTS = [
    *"ab sS'1.\n\té语😀\xa0\u2003\u3000\x85\x1c\x00",
    "'ll",
    "  ",
    "<|endoftext|>",
    "à",
]


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer_definition())


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    return Encoder(read_tokenizer_definition(request.param)), Tokenizer.from_str(
        read_tokenizer_definition(request.param)
    )


def validate_packing_and_get_padding_ratio(pieces_df, rows, tokenizer, capacity=2048):
    """Assert that pieces are contiguous and each token is packed once; return the padding ratio."""
    sequence_lengths = defaultdict(int)
    actual = Counter()
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and piece.length == len(ids) > 0
        )
        sequence_lengths[piece.sequence_id] += piece.length
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    assert actual == expected
    assert max(sequence_lengths.values()) <= capacity and set(sequence_lengths) == set(
        range(len(sequence_lengths))
    )
    return 1 - sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


def test_packs_every_token_once_with_low_padding(spark, tokenizer):
    rng = random.Random(1)
    rows = [(i, generate_text(rng, int(rng.lognormvariate(5, 1)))) for i in range(500)]
    rows += [
        (500, generate_text(rng, 20_000)),
        (501, " a" * 2_047),
        (502, " a" * 2_048),
        *EDGE_CASE_ROWS,
    ]
    assert (
        validate_packing_and_get_padding_ratio(
            pack_documents(create_documents_df(spark, rows)), rows, tokenizer
        )
        < 0.01
    )


def test_splits_documents_just_over_half_capacity_to_reduce_padding(spark, tokenizer):
    rows = [(doc_id, " a" * 69) for doc_id in range(400)]
    pieces_df = pack_documents(create_documents_df(spark, rows), capacity=128)
    assert (
        validate_packing_and_get_padding_ratio(pieces_df, rows, tokenizer, capacity=128)
        < 0.02
    )
    assert pieces_df.count() == 2 * len(rows)


def test_assembled_sequences_contain_pieces_and_are_right_padded(spark):
    pieces_df = pack_documents(create_documents_df(spark, EDGE_CASE_ROWS), capacity=32)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df, 32, 7).collect()
    }
    for piece in pieces_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
        assert sequence.ids[4 * sequence.length :] == b"\x07\0\0\0" * (
            32 - sequence.length
        )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(create_documents_df(spark, [])).collect() == []


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference_tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_lp_relaxation_reaches_known_optimum():
    widths = np.array([14, 31, 36, 45])
    demands = np.array([211, 395, 610, 97])
    assert solve_relaxation(widths, demands, 100)[1].sum() == pytest.approx(
        452.25, abs=0.1
    )


@given(st.lists(st.floats(-1, 1), min_size=3, max_size=3))
def test_pricing_finds_highest_value_pattern(prices):
    widths = np.array([3, 5, 7])
    prices = np.array(prices)
    feasible_patterns = [
        counts for counts in product(range(7), repeat=3) if 0 < widths @ counts <= 20
    ]
    patterns = price_patterns(widths, prices, 20)
    assert (patterns @ widths).max() <= 20
    assert (patterns @ prices).max() == pytest.approx(
        (feasible_patterns @ prices).max(), abs=1e-6
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2, 50, 10**11]), min_size=1, max_size=40))
def test_cutting_plan_allocates_one_slot_per_piece(counts):
    plan = plan_cutting(np.array([0, *counts]), max_widths=12)
    expected_slots = Counter()
    for length, count in enumerate(counts, 1):
        expected_slots[int(np.searchsorted(plan.widths, length))] += count
    assert Counter(dict(enumerate(plan.repeats @ plan.patterns))) == expected_slots
    assert (plan.patterns @ plan.widths <= len(counts)).all()
