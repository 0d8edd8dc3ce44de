"""Decontamination flags quoted and edited benchmark items without flagging clean documents."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from factfold.llm.decontamination import (
    LeakCriteria,
    compute_lcs_lengths,
    find_contamination,
)
from factfold.llm.latent_space import (
    NUM_TERMS,
    Passages,
    randomised_svd,
    sketch_texts,
    tfidf_norms,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)


def leaks(spark, rows, items, **options):
    columns = ["item_id bigint", "text string", "answer string"][
        : len(items[0]) if items else 2
    ]
    benchmark_df = add_conflicting_columns(
        spark.createDataFrame(items, ", ".join(columns))
    )
    result = find_contamination(
        create_documents_df(spark, rows), benchmark_df, **options
    ).collect()
    assert len(result) == len(rows)
    assert all(row.contaminated == bool(row.item_ids) for row in result)
    return {row.doc_id: row.item_ids for row in result if row.contaminated}


@pytest.mark.parametrize(
    "options", [{}, {"block_bytes": 40_000}], ids=["one block", "several"]
)
def test_detects_injected_items_without_false_positives(spark, options):
    rng = random.Random(1)
    items = [
        (item_id, generate_text(rng, rng.randint(12, 60))) for item_id in range(300)
    ]
    transforms = [
        lambda text: text,
        lambda text: text.upper().replace(" ", ",\n"),
        lambda text: apply_random_edits(rng, text, len(text.split()) // 7),
        lambda text: " ".join(text.split()[-24:]),
    ]
    rows = [
        (
            i,
            f"{generate_text(rng, i % 50)} {transforms[i % 4](text)} {generate_text(rng, i % 7 * 20)}",
        )
        for i, text in items
    ]
    rows += [
        (300, f"{generate_text(rng, 100_000)} {items[7][1]} {items[8][1]}"),
        *EDGE_CASE_ROWS,
    ]
    rows += [(doc_id, generate_text(rng, 300)) for doc_id in range(1_000, 1_300)]
    rows += [(2_000, " ".join(sorted(items[0][1].split())))]
    edge_case_items = [
        (400, None),
        (401, ""),
        (402, "one"),
        items[7],
        (403, items[8][1]),
    ]
    expected = {i: [i] for i in range(300)} | {8: [8, 403], 300: [7, 8, 403]}
    assert leaks(spark, rows, items + edge_case_items, **options) == expected


def test_partial_question_match_requires_answer(spark):
    rng = random.Random(2)
    question = [f"q{n}" for n in range(20)]
    partial_match = (
        f"{generate_text(rng, 40)} {' '.join(question[:10])} {generate_text(rng, 10)}"
    )
    rows = [
        (1, f"{partial_match} forty-two"),
        (2, f"{partial_match} forty-three"),
        (3, "forty two"),
    ]
    assert leaks(spark, rows, [(9, " ".join(question), "Forty two")]) == {1: [9]}


def test_cosine_similarity_is_independent_of_doc_ids(spark):
    rng = random.Random(4)
    items = [(item_id, generate_text(rng, 24)) for item_id in range(20)]
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    texts = [
        f"{generate_text(rng, 30)} {text} {generate_text(rng, 30)}" for _, text in items
    ]
    texts += [generate_text(rng, 200) for _ in range(400)]

    def get_cosines(first_id):
        documents_df = create_documents_df(spark, list(enumerate(texts, first_id)))
        contaminated_df = find_contamination(documents_df, benchmark_df).filter(
            "contaminated"
        )
        return dict(contaminated_df.select("item_id", "cosine").collect())

    expected = get_cosines(0)
    assert len(expected) == len(items)
    assert get_cosines(5_000) == pytest.approx(expected, abs=1e-3)


def test_latent_space_includes_every_corpus_passage(spark):
    rng = random.Random(5)
    topics = [[f"{topic}{n}" for n in range(4)] for topic in "abc"]
    texts = [" ".join(rng.choices(rng.choice(topics), k=30)) for _ in range(500)] + [
        "rare",
        "",
    ]
    item_terms, corpus_terms = (
        Passages.of(pa.array(batch), 8).terms for batch in (["a0 b1 item"], texts)
    )
    weights = np.linspace(0, 2, NUM_TERMS, dtype=np.float32)
    term_ids, columns = np.unique(
        np.concatenate([item_terms, corpus_terms]), return_inverse=True
    )
    matrix = (
        np.array([np.bincount(row, minlength=len(term_ids)) for row in columns])
        * weights[term_ids]
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[len(item_terms) :] /= 2
    expected = np.linalg.svd(matrix, full_matrices=False)[2][:14]

    corpus_sketch = (
        sketch_texts(create_documents_df(spark, list(enumerate(texts))), weights, 14, 8)
        / 4
    )
    passages_df = spark.createDataFrame(
        [(row.tobytes(),) for row in item_terms], "terms binary"
    )
    actual = randomised_svd(passages_df, weights, 14, 8, corpus_sketch)[term_ids]
    assert np.abs(expected @ actual) == pytest.approx(np.eye(14), abs=1e-3)


def test_detects_leaks_near_min_cosine_threshold(spark):
    rng = random.Random(6)
    items = [(item_id, generate_text(rng, 24)) for item_id in range(200)]
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    texts = [
        " ".join(text.split()[start : start + 16])
        for _, text in items
        for start in range(9)
    ]
    documents_df = create_documents_df(spark, list(enumerate(texts)), partitions=1)

    def get_cosines(min_cosine):
        result_df = find_contamination(
            documents_df, benchmark_df, LeakCriteria(min_cosine=min_cosine), rank=4
        )
        return dict(
            result_df.filter("contaminated").select("doc_id", "cosine").collect()
        )

    expected = {
        doc_id: cosine for doc_id, cosine in get_cosines(-1).items() if cosine >= 0.9
    }
    assert 0 < len(expected) < len(texts)
    assert get_cosines(0.9) == pytest.approx(expected, abs=1e-4)


def test_handles_empty_inputs(spark):
    assert not leaks(spark, EDGE_CASE_ROWS, [])
    assert not leaks(spark, [], [(1, EDGE_CASE_ROWS[5][1])])


def test_randomised_svd_finds_leading_singular_vectors(spark):
    rng = random.Random(3)
    topics = [[f"{topic}{n}" for n in range(4)] for topic in "abc"]
    texts = [" ".join(rng.choices(rng.choice(topics), k=8)) for _ in range(200)]
    terms = Passages.of(pa.array(texts), 8).terms
    weights = np.linspace(1, 2, NUM_TERMS, dtype=np.float32)
    term_ids, columns = np.unique(terms, return_inverse=True)
    matrix = (
        np.array([np.bincount(row, minlength=len(term_ids)) for row in columns])
        * weights[term_ids]
    )
    assert tfidf_norms(terms, weights) == pytest.approx(np.linalg.norm(matrix, axis=1))

    passages_df = spark.createDataFrame(
        [(row.tobytes(),) for row in terms], "terms binary"
    )
    actual = randomised_svd(passages_df.repartition(3), weights, rank=3, width=8)[
        term_ids
    ]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = np.linalg.eigh(matrix.T @ matrix)[1][:, :-4:-1]
    assert np.abs(expected.T @ actual) == pytest.approx(np.eye(3), abs=1e-3)


@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=12)
)
def test_lcs_length_matches_recursive_definition(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        if left[i] == right[j]:
            return 1 + lcs_length(i + 1, j + 1)
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1))

    assert compute_lcs_lengths(np.array([left]), np.array([right])) == [
        lcs_length(0, 0)
    ]
