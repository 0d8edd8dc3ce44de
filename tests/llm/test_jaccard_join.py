"""The parity-sketch join finds the same near-duplicate groups as an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factfold.llm import jaccard_join
from factfold.llm.execution import map_groups
from factfold.llm.jaccard_join import find_near_duplicates
from factfold.llm.parity_sketch import (
    ShingleSets,
    compute_block_keys,
    build_folded_sketches,
    build_shingle_sets,
)
from factfold.llm.ragged import mix64
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    id_order,
    generate_text,
)


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_dedup(rows, width=5, min_percent=80):
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= min_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for i in (merged := groups[a] | groups[b]):
                groups[i] = merged
    return Counter(
        (doc_id, len(shingle_set), min((rows[i][0] for i in group), key=id_order))
        for (doc_id, _), shingle_set, group in zip(rows, shingle_sets, groups)
    )


def run_jaccard_dedup(spark, rows, **options):
    groups_df = find_near_duplicates(create_documents_df(spark, rows), **options)
    return Counter(map(tuple, groups_df.drop("kept", "row_hash").collect()))


def corpus(seed):
    rng = random.Random(seed)
    shared_prefix, texts = generate_text(rng, 60), []
    for num_words in [*range(3, 22), 34, 36, 38, 66, 68, 70, 130, 135, 260, 520, 3_000]:
        text = generate_text(rng, num_words)
        texts += [
            text,
            text.upper(),
            f"{text} {generate_text(rng, num_words // 4)}",
            f"{shared_prefix} {text}",
        ]
        texts += [
            apply_random_edits(rng, text, rng.randint(1, 1 + num_words // 25))
            for _ in range(3)
        ]
    chain_words = generate_text(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 35)])
def test_groups_match_brute_force(spark, width, percent):
    rows = corpus(seed=width)
    result = run_jaccard_dedup(spark, rows, shingle_words=width, min_percent=percent)
    assert result == brute_force_jaccard_dedup(rows, width, percent)


def test_group_spanning_multiple_tiles_matches_brute_force(spark, as_on_large_data):
    rng = random.Random(3)
    text = generate_text(rng, 120)
    variants = [apply_random_edits(rng, text, rng.randint(1, 6)) for _ in range(250)]
    rows = list(
        enumerate(
            variants
            + [apply_random_edits(rng, variant, 2) for variant in variants[:100]]
        )
    )
    assert run_jaccard_dedup(
        spark, rows, tile_shingles=40_000
    ) == brute_force_jaccard_dedup(rows)


def generate_templated_texts(rng, count, suffix_lengths):
    template = generate_text(rng, 104)
    return template, [
        f"{template} {generate_text(rng, rng.choice(suffix_lengths))}"
        for _ in range(count)
    ]


def test_templated_page_groups_match_brute_force(spark):
    rng = random.Random(4)
    template, pages = generate_templated_texts(rng, 250, range(13, 20))
    pages += [
        f"{template} {generate_text(rng, num_words)}" for num_words in (10, 11, 12)
    ]
    pages += [f"{page} {generate_text(rng, 2)}" for page in pages[:40]]
    rows = list(enumerate(pages))
    assert run_jaccard_dedup(
        spark, rows, tile_shingles=20_000
    ) == brute_force_jaccard_dedup(rows)


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    template, pages = generate_templated_texts(random.Random(5), 1_000, range(14, 18))
    row_counts = []

    def map_groups_spy(df, *args):
        row_counts.append(df.count())
        return map_groups(df, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", map_groups_spy)
    # Each page is a near-duplicate of the template itself, but not of any other page.
    groups = run_jaccard_dedup(
        spark, list(enumerate([template, *pages])), tile_shingles=20_000
    )
    assert {component for _, _, component in groups} == {0}
    assert sum(row_counts) < 10 * len(pages)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(104)]
    other_words = [f"v{n}" for n in range(104)]
    rows = list(
        enumerate(map(" ".join, [words, words[:84], other_words, other_words[:83]]))
    )
    assert run_jaccard_dedup(spark, rows) == Counter(
        [(0, 100, 0), (1, 80, 0), (2, 100, 2), (3, 79, 3)]
    )


def test_empty_input_returns_no_rows(spark):
    assert not run_jaccard_dedup(spark, [])


@given(st.lists(st.text("aA \n\x1cé\x00", max_size=40), min_size=1), st.integers(1, 5))
def test_shingle_set_sizes_match_reference(texts, width):
    sizes = build_shingle_sets(pa.array(texts), width).sizes
    assert sizes.tolist() == [len(shingles(text, width)) for text in texts]


@given(
    st.sets(st.integers(0, 200), min_size=1), st.sets(st.integers(0, 200), min_size=1)
)
def test_hamming_distance_never_exceeds_symmetric_difference(left, right):
    left_sketch, right_sketch = build_folded_sketches(
        [mix64(np.array(list(tokens))) for tokens in (left, right)]
    )
    assert np.bitwise_count(left_sketch ^ right_sketch).sum() <= len(left ^ right)


@settings(deadline=None)
@given(st.integers(5, 600), st.sampled_from([0, 40]))
def test_similar_sets_share_block_key_despite_hash_skew(size, shift):
    superset = np.unique(mix64(np.arange(1, size + 1)) >> shift)
    subset = superset[len(superset) // 5 :]
    sizes = np.array([len(superset), len(subset)])
    blocks = compute_block_keys(
        ShingleSets(np.concatenate([superset, subset]), sizes), 80
    )
    retained_keys = set(), set()
    for row, num_droppable, keys in zip(
        blocks.rows, blocks.spare, np.split(blocks.keys, blocks.counts.cumsum())
    ):
        retained_keys[row].update(np.sort(keys)[num_droppable:].tolist())
    assert retained_keys[0] & retained_keys[1]
