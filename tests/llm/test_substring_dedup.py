"""Compare suffix-array deduplication with a brute-force lookup of every byte window."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from factfold.llm import substring_dedup
from factfold.llm.substring_dedup import remove_repeated_substrings
from factfold.llm.suffix_arrays import (
    IncrementalSuffixIndex,
    find_minimizer_runs,
    windows_per_run,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    id_order,
    generate_text,
)
from tests.support import plain

LOW_ENTROPY_BYTES = st.lists(st.sampled_from(b"\x00\x00\x00\xff"), max_size=60).map(
    bytes
)


def brute_force_substring_dedup(rows, depth=50):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window, result = {}, Counter()
    for doc_id, data in sorted(texts, key=lambda row: id_order(row[0])):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - depth + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + depth], doc_id)
                != doc_id
            ):
                removal_mask[start : start + depth] = b"x" * depth
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        retained_bytes = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        result[doc_id, len(data), spans, retained_bytes] += 1
    return result


def run_substring_dedup(spark, rows, **options):
    result_df = remove_repeated_substrings(create_documents_df(spark, rows), **options)
    return Counter(map(plain, result_df.drop("row_hash").collect()))


def corpus():
    rng = random.Random(1)
    passages = [
        generate_text(rng, rng.randint(5, 60), "é ka ß lo 语 mi") for _ in range(8)
    ]
    texts = [
        f"{generate_text(rng, 20)}{rng.choice(passages)}{generate_text(rng, n % 9)}"
        for n in range(120)
    ]
    texts += [apply_random_edits(rng, text, 2) for text in texts[:30]] + texts[:10]
    single_doc_text = generate_text(rng, 30)
    split_text = generate_text(rng, 30)[:60]
    texts += [
        single_doc_text * 3,
        "a" * 49,
        "a" * 50,
        "a" * 4_000,
        "ab" * 700,
        "ba" * 30,
    ]
    rng.shuffle(texts)
    return [
        *enumerate([*texts, split_text[:30], split_text[30:], split_text]),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize(
    "options", [{}, {"shard_bytes": 2_000, "batch_bytes": 300}, {"min_bytes": 9}]
)
def test_dedup_matches_brute_force(spark, options):
    assert run_substring_dedup(
        spark, corpus(), **options
    ) == brute_force_substring_dedup(corpus(), options.get("min_bytes", 50))


def test_dedup_handles_long_texts_and_high_frequency_passage(spark, as_on_large_data):
    rng = random.Random(2)
    long_text = generate_text(rng, 60_000)
    passage = generate_text(rng, 30)
    rows = [(1, long_text), (0, apply_random_edits(rng, long_text, 40))]
    rows += [
        (doc_id, f"{generate_text(rng, 3)} {passage}") for doc_id in range(2, 1_500)
    ]
    assert run_substring_dedup(spark, rows) == brute_force_substring_dedup(rows)


@pytest.fixture
def shard_sizes(monkeypatch) -> Counter:
    """Record the number of text bytes shuffled to each shard."""
    sizes = Counter()
    map_groups = substring_dedup.map_groups

    def map_groups_spy(runs_df, *args, **kwargs):
        for shard, text in runs_df.select("shard", "text").collect():
            sizes[shard] += len(text or b"")
        return map_groups(runs_df, *args, **kwargs)

    monkeypatch.setattr(substring_dedup, "map_groups", map_groups_spy)
    return sizes


def test_duplicate_passages_add_little_shuffle_overhead(spark, shard_sizes):
    rng = random.Random(3)
    texts = [generate_text(rng, 300) for _ in range(40)] + [generate_text(rng, 3_000)]
    texts += [apply_random_edits(rng, text, 1) for text in texts]
    rows = [
        *enumerate(texts),
        (7, texts[7]),
        (None, texts[8]),
        (None, texts[8]),
        *EDGE_CASE_ROWS,
    ]
    assert run_substring_dedup(spark, rows) == brute_force_substring_dedup(rows)
    assert shard_sizes.total() < 1.1 * sum(map(len, texts))


def test_widely_quoted_document_does_not_skew_shards(spark, shard_sizes):
    source_text = generate_text(random.Random(4), 20_000)
    rows = [
        (0, source_text),
        (1, source_text),
        *(
            (pos, source_text[pos : pos + 60])
            for pos in range(2, len(source_text), 2_000)
        ),
    ]
    assert run_substring_dedup(
        spark, rows, shard_bytes=20_000
    ) == brute_force_substring_dedup(rows)
    assert max(shard_sizes.values()) < 0.2 * shard_sizes.total()


def test_dedup_handles_uneven_passage_frequency_across_partitions(spark):
    rng = random.Random(5)
    passages = [generate_text(rng, 20) for _ in range(30)]
    rare_rows = [*enumerate(passages), *EDGE_CASE_ROWS]
    common_rows = [
        *enumerate(
            (f"{generate_text(rng, 2)} {passage}" for passage in passages * 12), 1_000
        )
    ]
    documents_df = create_documents_df(spark, rare_rows, 2).union(
        create_documents_df(spark, common_rows, 1)
    )
    deduplicated_rows = (
        remove_repeated_substrings(documents_df).drop("row_hash").collect()
    )
    assert Counter(map(plain, deduplicated_rows)) == brute_force_substring_dedup(
        rare_rows + common_rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_dedup_handles_input_without_a_full_window(spark, rows):
    assert run_substring_dedup(spark, rows) == brute_force_substring_dedup(rows)


@given(st.lists(LOW_ENTROPY_BYTES.filter(lambda data: len(data) >= 8), max_size=12))
def test_suffix_index_finds_first_occurrences_and_merges_equal_size_levels(batches):
    index = IncrementalSuffixIndex(8)
    first_offsets = {}
    for batch_count, data in enumerate(batches, 1):
        starts = np.arange(len(data) - 7)
        expected = [
            first_offsets.setdefault(data[pos : pos + 8], len(index) + pos)
            for pos in starts
        ]
        assert index.add(np.frombuffer(data, np.uint8), starts).tolist() == expected
        assert index.level_sizes == [
            size for size in (8, 4, 2, 1) if batch_count & size
        ]


@given(st.lists(LOW_ENTROPY_BYTES, min_size=1, max_size=6), st.integers(8, 33))
def test_runs_cover_each_window_once_and_equal_windows_share_a_key(texts, depth):
    data = b"".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    runs = find_minimizer_runs(
        np.frombuffer(data, np.uint8), offsets, depth, gram=8 * (1 + depth // 20)
    )
    key_by_window, covered_starts = {}, []
    for start, end, key in zip(runs.starts, runs.ends, runs.keys):
        for pos in range(start, end - depth + 1):
            covered_starts.append(pos)
            assert key_by_window.setdefault(data[pos : pos + depth], key) == key
    assert covered_starts == [
        pos for a, b in zip(offsets, offsets[1:]) for pos in range(a, b - depth + 1)
    ]


def test_long_minimizers_are_sparse_and_independent_of_text_offset():
    text = generate_text(random.Random(6), 20_000).encode()
    offsets = np.cumsum([0, len(text), 7, len(text)])
    runs = find_minimizer_runs(
        np.frombuffer(text + b"between" + text, np.uint8), offsets, 50, gram=32
    )
    window_counts = runs.ends - runs.starts - 49
    first_keys, second_keys = np.repeat(runs.keys, window_counts).reshape(
        2, len(text) - 49
    )
    assert np.array_equal(first_keys, second_keys)
    assert 12 < window_counts.mean() == pytest.approx(windows_per_run(50, 32), rel=0.05)
