"""Exact deduplication with Grace hashing matches in-memory grouping by full text."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from factfold.llm import exact_dedup
from factfold.llm.exact_dedup import ContentHashTable, find_exact_duplicates
from factfold.operators import skew
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    id_order,
    generate_text,
)


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (
            doc_id,
            min(ids, key=id_order),
            len(ids),
            not rank,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for rank, doc_id in enumerate(sorted(ids, key=id_order))
    )


def run_exact_dedup(documents_df, **options):
    return Counter(
        map(
            tuple,
            find_exact_duplicates(documents_df, **options).drop("row_hash").collect(),
        )
    )


def corpus():
    rng = random.Random(1)
    texts = [generate_text(rng, 12) for _ in range(60)]
    separators = [" ", " ", "  ", "\t\r\n", "\x0b", "\xa0", "\x1c"]
    rows = [
        (i, rng.choice(texts).replace(" ", rng.choice(separators), 1))
        for i in range(200)
    ]
    return [*rows, (200, f" {texts[0]}"), (201, texts[0].upper()), *EDGE_CASE_ROWS]


def test_groups_match_brute_force(spark):
    long_text = generate_text(random.Random(2), 300_000)
    rows = [*corpus(), (300, long_text), (301, long_text), (302, f"{long_text}!")]
    assert run_exact_dedup(create_documents_df(spark, rows)) == brute_force_exact_dedup(
        rows
    )


def test_oversized_buckets_are_partitioned_recursively(spark, monkeypatch):
    levels = []
    original_divide = exact_dedup._GraceHashGrouper._divide

    def divide_spy(self, records, level=0):
        levels.append(level)
        return original_divide(self, records, level)

    monkeypatch.setattr(exact_dedup._GraceHashGrouper, "_divide", divide_spy)
    result = run_exact_dedup(
        create_documents_df(spark, corpus()), bucket_bytes=3_000, max_fan_out=3
    )
    assert result == brute_force_exact_dedup(corpus())
    assert max(levels) >= 2


def test_groups_match_brute_force_with_skewed_key(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_PART_ROWS", 4)
    rows = [*corpus(), *((i, "the same") for i in range(1_000, 1_200))]
    assert run_exact_dedup(
        create_documents_df(spark, rows, partitions=12)
    ) == brute_force_exact_dedup(rows)


def test_hash_table_resolves_collisions():
    table = ContentHashTable()
    contents = [str(n).encode() for n in range(100)]
    assert [table.number(7, content) for content in contents * 2] == list(
        range(100)
    ) * 2


def test_empty_input_returns_no_rows(spark):
    assert not run_exact_dedup(create_documents_df(spark, []))


def test_rejects_fan_out_of_one(spark):
    with pytest.raises(ValueError):
        find_exact_duplicates(create_documents_df(spark, []), max_fan_out=1)
