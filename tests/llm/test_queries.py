"""Check corpus queries on the shared tables against SQL, plain Python or held-out labels."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from factfold.llm import queries, sql
from factfold.llm.inputs import CORPUS_SCHEMAS
from tests.llm import test_jaccard_join, test_secret_scan, test_substring_dedup

LICENSE_PHRASES = {
    b"mit license": "mit",
    b"apache license": "apache",
    b"general public license": "gpl",
}


def table(data_dir, name, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def result(query, spark, data_dir, *columns):
    return Counter(map(tuple, query(spark, data_dir).select(*columns or "*").collect()))


@pytest.fixture(scope="module")
def documents(typical):
    return table(typical, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, sql.URL_VERDICTS),
        (queries.exact_duplicate_groups, sql.EXACT_DUPLICATE_GROUPS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql(spark, typical, query, statement):
    with duckdb.connect() as conn:
        for name in CORPUS_SCHEMAS:
            conn.read_parquet(f"{typical}/{name}.parquet").create_view(name)
        assert result(query, spark, typical) == Counter(conn.sql(statement).fetchall())


def test_license_report(spark, typical, documents):
    def build_expected_row(doc_id, text):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
        labels_by_offset = {
            offset: label
            for phrase, label in LICENSE_PHRASES.items()
            for offset in range(len(words))
            if words[offset : offset + phrase.count(b" ") + 1] == phrase.split()
        }
        offset_bounds = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        return (
            doc_id,
            len(words),
            len(labels_by_offset),
            *offset_bounds,
            ",".join(sorted({*labels_by_offset.values()})),
        )

    report = queries.license_report(spark, typical).collect()
    assert {row[:6] for row in report} == {
        build_expected_row(*document) for document in documents
    }
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")} for row in report
    )
    assert all(0 < row.score <= 1 if row.labels else row.score == 0 for row in report)


def test_page_texts_match_article_elements(spark, typical):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = table(typical, "pages", "page_id", "url", "html")
    expected = Counter(
        (i, url, extract_article(page), len(extract_article(page)))
        for i, url, page in pages
    )
    assert result(queries.page_texts, spark, typical) == expected


def test_language_predictions_on_held_out_documents(spark, typical):
    labels = dict(table(typical, "documents", "doc_id", "lang"))
    predictions = queries.language_predictions(spark, typical).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and sum(is_correct) >= 0.99 * len(is_correct)


def test_secret_report(spark, typical, documents):
    def build_expected_row(doc_id, text):
        spans = test_secret_scan.brute_force_secret_scan(
            text, test_secret_scan.BASE_RULES
        )
        kind_counts = Counter(kind for kind, _, _ in spans)
        spans_str = ",".join(":".join(map(str, span)) for span in spans)
        counts = kind_counts["assign"], kind_counts["access"], kind_counts["hex"]
        return (
            doc_id,
            *counts,
            hashlib.sha256(spans_str.encode()).hexdigest(),
            spans_str,
        )

    assert result(queries.secret_report, spark, typical) == Counter(
        build_expected_row(*row) for row in documents
    )


def test_near_duplicate_groups(spark, typical, documents):
    expected = test_jaccard_join.brute_force_jaccard_dedup(documents)
    assert result(queries.near_duplicate_groups, spark, typical) == expected


def test_benchmark_leaks_match_ngram_overlap(spark, typical, documents):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[shift:] for shift in range(10))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(text) for (text,) in table(typical, "benchmark", "text"))
    )
    expected = Counter(
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in documents
    )
    assert (
        result(queries.benchmark_leaks, spark, typical, "doc_id", "contaminated")
        == expected
    )


def test_repeated_passage_removal(spark, typical, documents):
    assert result(queries.repeated_passage_removal, spark, typical) == Counter(
        (
            doc_id,
            size,
            size - len(cleaned_bytes),
            len(spans),
            hashlib.sha256(cleaned_bytes).hexdigest(),
        )
        for doc_id, size, spans, cleaned_bytes in test_substring_dedup.brute_force_substring_dedup(
            documents
        )
    )


def test_packed_pieces_cover_all_documents_with_low_padding(spark, typical, documents):
    pieces = queries.packed_pieces(spark, typical).collect()
    token_counts = {piece.doc_id: piece.doc_tokens for piece in pieces}
    assert len(token_counts) == len(documents)
    assert sum(piece.length for piece in pieces) == sum(token_counts.values())
    assert sum(token_counts.values()) > 0.99 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )
