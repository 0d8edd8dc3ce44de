"""The trigram index causes no false negatives in secret scans. All credentials here are fake."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factfold.llm import secret_scan
from factfold.llm.secret_scan import BASE_RULES, FORMAT_RULES, SecretRule, find_secrets
from factfold.llm.trigram_index import MATCH_ALL, build_trigram_query
from factfold.runtime.workspace import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df
from tests.support import physical_plan, plain

RULES = BASE_RULES + FORMAT_RULES
FRAGMENTS = [
    *(
        "PassWord",
        "token",
        "API_key",
        "apikey",
        "to\N{KELVIN SIGN}en",
        "ſecret",
        "İ",
        "😀",
    ),
    *(
        "=",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "abcd",
        "0123456789abcdef",
        "0123456789abcdef",
    ),
    *(
        "AKIA",
        "EXAMPLE0",
        "ghp_" + "x" * 36,
        "-----BEGIN RSA PRIVATE KEY-----",
        "://me:made-up@",
    ),
]


def brute_force_secret_scan(text, rules=RULES):
    matches = sorted(
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return tuple((kind, start, end) for start, _, kind, end in matches)


def test_spans_match_full_scan_without_python_udfs(spark, monkeypatch, tmp_path):
    rng, plans = random.Random(1), []
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(1_500)
    ]
    texts += ["token=token: abcdefgh", "secret=1234567", "é password=12345678" * 20_000]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, *[(None, "passwd: 12345678")] * 2]
    documents_df = materialize(
        create_documents_df(spark, rows), str(tmp_path / "documents")
    )

    def materialize_spy(df):
        plans.append(physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(secret_scan, "materialize", materialize_spy)
    result = materialize_spy(find_secrets(documents_df).drop("row_hash")).collect()
    assert Counter(map(plain, result)) == Counter(
        (i, brute_force_secret_scan(text)) for i, text in rows
    )
    assert not re.search("Python|Pandas|Arrow|RDD", "".join(plans))


@pytest.mark.parametrize(
    "pattern", ["twice", "[a-z]{9}"], ids=["indexed", "scanned fully"]
)
def test_single_rule_matches_brute_force(spark, pattern):
    rules = [SecretRule("own", pattern)]
    result = (
        find_secrets(create_documents_df(spark, EDGE_CASE_ROWS), rules)
        .drop("row_hash")
        .collect()
    )
    assert Counter(map(plain, result)) == Counter(
        (i, brute_force_secret_scan(text, rules)) for i, text in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    ("pattern", "clauses"),
    [
        ("AKIA[A-Z]+", ["aki kia"]),
        ("(?i)(abc|wxyz)[0-9]+end", ["abc end", "wxy xyz end"]),
        ("ab_?c", ["abc", "ab_ b_c"]),
        ("(abc)*(def)+", ["def"]),
        ("abc|x", [""]),
        ("a[^b]c", [""]),
    ],
)
def test_builds_trigram_query_from_regex(pattern, clauses):
    assert build_trigram_query(pattern) == {
        frozenset(clause.split()) for clause in clauses
    }


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.kind)
@settings(max_examples=15, deadline=None)
@given(data=st.data())
def test_every_rule_match_satisfies_trigram_query(rule, data):
    text = data.draw(st.from_regex(re.compile(rule.pattern, re.ASCII))).lower()
    assert any(
        all(trigram in text for trigram in clause)
        for clause in build_trigram_query(rule.pattern)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(create_documents_df(spark, [])).collect() == []
