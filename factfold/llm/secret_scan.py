"""Secret scanning using only built-in Spark functions.

A trigram index selects the candidate texts for each rule, and the rule's regex runs only on those
candidates. A rule with no required trigrams falls back to a full scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    get,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from factfold.llm.rows import select_keyed_texts, row_key
from factfold.llm.trigram_index import (
    MATCH_ALL,
    match_queries,
    build_trigram_postings,
    build_trigram_query,
)
from factfold.operators.joins import broadcast_enrich
from factfold.runtime.workspace import materialize


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    The pattern must behave the same in Java and Python and must never produce an empty match.
    Matches are leftmost and non-overlapping. Those whose capture ``group`` is shorter than
    ``min_length`` are dropped after matching.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "authorization", r"(?i)authorization: *(?:bearer|basic) +[\w+/.=~-]{16,}"
    ),
    SecretRule("url_password", r"://[^\s/:@]{1,64}:[^\s/:@]{4,128}@"),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,}"),
    SecretRule("gitlab_token", r"glpat-[\w-]{20,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"AIza[\w-]{35}"),
    SecretRule("npm_token", r"npm_[A-Za-z0-9]{36}"),
    SecretRule("pypi_token", r"pypi-[\w-]{50,}"),
    SecretRule("storage_key", r"AccountKey=[A-Za-z0-9+/]{40,}={0,2}"),
)


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES
) -> DataFrame:
    """Return ``spans`` for every document: the ``kind``, ``start`` and ``end`` of each match.

    Positions are zero-based code point offsets, end exclusive. Spans are sorted by start, then by
    rule order; spans from different rules may overlap. Documents with no matches get an empty list.
    """
    texts = select_keyed_texts(documents).select(row_key(), "text")
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    if not rules or len(queries) < len(rules):
        raise ValueError("there must be rules, each with a kind of its own")
    indexed_queries = {
        kind: query for kind, query in queries.items() if query != MATCH_ALL
    }
    texts_to_scan = texts
    if indexed_queries:
        candidates = materialize(
            match_queries(build_trigram_postings(texts), indexed_queries)
        )
        how = "inner" if len(indexed_queries) == len(rules) else "left"
        texts_to_scan = broadcast_enrich(texts, candidates, "row_key", how)

    def is_candidate(rule: SecretRule) -> Column:
        return (
            array_contains("queries", rule.kind)
            if rule.kind in indexed_queries
            else lit(True)
        )

    match_columns = [
        when(
            is_candidate(rule),
            when(col("text").rlike(rule.pattern), _extract_matches(rule)),
        )
        for rule in rules
    ]
    spans = _compute_spans(
        texts_to_scan.select("row_key", array(*match_columns).alias("by_rule")), rules
    )
    return (
        texts.select("row_key")
        .join(materialize(spans), "row_key", "left")
        .select("row_key.*", coalesce("spans", array()).alias("spans"))
    )


def _extract_matches(rule: SecretRule) -> Column:
    """Return each match's ``length``, its ``gap`` from the previous match and a ``counts`` flag.

    ``counts`` is true if the capture group meets the rule's ``min_length``.
    """
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split("text", rule.pattern).alias("before"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, rule.group).alias("value"),
    )
    return transform(
        parts,
        lambda part: struct(
            length(part["before"]).alias("gap"),
            length(part["match"]).alias("length"),
            (length(part["value"]) >= rule.min_length).alias("counts"),
        ),
    )


def _compute_spans(matches_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Convert match lengths and gaps to spans with a running sum, ignoring duplicate rows."""
    cumulative_window = Window.partitionBy("row_key", "rule").orderBy("number")
    kind = get(lit([rule.kind for rule in rules]), "rule").alias("kind")
    start = (col("end") - col("length")).alias("start")
    sortable_span = struct(start, "rule", struct(kind, start, "end").alias("span"))
    return (
        matches_df.select(
            "row_key", posexplode_outer("by_rule").alias("rule", "matches")
        )
        .select("row_key", "rule", posexplode("matches").alias("number", "match"))
        .select("row_key", "rule", "number", "match.*")
        .distinct()
        .withColumn("end", F.sum(col("gap") + col("length")).over(cumulative_window))
        .filter("counts")
        .groupBy("row_key")
        .agg(sort_array(collect_list(sortable_span))["span"].alias("spans"))
    )
