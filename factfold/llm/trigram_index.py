"""A trigram index for regular expressions, using only built-in Spark functions (after Cox, 2012).

Each pattern is compiled to a Boolean trigram query that every matching text satisfies. Texts are
indexed in lower case, so one index supports patterns in any case.
"""

import re
from collections.abc import Iterable, Mapping
from itertools import product
from re import _constants as token
from re import _parser as regex_syntax

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode_outer,
    greatest,
    length,
    lit,
    lower,
    sequence,
    substring,
)

from factfold.runtime.workspace import create_small_dataframe

# Disjunctive normal form: an OR of clauses, each an AND of trigrams.
Query = frozenset[frozenset[str]]

MATCH_ALL: Query = frozenset([frozenset()])
_MAX_ALTERNATIVES = 32
_MAX_CLASS_SIZE = 6
_REPEATS = token.MAX_REPEAT, token.MIN_REPEAT, token.POSSESSIVE_REPEAT


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies; ``MATCH_ALL`` if no trigram is required."""
    return _sequence_query(regex_syntax.parse(pattern, re.ASCII))


def build_trigram_postings(texts: DataFrame) -> DataFrame:
    """Build an inverted index of ``row_key, text`` rows: one row per ``trigram`` and ``row_key``.

    Filters on ``trigram`` are pushed below the shuffle, so only the requested postings are built.
    """
    # Cast to binary: byte indexing takes constant time, unlike character indexing.
    lowercased = texts.select("row_key", lower("text").cast("binary").alias("folded"))
    positions = sequence(lit(1), greatest(length("folded") - 2, lit(1)))
    trigram = substring("folded", col("place"), 3).cast("string")
    return (
        lowercased.withColumn("place", explode_outer(positions))
        .select(trigram.alias("trigram"), "row_key")
        .distinct()
    )


def match_queries(postings: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return the names of the matching ``queries`` for each ``row_key`` with at least one match.

    A clause's posting lists are intersected by counting how many of them contain each text.
    """
    terms = [
        (name, clause_id, len(clause), trigram)
        for name, query in queries.items()
        for clause_id, clause in enumerate(query)
        for trigram in clause
    ]
    schema = "name string, clause int, size int, trigram string"
    return (
        postings.filter(col("trigram").isin(sorted({term[-1] for term in terms})))
        .join(
            broadcast(create_small_dataframe(postings.sparkSession, terms, schema)),
            "trigram",
        )
        .groupBy("row_key", "name", "clause", "size")
        .count()
        .filter(col("count") == col("size"))
        .groupBy("row_key")
        .agg(collect_set("name").alias("queries"))
    )


def _sequence_query(nodes: Iterable) -> Query:
    """Expand runs of nodes with few alternatives, and AND their queries with those of the rest."""
    query, literals = MATCH_ALL, {""}
    for node in nodes:
        expansions = _expand_node(node)
        if expansions is None:
            query, literals = _and_queries(
                _and_queries(query, _any_string_query(literals)), _node_query(node)
            ), {""}
        elif len(literals) * len(expansions) > _MAX_ALTERNATIVES:
            query, literals = (
                _and_queries(query, _any_string_query(literals)),
                expansions,
            )
        else:
            literals = {
                prefix + suffix for prefix, suffix in product(literals, expansions)
            }
    return _and_queries(query, _any_string_query(literals))


def _node_query(node: tuple) -> Query:
    opcode, value = node
    if opcode is token.SUBPATTERN:
        return _sequence_query(value[-1])
    if opcode is token.BRANCH:
        return _simplify_clauses(
            clause for branch in value[1] for clause in _sequence_query(branch)
        )
    if opcode in _REPEATS and value[0] > 0:
        return _sequence_query(value[-1])
    return MATCH_ALL


def _expand_node(node: tuple) -> set[str] | None:
    """Return all strings a node can match, lower-cased, or None unless they are few and ASCII."""
    opcode, value = node
    if opcode is token.LITERAL and value < 0x80:
        return {chr(value).lower()}
    if opcode in (token.AT, token.ASSERT, token.ASSERT_NOT):
        return {""}
    if opcode is token.IN:
        return _bounded_union(map(_expand_node, value), _MAX_CLASS_SIZE)
    if opcode is token.SUBPATTERN:
        return _expand_sequence(value[-1])
    if opcode is token.BRANCH:
        return _bounded_union(map(_expand_sequence, value[1]), _MAX_ALTERNATIVES)
    if opcode in _REPEATS and value[:2] == (0, 1):
        return _bounded_union([{""}, _expand_sequence(value[-1])], _MAX_ALTERNATIVES)
    return None


def _expand_sequence(nodes: Iterable) -> set[str] | None:
    literals = {""}
    for expansions in map(_expand_node, nodes):
        if expansions is None or len(literals) * len(expansions) > _MAX_ALTERNATIVES:
            return None
        literals = {prefix + suffix for prefix, suffix in product(literals, expansions)}
    return literals


def _bounded_union(
    alternatives: Iterable[set[str] | None], limit: int
) -> set[str] | None:
    alternatives = list(alternatives)
    if None in alternatives or len(merged := set().union(*alternatives)) > limit:
        return None
    return merged


def _any_string_query(strings: set[str]) -> Query:
    return _simplify_clauses(
        frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings
    )


def _and_queries(left: Query, right: Query) -> Query:
    """AND two queries. Above the clause limit, keep the more selective one: either is implied."""
    if len(left) * len(right) > _MAX_ALTERNATIVES:
        return max(left, right, key=lambda query: min(map(len, query)))
    return _simplify_clauses(a | b for a, b in product(left, right))


def _simplify_clauses(clauses: Iterable[frozenset[str]]) -> Query:
    clauses = set(clauses)
    return frozenset(
        clause for clause in clauses if not any(other < clause for other in clauses)
    )
