"""Compare range-join URL filtering with a brute-force check of every rule against every URL."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col

from factfold.llm.queries import CRAWL_RULES
from factfold.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.llm.corpora import add_conflicting_columns

# These URLs are synthetic test data.
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "http://",
        "http://com",
        "http://com/",
        "http://.com/",
    ),
    *(
        "HTTP://WWW.Example.COM/en/",
        "http://www.example.com/EN/",
        "http://ÄB.example.com/en/x",
    ),
    *(
        "http://notexample.com/en/",
        "http://example.com:80/en/",
        "http://example.com./en/",
    ),
    *(
        "http://a.net?x=/es/",
        "http://a.net#/es/",
        "http://a.net/es",
        "http://a.net/es/?q#r",
    ),
    *(
        "a?b://www.example.com/en/://x",
        "http://a\n.net/fr/\n",
        "http://a.net/fr/" + "x" * 200_000,
    ),
]


def brute_force_url_filter(page_id, url, rules, default_verdict):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default_verdict, None))
    return page_id, host, path, rule, verdict


def run_url_filter(spark, pages, rules, default_verdict="allow"):
    pages_df = add_conflicting_columns(
        spark.createDataFrame(pages, "page_id bigint, url string")
    )
    result_df = apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULE_SCHEMA), default_verdict
    )
    return Counter(map(tuple, result_df.collect()))


def test_verdicts_match_brute_force_with_many_nested_rules(spark):
    rng = random.Random(1)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "a-b", "é"], k=rng.randint(1, 4)))

    def generate_path():
        return "".join(["/", *rng.choices("/a!😀", k=4)][: rng.randint(0, 5)])

    rules = [
        *CRAWL_RULES,
        *(
            (generate_host(), generate_path(), rng.choice(["allow", "block"]))
            for _ in range(150)
        ),
    ]
    pages = [
        *enumerate(
            [
                *EDGE_CASE_URLS,
                *(f"https://{generate_host()}{generate_path()}" for _ in range(600)),
            ]
        )
    ]
    pages += [
        pages[8],
        pages[8],
        (8, "http://a.b/"),
        (None, "http://a.b/"),
        (None, None),
    ]
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("a", "/", None)]
    expected = Counter(brute_force_url_filter(*page, rules, "block") for page in pages)
    assert run_url_filter(spark, pages, rules + invalid_rules, "block") == expected


def test_handles_empty_pages_or_rules(spark):
    assert not run_url_filter(spark, [], CRAWL_RULES)
    assert list(run_url_filter(spark, [(1, "http://a.com/")], [])) == [
        (1, "a.com", "/", None, "allow")
    ]


def test_heavily_duplicated_row_is_distributed_across_tasks(spark, as_on_large_data):
    pages_df = spark.range(3_000).selectExpr(
        "NULL AS page_id", "'http://a.net/es/' AS url"
    )
    verdicts_df = apply_url_rules(
        pages_df, spark.createDataFrame(CRAWL_RULES, RULE_SCHEMA)
    )
    rows_per_file_df = (
        verdicts_df.filter("verdict = 'block'")
        .groupBy(col("_metadata.file_name"))
        .count()
    )
    row_counts = [row["count"] for row in rows_per_file_df.collect()]
    assert sum(row_counts) == 3_000 and max(row_counts) < 1_500
