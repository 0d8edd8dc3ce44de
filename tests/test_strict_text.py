"""Compare the JSON and CSV parsing expressions with Python's standard library parsers.

The inputs are synthetic and deliberately corrupted.
"""

import csv
import json
import random
from collections import defaultdict
from datetime import date, datetime
from itertools import product

from pyspark.sql.functions import col, transform

from factfold.functions.csv_fields import field_text, split_record
from factfold.functions.dates import parse_timestamp
from factfold.functions.json_dates import parse_datelist, parse_datemap
from tests.awkward_tables import ARCHIVE_TEXTS


def generate_corrupted_texts(texts: list[str], alphabet: str, count: int) -> list[str]:
    rng = random.Random(7)

    def mutate(text: str) -> str:
        start = rng.randrange(len(text) + 1)
        end = start + rng.randrange(2)
        return text[:start] + rng.choice(["", *alphabet]) + text[end:]

    mutated_once = [mutate(rng.choice(texts)) for _ in range(count)]
    return mutated_once + [mutate(text) for text in mutated_once]


def evaluate_expression(spark, expression, texts: list[str]) -> list:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return df.select("text", expression(col("text"))).collect()


def exact_date(value) -> date | None:
    try:
        parsed = date.fromisoformat(value)
    except (TypeError, ValueError):
        return None
    return parsed if parsed.isoformat() == value else None


def expected_datemap(text: str) -> dict:
    try:
        document = json.loads(text, object_pairs_hook=tuple)
    except ValueError:
        return {}
    dates_by_key = defaultdict(set)
    for key, values in (
        document if isinstance(document, tuple) else [("unknown", document)]
    ):
        if isinstance(values, list):
            dates_by_key[key].update(filter(None, map(exact_date, values)))
    return {key: sorted(dates) for key, dates in dates_by_key.items() if dates}


def test_date_parsers_match_reference_on_corrupted_json(spark):
    texts = generate_corrupted_texts(
        [text for text in ARCHIVE_TEXTS if text], "[]{}\",:\\' \t\f/-019ae", 3_000
    )
    for text, datemap in evaluate_expression(spark, parse_datemap, texts):
        assert datemap == expected_datemap(text), text
    for text, dates in evaluate_expression(spark, parse_datelist, texts):
        assert (dates or []) == sorted(
            set().union(*expected_datemap(text).values())
        ), text


def test_oversized_keys_and_skipped_values_do_not_drop_dates(spark):
    key = "k" * 60_000
    values = [
        "9" * 1_200,
        "[" * 1_100 + "]" * 1_100,
        f'{{"{key}": 1}}',
        f"[{'0,' * 99_999}0]",
    ]
    texts = [f'{{"b": {value}, "a": ["2022-09-01"]}}' for value in values]
    texts += [f'["2022-09-01", {value}]' for value in values] + [
        f'{{"{key}": ["2022-09-01"]}}'
    ]
    for _, datemap in evaluate_expression(spark, parse_datemap, texts):
        assert list(datemap.values()) == [[date(2022, 9, 1)]]


def expected_fields(line: str) -> list | None:
    """Return the parsed CSV fields, or None if no valid quoting of them reproduces the line."""
    try:
        fields = next(csv.reader([line], strict=True)) or [""]
    except csv.Error:
        return None
    quoting_variants = [
        [
            '"' + field.replace('"', '""') + '"',
            *([] if set(field) & set('",') else [field]),
        ]
        for field in fields
    ]
    is_valid = line in map(",".join, product(*quoting_variants))
    return [field or None for field in fields] if is_valid else None


def test_csv_parser_matches_reference_on_all_short_records(spark):
    lines = [
        "".join(chars) for length in range(8) for chars in product('", ', repeat=length)
    ]
    results = evaluate_expression(
        spark, lambda line: transform(split_record(line), field_text), lines
    )
    for line, fields in results:
        assert fields == expected_fields(line), line


def test_long_csv_record_is_split_without_truncation(spark):
    line = '"' + 'a""' * 200_000 + '"' + ',"b"' * 50_000
    [(_, valid_fields), (_, unterminated_fields)] = evaluate_expression(
        spark, split_record, [line, line[:-1]]
    )
    assert ",".join(valid_fields) == line and len(valid_fields) == 50_001
    assert unterminated_fields is None


def expected_time(text: str) -> datetime | None:
    try:
        parsed = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return parsed if parsed.isoformat(" ") == text else None


def test_timestamp_parser_matches_reference_on_corrupted_input(spark):
    valid_texts = ["2020-02-29 23:59:59", "2023-03-12 02:30:00", "1000-10-31 20:00:00"]
    for text, timestamp in evaluate_expression(
        spark,
        parse_timestamp,
        generate_corrupted_texts(valid_texts, "0123469 :-T.+\n", 1_000),
    ):
        assert timestamp == expected_time(text), text
