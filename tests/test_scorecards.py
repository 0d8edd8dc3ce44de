"""Scorecards shuffle the fact tables once and are unaffected by duplicate or incomplete rows."""

import pytest

from factfold.plans.matches.facts import MatchFacts
from factfold.plans.matches.reports import match_scorecards, build_scorecards
from factfold.plans.matches.sql import SCORECARDS
from factfold.sources.inputs import read_input
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    count_shuffle_rows,
    write_inputs,
)

pytestmark = pytest.mark.usefixtures("as_on_large_data")

KILLS = [("m", "a", 3), ("m", "a", 9), ("m", "a", None), ("m", "", None), ("n", "a", 1)]
AWARDS = [
    *(("m", "a", 7, count) for count in (2, None, 5, 5, -1)),
    *(("m", "a", medal, None) for medal in (4, 4, None)),
    ("m", "no details", 7, 1),
    *(("n", "a", 7, count) for count in (None, -2)),
]
MISSING_ID_KEYS = [("m", None), (None, "a"), ("unknown", "a")]


def write_match_inputs(output_dir, copies: int) -> str:
    kills = KILLS + [(*key, 1) for key in MISSING_ID_KEYS]
    awards = AWARDS + [(*key, 7, 1) for key in MISSING_ID_KEYS]
    return write_inputs(
        output_dir,
        played_matches=[
            (match_id, "p", None, None) for match_id in ("m", "n", "unplayed")
        ],
        match_details=[(*row, 0, 0.0, 0, 0) for row in kills],
        medals_matches_players=awards
        + [row for row in AWARDS if row[0] == "m"] * copies,
    )


def cards_of(spark, data_dir: str):
    return build_scorecards(
        MatchFacts.read(spark, data_dir), read_input(spark, data_dir, "maps")
    )


def test_no_fact_row_is_shuffled_twice(spark, typical):
    facts = MatchFacts.read(spark, typical)
    n_rows = facts.details.count() + facts.awards.count() + facts.matches.count()
    assert count_shuffle_rows(cards_of(spark, typical)) <= n_rows


@pytest.mark.parametrize("copies", [0, 5_000])
def test_keeps_max_values_and_drops_rows_with_missing_ids(spark, tmp_path, copies):
    assert collect_sorted_rows(
        match_scorecards(spark, write_match_inputs(tmp_path, copies))
    ) == [
        ("m", "p", None, (("", None, ()), ("a", 9, ((4, None), (7, 5))))),
        ("n", "p", None, (("a", 1, ((7, -2),)),)),
        ("unplayed", "p", None, ()),
    ]


def test_hot_match_duplicates_are_aggregated_before_shuffle(spark, tmp_path):
    data_dir = write_match_inputs(tmp_path, copies=5_000)
    assert count_shuffle_rows(cards_of(spark, data_dir)) < 100
    assert_matches_sql(cards_of(spark, data_dir), SCORECARDS, data_dir)
