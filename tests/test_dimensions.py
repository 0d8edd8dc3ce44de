"""Tests for cumulative snapshots and SCD Type 2 history: examples, invariants and table loads."""

from decimal import Decimal
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from factfold.operators.cumulative import (
    cumulate_as_of,
    cumulate_history,
    cumulate_step,
)
from factfold.operators.quality import ConstraintError
from factfold.operators.scd import Scd2, expand_versions, scd2_backfill, scd2_increment
from factfold.plans.actors import corrections, dimension
from factfold.plans.actors.model import (
    ACTORS,
    ACTORS_HISTORY,
    CUMULATION,
    build_history_as_of,
    build_yearly_rollup,
)
from factfold.sources.inputs import INPUT_SCHEMAS, read_input
from factfold.sources.tables import Table
from tests.support import collect_sorted_rows

COLOUR_SCD2_SPEC = Scd2(keys=("key",), period="period", tracked=("colour",))


def create_credits_df(spark, *ratings: tuple):
    rows = [
        (actor, actor, "title", year, 1, rating and Decimal(rating), f"film{i}")
        for i, (actor, year, rating) in enumerate(ratings)
    ]
    return spark.createDataFrame(rows, INPUT_SCHEMAS["actor_films"])


def test_history_has_expected_scd2_versions(spark):
    credits_df = create_credits_df(
        spark,
        ("A", 2019, "8.0"),
        ("A", 2019, "8.2"),
        ("A", 2020, "8.0"),
        ("B", 2019, "7.0"),
        ("B", 2020, "6.1"),
        ("B", 2021, "6.0"),
        ("C", 2021, None),
        ("D", 2020, "9.0"),
        ("D", 2021, None),
    )
    history_df = build_history_as_of(build_yearly_rollup(credits_df), 2021).drop(
        "current_year"
    )
    assert set(collect_sorted_rows(history_df)) == {
        ("A", True, "star", 2019, 2019),
        ("A", True, "good", 2020, 2020),
        ("A", False, "good", 2021, 2021),
        ("B", True, "average", 2019, 2020),
        ("B", True, "bad", 2021, 2021),
        ("C", True, None, 2021, 2021),
        ("D", True, "star", 2020, 2021),
    }


def test_mean_rating_just_above_threshold_gets_higher_class(spark):
    rating = when(col("id") == 0, 8.1).otherwise(8.0).cast("decimal(3,1)")
    constants = {
        "actorid": "A",
        "actor": "A",
        "film": "title",
        "year": 2021,
        "votes": 1,
    }
    credits_df = spark.range(100_000).withColumns(
        {"rating": rating, "filmid": col("id")}
        | {k: lit(v) for k, v in constants.items()}
    )
    assert collect_sorted_rows(
        build_yearly_rollup(credits_df).select("quality_class")
    ) == [("star",)]


def test_incremental_backfill_and_as_of_snapshots_match(spark, awkward):
    rollup_df = build_yearly_rollup(read_input(spark, awkward, "actor_films"))
    snapshots_df = cumulate_history(rollup_df, CUMULATION, 2022)
    for year in (1999, 2000, 2019, 2022):
        expected = collect_sorted_rows(snapshots_df.filter(col("current_year") == year))
        assert expected
        assert (
            collect_sorted_rows(
                cumulate_step(snapshots_df, rollup_df, CUMULATION, year)
            )
            == expected
        )
        assert (
            collect_sorted_rows(cumulate_as_of(rollup_df, CUMULATION, year)) == expected
        )


def expected_versions(colours: dict) -> set[tuple]:
    indexed_items = enumerate(sorted(colours.items(), key=lambda item: item[0]))
    rows = [
        (key, colour, period - i, period)
        for i, ((key, period), colour) in indexed_items
    ]
    runs = [list(run) for _, run in groupby(rows, key=lambda row: row[:3])]
    return {(*run[0][:2], run[0][3], run[-1][3]) for run in runs}


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.dictionaries(
        st.tuples(st.integers(0, 12), st.integers(1, 5)),
        st.sampled_from([None, "red"]),
        min_size=30,
    )
)
def test_scd2_increment_matches_backfill_with_gaps_and_nulls(spark, colours):
    rows = [(*key_and_period, colour) for key_and_period, colour in colours.items()]
    snapshots_df = spark.createDataFrame(rows, "key int, period int, colour string")
    history_df = scd2_backfill(snapshots_df, COLOUR_SCD2_SPEC)
    prior_history_df = scd2_backfill(
        snapshots_df.filter("period < 5"), COLOUR_SCD2_SPEC
    )

    assert set(collect_sorted_rows(history_df)) == expected_versions(colours)
    assert collect_sorted_rows(
        scd2_increment(prior_history_df, snapshots_df, COLOUR_SCD2_SPEC, 5)
    ) == collect_sorted_rows(history_df)
    expanded_df = expand_versions(history_df, COLOUR_SCD2_SPEC).select(
        *snapshots_df.columns
    )
    assert collect_sorted_rows(expanded_df) == collect_sorted_rows(snapshots_df)


def test_yearly_load_is_idempotent_and_preserves_prior_partition(
    spark, awkward, location
):
    first_run_rows = collect_sorted_rows(
        dimension.actors_yearly_load(spark, awkward, location)
    )
    actors_table = Table(spark, location, ACTORS)
    prior_year_files = actors_table.read([2020]).inputFiles()

    assert (
        collect_sorted_rows(dimension.actors_yearly_load(spark, awkward, location))
        == first_run_rows
    )
    assert actors_table.read([2020]).inputFiles() == prior_year_files


def test_snapshot_load_requires_prior_year(spark, location):
    actors_table = Table(spark, location, ACTORS).create()
    with pytest.raises(LookupError, match="2020"):
        dimension.load_snapshot(
            actors_table, create_credits_df(spark, ("A", 2021, "7.0")), 2021
        )


def test_snapshot_with_null_key_is_rejected(spark, location):
    actors_table = Table(spark, location, ACTORS).create()
    with pytest.raises(ConstraintError, match="null_key"):
        dimension.seed_snapshot(
            actors_table, create_credits_df(spark, (None, 2021, "7.0")), 2021
        )
    assert not actors_table.is_loaded(2021)


def test_catch_up_resumes_from_first_pending_load(spark, awkward, location):
    credits_df = read_input(spark, awkward, "actor_films")
    assert dimension.load_pending_years(credits_df, location, 2019, 2020, max_loads=3)[
        -1
    ] == ("actors", 2020)
    assert dimension.load_pending_years(credits_df, location, 2019, 2020) == [
        ("actors_history_scd", 2020)
    ]
    assert dimension.load_pending_years(credits_df, location, 2019, 2020) == []


def test_increment_preserves_prior_history_and_backfill_overwrites_it(
    spark, awkward, location
):
    history_table = Table(spark, location, ACTORS_HISTORY)
    incremental_rows = collect_sorted_rows(
        dimension.actors_scd_increment(spark, awkward, location)
    )
    assert (
        collect_sorted_rows(dimension.actors_scd_increment(spark, awkward, location))
        == incremental_rows
    )
    assert history_table.is_loaded(2020)

    backfill_rows = dimension.actors_scd_backfill(spark, awkward, location).collect()
    assert backfill_rows == sorted(
        backfill_rows, key=lambda row: (row.actorid, row.start_date)
    )
    assert collect_sorted_rows(history_table.read()) == incremental_rows


def test_restatement_is_idempotent(spark, awkward, location):
    assert collect_sorted_rows(
        corrections.actors_scd_restatement(spark, awkward, location)
    )
    assert not collect_sorted_rows(
        corrections.actors_scd_restatement(spark, awkward, location)
    )

    updates_df = read_input(spark, awkward, "actor_film_updates")
    null_key_df = updates_df.filter("actorid IS NULL OR filmid IS NULL")
    quarantine_table = Table(spark, location, corrections.UPDATES_QUARANTINE)
    assert (
        collect_sorted_rows(quarantine_table.read())
        == collect_sorted_rows(null_key_df)
        != []
    )
