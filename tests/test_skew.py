"""Skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, when

from factfold.operators.joins import broadcast_enrich, bucketed_join
from factfold.operators.ranking import add_row_number
from factfold.operators.skew import HotKeys, many_to_many_join, salted_join
from factfold.plans.actors import reports as actor_reports
from factfold.plans.actors import sql as actors_sql
from factfold.plans.games import box_scores
from factfold.plans.games import sql as games_sql
from factfold.plans.matches import facts, pair_weighted, rankings
from factfold.plans.matches import sql as matches_sql
from factfold.plans.web import devices, host_reports, users
from factfold.plans.web import sql as web_sql
from tests.support import assert_matches_sql, physical_plan

pytestmark = pytest.mark.usefixtures("as_on_large_data")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % 500)
    return spark.range(90_000, numPartitions=8).select(key.alias("key"), "id")


@pytest.fixture(scope="module")
def partners(spark):
    """Return the other join input, with two rows per key for most keys in `skewed`."""
    return spark.range(800).select(
        (col("id") % 400).alias("key"), col("id").alias("partner")
    )


def compute_checksum(df) -> tuple:
    return tuple(df.agg(count("*"), F.sum(F.hash(*sorted(df.columns)))).first())


def test_only_frequent_keys_are_detected_as_hot(skewed):
    assert HotKeys.find(skewed, "key").parts == {0: 8, None: 4}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, partners, how):
    salted_df = salted_join(skewed, partners, ["key"], how)
    assert compute_checksum(salted_df) == compute_checksum(
        skewed.join(partners, "key", how)
    )


def test_hot_struct_key_is_salted(skewed, partners):
    left_df, right_df = (
        df.withColumn("key", struct("key")) for df in (skewed, partners)
    )
    salted_df = salted_join(left_df, right_df, ["key"], "left")
    assert compute_checksum(salted_df) == compute_checksum(
        left_df.join(right_df, "key", "left")
    )
    assert "_left_salt" in physical_plan(salted_df)


def test_salted_join_rejects_full_outer_join(skewed, partners):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, partners, ["key"], "full")


def test_three_way_join_handles_hot_key_on_either_side(spark, skewed, partners):
    parent_df = spark.range(450).select(
        col("id").alias("key"), (-col("id")).alias("attribute")
    )
    expected = compute_checksum(skewed.join(parent_df, "key").join(partners, "key"))
    assert (
        compute_checksum(bucketed_join(parent_df, [skewed, partners], "key"))
        == expected
    )
    assert (
        compute_checksum(bucketed_join(parent_df, [partners, skewed], "key"))
        == expected
    )


def test_skew_in_one_column_of_composite_key_does_not_replicate_rows(skewed):
    right_df = skewed.withColumn("figure", col("id") % 7)
    joined_df = many_to_many_join(skewed, right_df, ["key", "id"])
    assert compute_checksum(joined_df) == compute_checksum(
        right_df.filter("key IS NOT NULL")
    )
    assert "Generate" not in physical_plan(joined_df)


def test_hot_key_on_both_sides_produces_each_pair_once(skewed, partners):
    hot_keys = HotKeys("key", {0: 4, 1: 2}), HotKeys("key", {0: 3, 2: 2})
    joined_df = salted_join(skewed, partners, ["key"], "inner", *hot_keys)
    assert compute_checksum(joined_df) == compute_checksum(skewed.join(partners, "key"))


def test_int_and_bigint_join_keys_match(skewed, partners):
    int_key_df = partners.withColumn("key", col("key").cast("int"))
    joined_df = many_to_many_join(skewed, int_key_df, ["key"])
    assert compute_checksum(joined_df) == compute_checksum(skewed.join(partners, "key"))


def test_lookup_is_broadcast_only_below_size_limit(skewed, partners):
    under_limit_df = broadcast_enrich(skewed, partners, "key")
    over_limit_df = broadcast_enrich(skewed, partners, "key", max_bytes=1_000)
    assert "BroadcastHashJoin" in physical_plan(under_limit_df)
    assert "Broadcast" not in physical_plan(over_limit_df)
    assert compute_checksum(under_limit_df) == compute_checksum(over_limit_df)


@pytest.mark.parametrize("within", [[], ["key"]])
def test_range_partitioned_row_number_matches_window_function(
    skewed, configure, within
):
    configure("spark.sql.shuffle.partitions", 12)
    order_by = [desc(col("id") % 7), col("id")]
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*within).orderBy(*order_by))
        .cast("bigint")
    )
    expected = compute_checksum(skewed.withColumn("position", row_number))
    assert compute_checksum(add_row_number(skewed, order_by, within)) == expected


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (actor_reports.credits_with_prior_class, actors_sql.CREDITS_WITH_PRIOR_CLASS),
        (box_scores.game_details_duplicate_report, games_sql.DUPLICATE_ROWS),
        (devices.user_browser_datelist, web_sql.REGISTERED_BROWSER_DAYS),
        (host_reports.host_device_share, web_sql.HOST_DEVICE_SHARE),
        (users.user_sessions, web_sql.SESSIONS),
        (facts.bucketed_match_join, matches_sql.MATCH_GRAIN_JOIN),
        (facts.bucketed_player_join, matches_sql.PLAYER_GRAIN_JOIN),
        (rankings.top_players_per_playlist, matches_sql.BEST_PLAYERS_PER_PLAYLIST),
        (
            pair_weighted.pair_weighted_player_ranking,
            matches_sql.PAIR_WEIGHTED_PLAYER_RANKING,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_results_are_unchanged_when_half_the_keys_are_hot(
    spark, awkward, monkeypatch, job, expected
):
    def mark_alternate_keys_hot(df, column: str, _count: str = "") -> HotKeys:
        keys = df.select(column).distinct().orderBy(column).collect()
        return HotKeys(column, {key: 2 + i % 2 for i, (key,) in enumerate(keys[::2])})

    monkeypatch.setattr(HotKeys, "find", mark_alternate_keys_hot)
    monkeypatch.setattr(HotKeys, "from_counts", mark_alternate_keys_hot)
    assert_matches_sql(job(spark, awkward), expected, awkward)
