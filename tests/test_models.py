"""ML jobs beat their baselines on held-out data and do not leak future data into predictions."""

from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest

from factfold.plans.actors.forecast import actor_rating_forecast
from factfold.plans.matches.styles import FEATURE_COLUMNS, player_style_clusters
from factfold.plans.web.return_model import user_return_model
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    get_shared_data_dir,
    write_inputs,
)

SCALES = ["sf0.01", "sf0.1"]

RETURNING_ACTORS = """
    SELECT actorid, avg(rating) FILTER (year < 2021) AS past_rating,
           avg(rating) FILTER (year = 2021) AS actual_rating
    FROM actor_films GROUP BY actorid HAVING past_rating + actual_rating IS NOT NULL"""
JANUARY_USERS = """
    SELECT user_id,
           (count(DISTINCT event_time::DATE) FILTER (month = '2023-01'))::INT AS january_days,
           bool_or(month = '2023-02') AS returned
    FROM (SELECT *, strftime(event_time, '%Y-%m') AS month FROM web_events)
    WHERE user_id IS NOT NULL GROUP BY user_id HAVING january_days > 0"""
PLAYER_AVERAGES = """
    SELECT player_gamertag, avg(player_total_kills) AS avg_kills,
           avg(player_total_headshots) AS avg_headshots, avg(player_total_assists) AS avg_assists,
           avg(player_total_deaths) AS avg_deaths
    FROM match_details WHERE COLUMNS('gamertag|kills|headshots|assists|deaths') IS NOT NULL
    GROUP BY ALL"""


def mean_squared_error(errors) -> float:
    return float(np.mean(np.square(errors)))


def compute_roc_auc(scores, labels) -> float:
    n_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2
    return u_statistic / (n_positives * (~labels).sum())


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize(
    ("job", "learned", "facts"),
    [
        (actor_rating_forecast, "predicted_rating", RETURNING_ACTORS),
        (user_return_model, "probability", JANUARY_USERS),
        (player_style_clusters, "style_id", PLAYER_AVERAGES),
    ],
    ids=["forecast", "returns", "styles"],
)
def test_aggregates_match_sql_and_predictions_are_finite(
    spark, request, tables, job, learned, facts
):
    data_dir = request.getfixturevalue(tables)
    result_df = job(spark, data_dir)
    assert_matches_sql(result_df.drop(learned), facts, data_dir)
    assert np.isfinite(
        [value for (value,) in collect_sorted_rows(result_df.select(learned))]
    ).all()


@pytest.mark.parametrize("scale", SCALES)
def test_rating_forecast_meets_past_mean_and_constant_baselines(spark, scale):
    actors = actor_rating_forecast(spark, get_shared_data_dir(scale)).toPandas()
    mse = mean_squared_error(actors.predicted_rating - actors.actual_rating)
    assert mse <= 1.05**2 * mean_squared_error(
        actors.past_rating - actors.actual_rating
    )
    assert mse < actors.actual_rating.var(ddof=0)


@pytest.mark.parametrize("scale", SCALES)
def test_return_model_beats_day_count_and_base_rate_baselines(spark, scale):
    users = user_return_model(spark, get_shared_data_dir(scale)).toPandas()
    baseline_auc = compute_roc_auc(users.january_days, users.returned)
    assert compute_roc_auc(users.probability, users.returned) >= baseline_auc
    assert mean_squared_error(users.probability - users.returned) < users.returned.var(
        ddof=0
    )


def test_predictions_have_no_target_leakage(spark, awkward, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    tables["actor_films"] = [
        (*row[:5], row[5] - 5 if row[5] and (row[3] or 0) >= 2021 else row[5], row[6])
        for row in tables["actor_films"]
    ]
    tables["web_events"] = [
        h for h in tables["web_events"] if h[5] and h[5] < datetime(2023, 2, 1)
    ]
    altered_labels_dir = write_inputs(tmp_path, **tables)

    for job in (actor_rating_forecast, user_return_model):
        original_rows, altered_rows = collect_sorted_rows(
            job(spark, awkward)
        ), collect_sorted_rows(job(spark, altered_labels_dir))
        assert [row[2] for row in original_rows] != [row[2] for row in altered_rows]
        assert [row[3] for row in original_rows] == pytest.approx(
            [row[3] for row in altered_rows]
        )


@pytest.mark.parametrize("scale", SCALES)
def test_style_clusters_are_compact_and_converged(spark, scale):
    players = player_style_clusters(spark, get_shared_data_dir(scale)).toPandas()
    features = players[list(FEATURE_COLUMNS)].to_numpy()
    labels = players.style_id.to_numpy()
    standardized = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}

    centroids = np.array(
        [standardized[labels == label].mean(axis=0) for label in range(4)]
    )
    squared_distances = np.square(standardized[:, None] - centroids).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        np.square(standardized - centroids[labels]).sum()
        <= 0.55 * np.square(standardized).sum()
    )


def test_identical_players_share_one_cluster(spark, tmp_path):
    details = [("match", player, 1, 1, 1.0, 1, 1) for player in "abc"]
    players_df = player_style_clusters(
        spark, write_inputs(tmp_path, match_details=details)
    )
    assert collect_sorted_rows(players_df.select("style_id")) == [(0,)] * 3


def test_two_distinct_feature_vectors_form_two_clusters(spark, tmp_path):
    details = [
        ("match", player, kills, 1, 1.0, 1, 1)
        for player, kills in zip("abc", (1, 1, 9))
    ]
    players_df = player_style_clusters(
        spark, write_inputs(tmp_path, match_details=details)
    )
    assert collect_sorted_rows(players_df.select("player_gamertag", "style_id")) == [
        ("a", 0),
        ("b", 0),
        ("c", 1),
    ]


def test_models_handle_single_training_example(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        actor_films=[
            ("A", "a", "t", y, 1, Decimal(y - 2015), str(y)) for y in (2019, 2020, 2021)
        ],
        web_events=[
            (1, 1, "b", "h", "/", datetime(2023, 1, day), None) for day in (1, 20)
        ],
    )
    assert collect_sorted_rows(actor_rating_forecast(spark, data_dir)) == [
        ("a", 4.5, 6.0, 5.5)
    ]
    assert collect_sorted_rows(user_return_model(spark, data_dir)) == [
        (1, 2, False, 1.0)
    ]
