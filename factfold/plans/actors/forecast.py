"""Forecast the average rating of an actor's next films by regression on their past ratings."""

import logging

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit

from factfold.plans.actors.model import CURRENT_YEAR
from factfold.runtime.files import unique_path
from factfold.runtime.workspace import materialize, new_scratch_path
from factfold.sources.inputs import read_input

logger = logging.getLogger(__name__)

# Prior strengths: film counts at which an actor's mean and the global mean get equal weight. The
# regression learns how much to use each.
_SHRINKAGE_FILMS = (1, 4)
_RECENT_YEARS = 5


def build_rating_features(credits: DataFrame, end_year: int) -> DataFrame:
    """Build features for each actor and rated year after their first, using prior years only."""
    yearly_totals = (
        credits.filter((col("year") <= end_year) & col("rating").isNotNull())
        .groupBy("actorid", "year")
        .agg(F.sum("rating").alias("ratings"), count("*").alias("films"))
    )
    actor_window = Window.partitionBy("actorid").orderBy("year")

    def sum_prior_years(
        column: str, start_offset: int = Window.unboundedPreceding
    ) -> Column:
        return (
            F.sum(column)
            .over(actor_window.rangeBetween(start_offset, -1))
            .cast("double")
        )

    rating_stats = yearly_totals.select(
        "actorid",
        "year",
        (sum_prior_years("ratings") / sum_prior_years("films")).alias("past_rating"),
        (col("ratings").cast("double") / col("films")).alias("actual_rating"),
        sum_prior_years("films").alias("past_films"),
        sum_prior_years("ratings", -_RECENT_YEARS).alias("recent_ratings"),
        sum_prior_years("films", -_RECENT_YEARS).alias("recent_films"),
    ).filter(col("past_rating").isNotNull())

    past_rating = col("past_rating")
    recent_films = col("recent_films")
    shrinkage = [prior / (col("past_films") + prior) for prior in _SHRINKAGE_FILMS]
    trend = (col("recent_ratings") - past_rating * recent_films) / (
        recent_films + _SHRINKAGE_FILMS[-1]
    )
    features = array(
        *shrinkage,
        *(past_rating * factor for factor in shrinkage),
        coalesce(trend, lit(0.0))
    )
    return rating_stats.select(
        "actorid",
        "year",
        "past_rating",
        "actual_rating",
        (col("actual_rating") - past_rating).alias("change"),
        array_to_vector(features).alias("features"),
    )


def train_rating_model(train_df: DataFrame, model_path: str) -> None:
    """Fit a ridge regression on the change from the past mean and save it to a new path."""
    LinearRegression(labelCol="change", regParam=1e-4, solver="normal").fit(
        train_df
    ).save(model_path)


def predict_ratings(features_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_rating`` using the saved model."""
    predictions = LinearRegressionModel.load(model_path).transform(features_df)
    return predictions.withColumn(
        "predicted_rating", col("past_rating") + col("prediction")
    )


def actor_rating_forecast(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Predict each returning actor's mean rating in ``year`` with a model trained on prior years.

    Falls back to the actor's past mean if there is no training data.
    """
    features_df = materialize(
        build_rating_features(read_input(spark, data_dir, "actor_films"), year)
    )
    train_df = features_df.filter(col("year") < year)
    scoring_df = features_df.filter(col("year") == year)
    if train_df.isEmpty():
        logger.warning(
            "no earlier year to learn from; forecasting each actor's past mean"
        )
        forecast = scoring_df.withColumn("predicted_rating", col("past_rating"))
    else:
        model_path = unique_path(location or new_scratch_path(spark), "rating_model")
        train_rating_model(train_df, model_path)
        forecast = predict_ratings(scoring_df, model_path)
    return forecast.select(
        "actorid", "past_rating", "actual_rating", "predicted_rating"
    )
