"""Logistic regression that uses a month of activity to predict whether a user returns next month."""

import calendar
import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    datediff,
    exists,
    lit,
    log,
    log1p,
    size,
    sqrt,
    transform,
)

from factfold.plans.web.users import build_user_datelists
from factfold.runtime.files import unique_path
from factfold.runtime.workspace import materialize, new_scratch_path
from factfold.sources.inputs import read_input

logger = logging.getLogger(__name__)


def build_return_features(
    datelists: DataFrame, as_of: date, lookback_days: int, horizon_days: int
) -> DataFrame:
    """Build one feature row per user active in the ``lookback_days`` ending on ``as_of``.

    Features use only the lookback window. The ``returned`` label indicates activity in the
    following ``horizon_days``.
    """
    days_ago = transform("dates", lambda day: datediff(lit(as_of), day))
    active_users = (
        datelists.withColumn("ages", days_ago)
        .select(
            "user_id",
            F.filter("ages", lambda offset: offset.between(0, lookback_days - 1)).alias(
                "past"
            ),
            exists("ages", lambda offset: offset.between(-horizon_days, -1)).alias(
                "returned"
            ),
        )
        .filter(size("past") > 0)
    )

    def count_recent_active_days(window_days: int) -> Column:
        return size(F.filter("past", lambda offset: offset < window_days))

    days_since_active = array_min("past")
    active_days = size("past")
    features = array(
        log(active_days),
        log1p(count_recent_active_days(7)),
        sqrt(days_since_active),
        # Interaction term: inactivity is a stronger signal for frequent visitors than for rare ones.
        sqrt(days_since_active) * log(active_days),
        sqrt(array_max("past")),
    )
    return active_users.select(
        "user_id",
        active_days.alias("active_days"),
        "returned",
        array_to_vector(features).alias("features"),
    )


def train_return_model(training_df: DataFrame, model_path: str) -> None:
    """Fit the model and save it to ``model_path``, which must not already exist."""
    labelled_df = training_df.select(
        "features", col("returned").cast("double").alias("label")
    )
    estimator = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=30, tol=1e-4
    )
    estimator.fit(labelled_df).save(model_path)


def predict_returns(scoring_df: DataFrame, model_path: str) -> DataFrame:
    """Score users with the saved model, adding the ``probability`` that each one returns."""
    predictions = LogisticRegressionModel.load(model_path).transform(scoring_df)
    return predictions.withColumn("probability", vector_to_array("probability")[1])


def user_return_model(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    month: date = date(2023, 1, 1),
) -> DataFrame:
    """Compute the next-month return probability and actual outcome for each user active in ``month``.

    The model is trained on the latest window of the same length whose labels are known by the end
    of the month. If there is no training data, every probability defaults to 0.5.
    """
    month_length = calendar.monthrange(month.year, month.month)[1]
    month_end = month.replace(day=month_length)
    next_month = month_end + timedelta(days=1)
    horizon_days = calendar.monthrange(next_month.year, next_month.month)[1]

    datelists = materialize(
        build_user_datelists(read_input(spark, data_dir, "web_events"))
    )
    training_df = build_return_features(
        datelists, month_end - timedelta(days=horizon_days), month_length, horizon_days
    )
    scoring_df = build_return_features(datelists, month_end, month_length, horizon_days)
    if training_df.isEmpty():
        logger.warning("no earlier activity to learn from; giving every user even odds")
        predictions = scoring_df.withColumn("probability", lit(0.5))
    else:
        model_path = unique_path(location or new_scratch_path(spark), "return_model")
        train_return_model(training_df, model_path)
        predictions = predict_returns(scoring_df, model_path)
    active_days = col("active_days").alias(
        f"{calendar.Month(month.month).name.lower()}_days"
    )
    return predictions.select("user_id", active_days, "returned", "probability")
