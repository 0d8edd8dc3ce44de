"""K-means clustering of players into playing styles, based on their standardized averages."""

import json
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    lit,
    stddev_pop,
    when,
)

from factfold.functions.nulls import all_not_null
from factfold.runtime import files
from factfold.runtime.workspace import (
    cached,
    run_in_parallel,
    materialize,
    new_scratch_path,
)
from factfold.sources.inputs import read_input

METRICS = ("kills", "headshots", "assists", "deaths")
FEATURE_COLUMNS = tuple(f"avg_{metric}" for metric in METRICS)

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


@dataclass(frozen=True)
class StyleModel:
    """Per-feature means and scales, and the cluster centroids in standardized feature space."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    def point(self) -> list[Column]:
        """Return a player's standardized features as column expressions."""
        return [
            (col(c) - mean) / scale
            for c, mean, scale in zip(FEATURE_COLUMNS, self.means, self.scales)
        ]

    def nearest_style(self) -> Column:
        """Return the zero-based index of the centroid nearest to a player."""
        features = self.point()
        squared_distances = array(
            *(
                sum((x - c) * (x - c) for x, c in zip(features, centroid))
                for centroid in self.centres
            )
        )
        return (
            array_position(squared_distances, array_min(squared_distances)) - 1
        ).cast("int")


def compute_player_averages(details: DataFrame) -> DataFrame:
    """Average the four metrics per player, excluding rows where any of them is null."""
    metric_cols = [f"player_total_{metric}" for metric in METRICS]
    return (
        details.filter(all_not_null("player_gamertag", *metric_cols))
        .groupBy("player_gamertag")
        .agg(
            *(
                avg(column).alias(name)
                for column, name in zip(metric_cols, FEATURE_COLUMNS)
            )
        )
    )


def fit_style_model(player_averages: DataFrame, styles: int) -> StyleModel:
    """Fit k-means with up to ``styles`` clusters. Zero-variance features have no effect."""
    means, stddevs = player_averages.agg(
        array(*(coalesce(avg(c), lit(0.0)) for c in FEATURE_COLUMNS)),
        array(*(when(F.min(c) < F.max(c), stddev_pop(c)) for c in FEATURE_COLUMNS)),
    ).first()
    scales = [stddev or 1.0 for stddev in stddevs]
    single_cluster_model = StyleModel(
        means, scales, centres=[[0.0] * len(FEATURE_COLUMNS)]
    )
    if not any(stddevs):
        return single_cluster_model

    features = array_to_vector(array(*single_cluster_model.point())).alias("features")
    # The block solver fails when there are fewer distinct points than clusters.
    estimators = [
        KMeans(k=styles, seed=seed, maxIter=50, tol=0.01, solver="row")
        for seed in _SEEDS
    ]
    with cached(player_averages.select(features)) as training_df:
        models = run_in_parallel(
            player_averages.sparkSession,
            lambda kmeans: kmeans.fit(training_df),
            estimators,
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return StyleModel(
        means,
        scales,
        sorted(centroid.tolist() for centroid in best_model.clusterCenters()),
    )


def player_style_clusters(
    spark: SparkSession, data_dir: str, location: str | None = None, styles: int = 4
) -> DataFrame:
    """Cluster players into styles, numbered by ascending kills, and save the model as JSON."""
    player_averages = materialize(
        compute_player_averages(read_input(spark, data_dir, "match_details"))
    )
    model_dir = files.unique_path(location or new_scratch_path(spark), "style_model")
    files.write_text(
        spark,
        model_dir,
        "model.json",
        json.dumps(asdict(fit_style_model(player_averages, styles))),
    )
    model = StyleModel(**json.loads(files.read_text(spark, f"{model_dir}/model.json")))
    return player_averages.withColumn("style_id", model.nearest_style())
