"""Similarity search and role clustering on player profiles (per-game means of the four metrics)."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, struct

from courtledger.operators.neighbors import find_nearest_neighbors
from courtledger.reports.players import player_games
from courtledger.schemas import METRICS
from courtledger.session import run_concurrently
from courtledger.workspace import materialize

MEAN_COLUMNS = [f"avg_{metric}" for metric in METRICS]


def build_player_profiles(stats: DataFrame, min_games: int = 10) -> DataFrame:
    """Average the stat lines with all four metrics, for players with at least `min_games` of them.

    `vector` holds the means as z-scores across all profiles; a constant feature maps to 0.
    """
    profiles = materialize(
        player_games(stats, having=METRICS)
        .groupBy("player_id")
        .agg(
            F.count("*").alias("games"),
            *[
                avg(metric).alias(column)
                for metric, column in zip(METRICS, MEAN_COLUMNS)
            ],
        )
        .filter(col("games") >= min_games)
    )
    feature_stats = profiles.agg(
        *[
            struct(
                avg(column), stddev_pop(column), F.min(column) < F.max(column)
            ).alias(column)
            for column in MEAN_COLUMNS
        ]
    ).first()

    def standardize(column: str) -> Column:
        mean, stddev, has_variance = feature_stats[column]
        return (col(column) - mean) / stddev if has_variance else lit(0.0)

    return profiles.withColumn("vector", array(*map(standardize, MEAN_COLUMNS)))


def find_similar_players(profiles: DataFrame, count: int = 5) -> DataFrame:
    """Find each player's `count` exact nearest neighbors by standardized profile."""
    points = profiles.select(col("player_id").alias("id"), "vector")
    return find_nearest_neighbors(points, len(MEAN_COLUMNS), count).withColumnRenamed(
        "id", "player_id"
    )


def cluster_player_roles(
    profiles: DataFrame, count: int = 5, num_runs: int = 4
) -> DataFrame:
    """Assign each profile a zero-based `role_id` using k-means.

    K-means can converge to a poor local optimum, so it runs with several seeds and the lowest-cost
    model is kept. If all profiles are identical, they share one role.
    """
    profile_cols = profiles.drop("vector").columns
    if not profiles.agg(F.min("vector") < F.max("vector")).first()[0]:
        return profiles.select(*profile_cols, lit(0).alias("role_id"))
    features_df = profiles.withColumn("features", array_to_vector("vector"))

    def fit(seed: int) -> KMeansModel:
        k_means = KMeans(
            k=count, seed=seed, maxIter=100, tol=0.005, predictionCol="role_id"
        )
        return k_means.fit(features_df)

    models = run_concurrently(
        profiles.sparkSession, [partial(fit, seed) for seed in range(num_runs)]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(*profile_cols, "role_id")
