"""Cluster films by their rating distributions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.plans.ratings import SCALE_COLUMNS, rating_counts, valid_ratings
from cinefold.scratch import materialize, snapshot


class RatingDistributionClusters(NamedTuple):
    """Cluster assignments per film, and each cluster's size, mean rating, spread and centroid."""

    films: DataFrame
    centres: DataFrame


def cluster_rating_distributions(
    ratings: DataFrame, n_clusters: int = 5, min_ratings: int = 20, seed: int = 0
) -> RatingDistributionClusters:
    """Run k-means on the films' normalized histograms over the ten rating values.

    A centroid's ``mean_rating`` shows how highly its films are rated, and its ``spread`` (standard
    deviation) shows how polarized the ratings are.
    """
    distributions = snapshot(
        rating_counts(valid_ratings(ratings))
        .withColumn("n_ratings", F.expr(" + ".join(SCALE_COLUMNS)))
        .filter(f"n_ratings >= {min_ratings}")
        .selectExpr(
            "movie_id",
            "n_ratings",
            *(f"{name} / n_ratings AS {name}" for name in SCALE_COLUMNS),
        )
    )
    if distributions.rows:
        features = distributions.data.withColumn(
            "features", array_to_vector(F.array(*SCALE_COLUMNS))
        )
        kmeans = KMeans(
            k=n_clusters, seed=seed, maxIter=100, tol=5e-4, predictionCol="cluster_no"
        )
        films = materialize(kmeans.fit(features).transform(features).drop("features"))
    else:
        films = distributions.data.withColumn("cluster_no", F.lit(0))

    mean_expr = " + ".join(
        f"{rating} * {name}" for name, rating in SCALE_COLUMNS.items()
    )
    variance_expr = " + ".join(
        f"pow({rating} - mean_rating, 2) * {name}"
        for name, rating in SCALE_COLUMNS.items()
    )
    centroids = (
        films.groupBy("cluster_no")
        .agg(
            F.count("*").alias("n_films"),
            *(F.avg(name).alias(name) for name in SCALE_COLUMNS),
        )
        .withColumn("mean_rating", F.expr(mean_expr))
        .selectExpr(
            "cluster_no",
            "n_films",
            "mean_rating",
            f"sqrt({variance_expr}) AS spread",
            *SCALE_COLUMNS,
        )
    )
    return RatingDistributionClusters(
        films.select("movie_id", "n_ratings", "cluster_no"), centroids
    )
