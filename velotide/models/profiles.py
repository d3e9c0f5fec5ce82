"""Station types, found by clustering how each station fills and drains over a weekday."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.functions.clock import is_weekend
from velotide.functions.status import has_valid_counts
from velotide.session import cached, checkpoint, run_concurrently

_HOURS = 24
_NUM_RESTARTS = 4
_STATIONS_PER_TASK = 20_000


def weekday_profiles(availability: DataFrame) -> DataFrame:
    """For stations measured in all 24 hours: the `mean_fill`, and each hour's fill above it as `profile`."""
    size = F.expr("bigint(available_bikes) + available_docks")
    return (
        availability.filter(
            ~is_weekend("time_interval") & has_valid_counts() & (size > 0)
        )
        .groupBy("station_id", F.hour("time_interval").alias("hour"))
        .agg(F.avg(F.col("available_bikes") / size).alias("fill"))
        .groupBy("station_id")
        .agg(
            F.avg("fill").alias("mean_fill"),
            F.expr("sort_array(collect_list(struct(hour, fill))).fill AS fills"),
        )
        .filter(F.size("fills") == _HOURS)
        .selectExpr(
            "station_id",
            "mean_fill",
            "transform(fills, fill -> fill - mean_fill) AS profile",
        )
    )


def cluster_station_profiles(
    availability: DataFrame, clusters: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Group stations by k-means on their weekday profiles, taking the best of a few seeded starts.

    Returns each station's `cluster` with its `distance` from the cluster's mean profile, and each
    cluster's `stations` and `mean_profile`.
    """
    labelled = _assign_clusters(checkpoint(weekday_profiles(availability)), clusters)
    mean_profile = F.expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in range(_HOURS))}) AS mean_profile"
    )
    means = labelled.groupBy("cluster").agg(
        F.count("*").alias("stations"), mean_profile
    )
    squares = "zip_with(profile, mean_profile, (a, b) -> (a - b) * (a - b))"
    distance = (
        f"sqrt(aggregate({squares}, 0D, (total, square) -> total + square)) AS distance"
    )
    # One mean per cluster.
    members = labelled.join(F.broadcast(means), "cluster")
    return members.selectExpr("station_id", "mean_fill", "cluster", distance), means


def _assign_clusters(profiles: DataFrame, clusters: int) -> DataFrame:
    tasks = math.ceil(profiles.count() / _STATIONS_PER_TASK)
    if tasks == 0:
        return profiles.withColumn("cluster", F.lit(0))
    profiles = profiles.withColumn("features", array_to_vector("profile"))
    # Seeded starts repeat only if the rows are laid out the same way on every run and cluster.
    with cached(
        profiles.repartition(tasks, "station_id").sortWithinPartitions("station_id")
    ) as vectors:
        starts = (
            partial(_fit_kmeans, vectors, clusters, seed)
            for seed in range(_NUM_RESTARTS)
        )
        models = run_concurrently(profiles.sparkSession, *starts)
    # Starts that find the same groups differ in the last digits of their cost. The first of them wins.
    return min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    ).transform(profiles)


def _fit_kmeans(vectors: DataFrame, clusters: int, seed: int) -> KMeansModel:
    # The default block solver fails when there are fewer distinct profiles than clusters.
    return KMeans(
        k=clusters, seed=seed, maxIter=100, solver="row", predictionCol="cluster"
    ).fit(vectors)
