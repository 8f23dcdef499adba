"""K-means clustering of tickers by trading behaviour.

K-means is sensitive to initialisation, so multiple runs are fitted together. Each iteration updates
all runs in a single aggregation over all tickers, which returns one row per centroid.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barledger.scratch import materialize

FEATURES = ("mean_move", "up_share", "log_close")
_NUM_RUNS = 24
_MAX_ITERATIONS = 200
# A run has converged when an iteration reduces its inertia by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.01
_CONSTANT_FEATURE_TOLERANCE = 1e-12
# Round aggregates so that summation order across partitions does not affect cluster assignments.
_ROUNDING_DIGITS = 9


def cluster_tickers(
    bars: DataFrame, num_clusters: int = 4, min_bars: int = 60
) -> DataFrame:
    """Return each ticker's features and `cluster`. Distances use standardised features."""
    profiles = bars.groupBy("ticker").agg(
        F.count("*").alias("bars"),
        F.avg(F.abs("move")).alias("mean_move"),
        F.avg((F.col("difference") > 0).cast("double")).alias("up_share"),
        F.avg(F.log("close")).alias("log_close"),
    )
    tickers = materialize(
        profiles.filter(F.col("bars") >= min_bars).drop("bars"), "profiles"
    )
    scaled_features = _standardise_features(tickers)
    if not scaled_features:
        return tickers.withColumn("cluster", F.lit(0))
    points = tickers.withColumn("point", F.array(*scaled_features))
    best_centroids = _fit_centroids(points, _init_centroids(points, num_clusters))
    return _assign_clusters(points, best_centroids[None]).select(
        *tickers.columns, "cluster"
    )


def _standardise_features(tickers: DataFrame) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping constant ones."""
    moments = tickers.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    return [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, moments)
        if stddev and stddev > _CONSTANT_FEATURE_TOLERANCE * abs(mean)
    ]


def _init_centroids(points: DataFrame, num_clusters: int) -> np.ndarray:
    """Initialise each run with k-means++, using hashed exponential keys for weighted sampling."""
    runs = F.explode(F.sequence(F.lit(0), F.lit(_NUM_RUNS - 1)))
    weighted_points = points.select(
        "*", runs.alias("run"), F.lit(1.0).alias("distance")
    )
    centroids = []
    for step in range(num_clusters):
        uniform = (
            F.shiftrightunsigned(F.xxhash64("ticker", "run", F.lit(step)), 11) + 1
        ) / 2**53
        sampling_key = -F.log(uniform) / (
            F.col("distance") + _CONSTANT_FEATURE_TOLERANCE
        )
        samples = (
            weighted_points.groupBy("run")
            .agg(F.min_by("point", sampling_key))
            .collect()
        )
        centroids.append([point for _, point in sorted(samples)])
        weighted_points = _assign_clusters(points, np.stack(centroids, axis=1))
    return np.stack(centroids, axis=1).round(_ROUNDING_DIGITS)


def _fit_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm until all runs converge and return the best run's centroids, sorted."""
    prev_inertia = np.full(_NUM_RUNS, np.inf)
    means = F.array(*(F.avg(F.col("point")[dim]) for dim in range(centroids.shape[2])))
    for _ in range(_MAX_ITERATIONS):
        cluster_stats = (
            _assign_clusters(points, centroids)
            .groupBy("run", "cluster")
            .agg(means, F.sum("distance"))
        )
        inertia = np.zeros(_NUM_RUNS)
        for run, cluster, mean, cluster_inertia in sorted(cluster_stats.collect()):
            centroids[run, cluster] = np.round(mean, _ROUNDING_DIGITS)
            inertia[run] += cluster_inertia
        if (inertia >= (1 - _CONVERGENCE_TOLERANCE) * prev_inertia).all():
            return np.array(sorted(centroids[inertia.argmin()].tolist()))
        prev_inertia = inertia
    raise ArithmeticError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return one row per point and `run`, with the nearest `cluster` and its squared `distance`."""
    centroids_by_run = F.from_json(
        F.lit(json.dumps(centroids.tolist())), "array<array<array<double>>>"
    )
    point = F.col("point")
    dims = range(centroids.shape[2])
    distances = F.transform(
        "centres", lambda centroid: sum((point[i] - centroid[i]) ** 2 for i in dims)
    )
    return (
        points.select("*", F.posexplode(centroids_by_run).alias("run", "centres"))
        .withColumn("distances", distances)
        .withColumn("distance", F.array_min("distances"))
        .withColumn(
            "cluster",
            (F.array_position("distances", F.col("distance")) - 1).cast("int"),
        )
    )
