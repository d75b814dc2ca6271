"""K-means clustering of stocks by volatility and liquidity.

Random initialisation would make the result depend on how the rows are partitioned. The initial
centroids are instead fitted to a histogram of all stocks, whose size is bounded by its grid.
Lloyd's algorithm then needs few iterations over the full dataset.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.defaults import BENCHMARK
from quotemill.errors import ConvergenceError
from quotemill.functions.aggregates import has_multiple_values
from quotemill.operators.returns import (
    is_ordinary_return,
    filter_stocks,
    with_daily_return,
)
from quotemill.runtime import materialize

_FEATURES = {"x": "volatility", "y": "log_volume"}
# Bins per unit of asinh(z). No z-score exceeds sqrt(n), so an axis has a few hundred bins at most.
_GRID = 16
_RESTARTS = 16
_MAX_PASSES = 100
# Convergence tolerance: the maximum fraction of stocks that another iteration would reassign.
_UNSETTLED = 0.005


def risk_features(
    bars: DataFrame, benchmark: str = BENCHMARK, min_returns: int = 20
) -> DataFrame:
    """Compute the volatility of ordinary returns and the log mean volume for each stock.

    Stocks with fewer than ``min_returns`` ordinary returns are dropped.
    """
    ordinary_return = F.when(is_ordinary_return(), F.col("ret"))
    return (
        with_daily_return(filter_stocks(bars, benchmark))
        .groupBy("code")
        .agg(
            F.stddev_pop(ordinary_return).alias("volatility"),
            F.log1p(F.avg(F.greatest("volume", F.lit(0.0)))).alias("log_volume"),
            F.count(ordinary_return).alias("n_returns"),
        )
        .filter(F.col("n_returns") >= min_returns)
        .drop("n_returns")
    )


def risk_clusters(features: DataFrame, k: int = 4) -> DataFrame:
    """Add ``cluster`` to the output of ``risk_features``, using k-means on its z-scores."""
    points = _standardise_features(materialize(features))
    bin_cols = [
        F.floor(F.asinh(axis) * _GRID).alias(f"cell_{axis}") for axis in _FEATURES
    ]
    histogram = sorted(
        points.groupBy(bin_cols).agg(F.avg("x"), F.avg("y"), F.count("*")).collect()
    )
    if not histogram:
        return points.select(*features.columns, F.lit(0).alias("cluster"))
    bins = np.array(histogram)
    centroids = _run_kmeans(points, _init_centroids(bins[:, 2:4], bins[:, 4], k), k)
    return points.select(
        *features.columns, _nearest_centroid(centroids)["cluster"].alias("cluster")
    )


def _standardise_features(features: DataFrame) -> DataFrame:
    """Add the two features as z-scores ``x`` and ``y``. A constant feature has a z-score of 0."""
    moments = features.agg(
        *(
            F.array(F.avg(f), F.when(has_multiple_values(f), F.stddev_pop(f)))
            for f in _FEATURES.values()
        )
    ).first()
    z_scores = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(_FEATURES.values(), moments)
    )
    return features.withColumns(dict(zip(_FEATURES, z_scores)))


def _init_centroids(
    bin_means: np.ndarray, weights: np.ndarray, k: int
) -> list[tuple[float, float]]:
    """Return the centroids of the best of several weighted k-means++ runs on the histogram.

    The centroids are sorted by ascending volatility.
    """
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((bin_means[:, None] - centroids) ** 2).sum(axis=2)

    def fit_once() -> tuple[float, np.ndarray]:
        centroids = np.empty((0, 2))
        sampling_weights = weights
        while len(centroids) < k and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(bin_means, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_MAX_PASSES):
            labels = squared_distances(centroids).argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centroids, previous = (
                member_weights @ bin_means / member_weights.sum(axis=1, keepdims=True),
                centroids,
            )
            if np.array_equal(centroids, previous):
                break
        return weights @ squared_distances(centroids).min(axis=1), centroids

    runs = [fit_once() for _ in range(_RESTARTS)]
    min_cost = min(cost for cost, _ in runs)
    best_centroids = next(
        centroids for cost, centroids in runs if np.isclose(cost, min_cost)
    )
    return sorted(map(tuple, best_centroids.tolist()))


def _nearest_centroid(centroids: list[tuple[float, float]]) -> Column:
    candidates = (
        F.struct(
            F.hypot(F.col("x") - x, F.col("y") - y).alias("distance"),
            F.lit(i).alias("cluster"),
        )
        for i, (x, y) in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))


def _run_kmeans(
    points: DataFrame, centroids: list[tuple[float, float]], k: int
) -> list[tuple[float, float]]:
    """Run Lloyd's algorithm from the given centroids.

    While there are fewer than ``k`` clusters, the stock farthest from its centroid seeds a new one.
    """
    point = F.struct("x", "y")
    for _ in range(_MAX_PASSES):
        assignment = _nearest_centroid(centroids)
        farthest = F.max(F.array(assignment["distance"], "x", "y"))
        cluster_stats = points.groupBy(assignment["cluster"]).agg(
            F.array(F.avg("x"), F.avg("y")).alias("mean"),
            F.when(F.min(point) < F.max(point), farthest).alias("stray"),
        )
        _, means, farthest_points = zip(*sorted(cluster_stats.collect()))
        if len(means) < k and any(farthest_points):
            centroids = [*means, max(filter(None, farthest_points))[1:]]
            continue
        if len(means) == len(centroids):
            is_reassigned = (
                _nearest_centroid(means)["cluster"] != assignment["cluster"]
            ).cast("int")
            if points.agg(F.avg(is_reassigned)).first()[0] <= _UNSETTLED:
                return centroids
        centroids = list(means)
    raise ConvergenceError(f"The clusters did not settle in {_MAX_PASSES} passes.")
