"""K-means clustering of windows into operating regimes by latency and throughput.

Centroids are initialized from equal-frequency latency bins rather than random points. This makes
the result deterministic and never worse than the initial binning. Each iteration is one aggregation
that returns a row per regime.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    greatest,
    least,
    lit,
    log1p,
    max_by,
    struct,
)

from streamgauge.operators.ordered import key_total, with_running_aggregates, sum_before
from streamgauge.operators.result_logs import materialize_log_windows


class Centroid(NamedTuple):
    """A cluster centroid. Centroids sort by latency (``y``) first."""

    y: float
    x: float


def cluster_windows(
    lines: DataFrame,
    num_regimes: int = 3,
    tolerance: float = 0.005,
    max_iterations: int = 1000,
) -> DataFrame:
    """Assign a regime and its centroid to each window, clustering across all logs.

    The features are ``x = ln(1 + throughput)`` and ``y = ln(1 + latency)``. Regimes are numbered in
    ascending order of latency.
    """
    points = materialize_log_windows(
        lines, log1p("throughput").alias("x"), log1p("avg_latency").alias("y")
    )
    centroids = _initialize_centroids(points, num_regimes)
    for _ in range(max_iterations):
        new_centroids, converged = _update_centroids(
            points, centroids, num_regimes, tolerance
        )
        if converged:
            return points.withColumn("nearest", _nearest_centroid(centroids)).select(
                *points.columns,
                "nearest.regime",
                "nearest.centre_x",
                "nearest.centre_y",
            )
        centroids = new_centroids
    raise ArithmeticError(f"the regimes did not settle in {max_iterations} iterations")


def _initialize_centroids(points: DataFrame, num_bins: int) -> list[Centroid]:
    """Return the means of equal-frequency latency bins. Duplicate points are ranked together."""
    point_counts = points.groupBy("y", "x").count()
    ranked = with_running_aggregates(
        point_counts, [], ["y", "x"], below=sum_before("count"), size=key_total("count")
    )
    start_rank = col("below")
    bin_size = col("size") / num_bins

    def bin_mean(bin_index: int) -> Column:
        end_rank = least(start_rank + col("count"), bin_size * (bin_index + 1))
        overlap = greatest(
            end_rank - greatest(start_rank, bin_size * bin_index), lit(0.0)
        )
        return struct(
            *(F.sum(overlap * col(axis)) / F.sum(overlap) for axis in Centroid._fields)
        )

    means = ranked.agg(*map(bin_mean, range(num_bins))).first()
    return sorted({Centroid(y or 0.0, x or 0.0) for y, x in means})


def _update_centroids(
    points: DataFrame, centroids: list[Centroid], num_regimes: int, tolerance: float
) -> tuple[list[Centroid], bool]:
    """Run one k-means iteration and return the updated centroids and a convergence flag."""
    point = struct("y", "x")
    clusters = (
        points.withColumn("nearest", _nearest_centroid(centroids))
        .groupBy("nearest.regime")
        .agg(
            struct(avg("y"), avg("x")).alias("mean"),
            struct(F.min("y") < F.max("y"), F.min("x") < F.max("x")).alias("varies"),
        )
        .collect()
    )
    means = {Centroid(*cluster.mean) for cluster in clusters}
    splittable_regimes = [cluster.regime for cluster in clusters if any(cluster.varies)]
    if len(clusters) < num_regimes and splittable_regimes:
        # Reseed an empty cluster at the point farthest from its assigned centroid.
        candidates = points.withColumn("nearest", _nearest_centroid(centroids))
        candidates = candidates.filter(col("nearest.regime").isin(splittable_regimes))
        farthest = candidates.agg(
            max_by(point, struct("nearest.distance", point))
        ).first()[0]
        return sorted(means | {Centroid(*farthest)}), False
    shifts = [
        math.dist(centroids[cluster.regime - 1], cluster.mean) for cluster in clusters
    ]
    return sorted(means), not clusters or (
        len(clusters) == len(centroids) and max(shifts) <= tolerance
    )


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return the nearest centroid's squared ``distance``, regime number and coordinates.

    Ties go to the lower regime number.
    """
    candidates = (
        f"named_struct('distance', pow(x - {x!r}D, 2) + pow(y - {y!r}D, 2), "
        f"'regime', {regime}, 'centre_x', {x!r}D, 'centre_y', {y!r}D)"
        for regime, (y, x) in enumerate(centroids, start=1)
    )
    return expr(f"array_min(array({', '.join(candidates)}))")
