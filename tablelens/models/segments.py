"""K-means clustering of shops into price segments, which avoids hand-picked thresholds."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, floor

from tablelens.functions.values import finite_or_null
from tablelens.operators.distribution import Distribution
from tablelens.plans.staging import StagedTable, stage

Point = tuple[float, float]

# Initialization uses a grid of at most (_GRID_STEPS + 1) ** 2 cells, regardless of the shop count.
_GRID_STEPS = 128
_N_RESTARTS = 40
_ITERATIONS_PER_RESTART = 25


def shop_segments(orders: DataFrame, n_segments: int = 3) -> DataFrame:
    """Cluster shops on the ``log_mean`` and ``log_median`` of their positive order amounts.

    Typical shops are low on both features, overpriced shops are high on both, and shops with a bulk
    buyer are high on the mean only. ``segment`` is numbered from 0 in ascending centroid order.
    Segments are never empty, so there are fewer than ``n_segments`` only if there are too few
    distinct points. The result is deterministic.
    """
    positive_orders = orders.filter(finite_or_null("order_amount") > 0)
    shop_stats = Distribution.of(positive_orders, "order_amount", ["shop_id"]).summary()
    points = stage(
        shop_stats.selectExpr("shop_id", "ln(mean) AS x", "ln(q2) AS y"),
        extent=expr("greatest(max(x) - min(x), max(y) - min(y))"),
    )
    centroids = [(0.0, 0.0)]
    if points.n_rows:
        centroids = _refine_centroids(
            points.rows, _init_centroids(points, n_segments), n_segments
        )
    return _assign_clusters(points.rows, centroids).selectExpr(
        "shop_id",
        "x AS log_mean",
        "y AS log_median",
        "segment",
        "centre_x AS centre_log_mean",
        "centre_y AS centre_log_median",
    )


def _init_centroids(points: StagedTable, k: int) -> list[Point]:
    """Return the best centroids from k-means++ restarts on grid cells weighted by shop count.

    A single run can easily miss a few outlier shops among a million typical ones, and restarts are
    cheap on the grid.
    """
    cell_width = max(points.metrics["extent"], 1e-6) / _GRID_STEPS
    grid = points.rows.groupBy(
        floor(col("x") / cell_width), floor(col("y") / cell_width)
    )
    cells = np.array(sorted(grid.agg(avg("x"), avg("y"), count("*")).collect()))
    coords, weights = cells[:, 2:4], cells[:, 4]
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((coords[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, 2))
        seed_weights = weights
        while len(centroids) < k and seed_weights.any():
            centroids = np.vstack(
                [centroids, rng.choice(coords, p=seed_weights / seed_weights.sum())]
            )
            seed_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_ITERATIONS_PER_RESTART):
            labels = squared_distances(centroids).argmin(axis=1)
            cluster_weights = (labels == np.unique(labels)[:, None]) * weights
            centroids = (
                cluster_weights @ coords / cluster_weights.sum(axis=1, keepdims=True)
            )
        return centroids

    candidates = (run_kmeans() for _ in range(_N_RESTARTS))
    best = min(
        candidates,
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
    return [_round_centroid(x, y) for x, y in best]


def _refine_centroids(points: DataFrame, centroids: list[Point], k: int) -> list[Point]:
    """Run Lloyd's algorithm on all shops until convergence, adding centroids up to ``k``."""
    while True:
        segments = (
            _assign_clusters(points, centroids)
            .groupBy("centre_x", "centre_y")
            .agg(
                expr("count(*) AS size"),
                expr("avg(x) AS x"),
                expr("avg(y) AS y"),
                expr("sum(cost) AS cost"),
                expr("min(x) < max(x) OR min(y) < max(y) AS divisible"),
                expr("max(struct(cost, x, y)) AS farthest"),
            )
            .collect()
        )
        rms_distance = math.sqrt(
            sum(s.cost for s in segments) / sum(s.size for s in segments)
        )
        max_shift = max(
            math.dist((s.x, s.y), (s.centre_x, s.centre_y)) for s in segments
        )
        if max_shift > np.clip(rms_distance / 100, 1e-9, 1e-3):
            centroids = [_round_centroid(s.x, s.y) for s in segments]
            continue
        centroids = [(s.centre_x, s.centre_y) for s in segments]
        farthest_points = [s.farthest for s in segments if s.divisible]
        if len(centroids) == k or not farthest_points:
            return centroids
        centroids.append(max(farthest_points)[1:])


def _round_centroid(x: float, y: float) -> Point:
    """Round a centroid to remove floating-point noise that depends on task completion order."""
    return round(float(x), 10), round(float(y), 10)


def _assign_clusters(points: DataFrame, centroids: list[Point]) -> DataFrame:
    candidates_sql = ", ".join(
        f"struct(pow(x - {x!r}D, 2) + pow(y - {y!r}D, 2) AS cost, {segment} AS segment,"
        f" {x!r}D AS centre_x, {y!r}D AS centre_y)"
        for segment, (x, y) in enumerate(sorted(centroids))
    )
    return points.selectExpr("*", f"inline(array(array_min(array({candidates_sql}))))")
