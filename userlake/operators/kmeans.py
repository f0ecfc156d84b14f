"""Reproducible k-means clustering for two-dimensional points.

Lloyd's algorithm is sensitive to initialization, and trying many initializations on the full data
would take hundreds of passes. Instead, Spark aggregates the points onto a fixed grid, every
initialization runs on that summary, and only the lowest-cost result is refined on the full data.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GRID_SIDE = 128
_N_INITIALIZATIONS = 30
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-3


def kmeans_labels(points: DataFrame, k: int, seed: int) -> Column:
    """Return a cluster label column for the materialized ``points`` (columns ``x`` and ``y``).

    Clusters are numbered from 0 by ascending mean ``y``. There are fewer than ``k`` clusters only if there are
    fewer than ``k`` distinct points. Raises ``RuntimeError`` if the algorithm does not converge.
    """
    cells = _grid_summary(points)
    if not len(cells):
        return F.lit(0)
    rng = np.random.default_rng(seed)
    _, centroids = min(
        (_fit_summary(cells, k, rng) for _ in range(_N_INITIALIZATIONS)),
        key=lambda fit: fit[0],
    )

    for _ in range(_MAX_ITERATIONS):
        nearest = _nearest_centroid(centroids)
        clusters = (
            points.select(
                "x", "y", nearest.number.alias("number"), nearest.gap.alias("gap")
            )
            .groupBy("number")
            .agg(
                F.avg("x").alias("x"),
                F.avg("y").alias("y"),
                F.avg("gap").alias("spread"),
                F.max(F.struct("gap", "x", "y")).alias("farthest"),
            )
            .collect()
        )
        clusters.sort(key=lambda cluster: (cluster.y, cluster.x))
        farthest = max(cluster.farthest for cluster in clusters)
        means = np.array([[cluster.x, cluster.y] for cluster in clusters])
        sq_shifts = (
            (means - centroids[[cluster.number for cluster in clusters]]) ** 2
        ).sum(axis=1)
        if len(clusters) < k and farthest.gap > 1e-16:
            centroids = np.vstack([means, [farthest.x, farthest.y]])
        elif all(
            sq_shift <= _TOLERANCE * cluster.spread + 1e-16
            for sq_shift, cluster in zip(sq_shifts, clusters)
        ):
            break
        else:
            centroids = means
    else:
        raise RuntimeError(f"k-means has not converged in {_MAX_ITERATIONS} passes")
    return (
        F.array_position(
            F.lit([cluster.number for cluster in clusters]), nearest.number
        )
        - 1
    ).cast("int")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct with the squared distance to the nearest centroid (``gap``) and its index (``number``)."""
    sq_distances = (
        (F.col("x") - x) ** 2 + (F.col("y") - y) ** 2 for x, y in centroids.tolist()
    )
    return F.array_min(
        F.array(
            *(
                F.struct(d.alias("gap"), F.lit(i).alias("number"))
                for i, d in enumerate(sq_distances)
            )
        )
    )


def _grid_summary(points: DataFrame) -> np.ndarray:
    """Return mean x, mean y and point count for each non-empty grid cell; at most ``(_GRID_SIDE + 1) ** 2`` rows."""

    def bucketize(axis: str, lo: float, hi: float) -> Column:
        return F.floor((F.col(axis) - lo) * (_GRID_SIDE / ((hi - lo) or 1)))

    x_lo, x_hi, y_lo, y_hi = points.agg(
        F.min("x"), F.max("x"), F.min("y"), F.max("y")
    ).first()
    if x_lo is None:
        return np.empty((0, 3))
    cells = points.groupBy(bucketize("x", x_lo, x_hi), bucketize("y", y_lo, y_hi)).agg(
        F.avg("x"), F.avg("y"), F.count("*")
    )
    # Round away floating-point differences caused by Spark's nondeterministic summation order.
    return np.array(sorted(cells.collect()))[:, 2:].round(10)


def _fit_summary(
    cells: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once on the grid summary and return the cost and centroids."""
    coords, weights = cells[:, :2], cells[:, 2]

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (coords[:, :1] - centroids[:, 0]) ** 2 + (
            coords[:, 1:] - centroids[:, 1]
        ) ** 2

    centroids, sampling_weights = np.empty((0, 2)), weights
    while len(centroids) < k and sampling_weights.any():
        centroids = np.vstack(
            [
                centroids,
                coords[
                    rng.choice(len(coords), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)

    labels = None
    for _ in range(_MAX_ITERATIONS):
        prev_labels, labels = labels, squared_distances(centroids).argmin(axis=1)
        if np.array_equal(prev_labels, labels):
            break
        sizes, *coord_sums = (
            np.bincount(labels, weights * factor) for factor in (1, *coords.T)
        )
        centroids = np.column_stack(coord_sums)[sizes > 0] / sizes[sizes > 0, None]
    return float(weights @ squared_distances(centroids).min(axis=1)), centroids
