"""Cluster 2D points with k-means in a few passes over the data.

Spark aggregates the points to a grid of bounded size, and the many iterations and restarts needed
to find good centres run on that grid on the driver. Spark then assigns every point exactly and
updates the centres until each lies at the mean of its cluster, which usually takes a single pass.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GRID_SIDE = 512
_REFINEMENT_FACTOR = 16
_MAX_REFINEMENTS = 12
_CELLS_PER_CENTRE = 32
_RESTARTS = 8
_MAX_ITERATIONS = 300


class Centre(NamedTuple):
    """A cluster centre's coordinates and the number of points assigned to it."""

    x: float
    y: float
    points: int


def fit_centres(
    points: DataFrame, k: int, span: float, tolerance: float, seed: int = 0
) -> list[Centre]:
    """Return ``k`` centres with their cluster sizes, or one per distinct point if there are fewer than ``k``.

    ``points`` has columns ``x`` and ``y`` and must fit in a square of side ``span``. Every cluster
    is non-empty, and its centre lies within ``tolerance`` of its mean.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    cells, weights = _aggregate_to_grid(points, span, k * _CELLS_PER_CENTRE)
    if not len(cells):
        return []
    rng = np.random.default_rng(seed)
    initializations = [
        _init_kmeans_plus_plus(cells, weights, min(k, len(cells)), rng)
        for _ in range(_RESTARTS)
    ]
    candidates = [
        _run_lloyd(cells, weights, initial_centres, tolerance / 10)
        for initial_centres in initializations
    ]
    centres = min(
        candidates,
        key=lambda candidate: weights
        @ _squared_distances(cells, candidate).min(axis=0),
    )

    for _ in range(_MAX_ITERATIONS):
        counts, means = _assign_points(points, centres)
        if not counts.all():
            means[counts.argmin()] = cells[
                _squared_distances(cells, means).min(axis=0).argmax()
            ]
        elif np.hypot(*(means - centres).T).max() <= tolerance:
            return [
                Centre(x, y, count)
                for (x, y), count in zip(centres.tolist(), counts.tolist())
            ]
        centres = means
    raise RuntimeError(
        f"the centres did not settle within {tolerance} in {_MAX_ITERATIONS} passes"
    )


def _aggregate_to_grid(
    points: DataFrame, span: float, min_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean position and point count of each non-empty grid cell.

    The initial grid has at most 513 by 513 cells and is refined only while fewer than ``min_cells``
    are non-empty, so the result stays small regardless of the number of points.
    """
    has_distinct_points = (F.min("x") < F.max("x")) | (F.min("y") < F.max("y"))
    for level in range(_MAX_REFINEMENTS):
        scale = _GRID_SIDE * _REFINEMENT_FACTOR**level / span
        grid = points.groupBy(
            F.floor(F.col("x") * scale).alias("i"),
            F.floor(F.col("y") * scale).alias("j"),
        )
        cells = (
            grid.agg(*_count_and_mean(), has_distinct_points.alias("mixed"))
            .toArrow()
            .to_pandas()
        )
        if len(cells) >= min_cells or not cells["mixed"].any():
            break
    cells = cells.sort_values(["i", "j"])
    return cells[["x", "y"]].to_numpy(), cells["points"].to_numpy(dtype=float)


def _assign_points(
    points: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = F.array(
        *[(F.col("x") - x) ** 2 + (F.col("y") - y) ** 2 for x, y in centres.tolist()]
    )
    nearest = (F.array_position(distances, F.array_min(distances)) - 1).alias("centre")
    counts = np.zeros(len(centres), dtype="int64")
    means = centres.copy()
    for row in points.groupBy(nearest).agg(*_count_and_mean()).collect():
        counts[row.centre], means[row.centre] = row.points, (row.x, row.y)
    return counts, means


def _count_and_mean() -> list[Column]:
    return [F.count("*").alias("points"), F.avg("x").alias("x"), F.avg("y").alias("y")]


def _squared_distances(cells: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance matrix, with one row per centre and one column per cell."""
    return np.square(cells[:, 0] - centres[:, :1]) + np.square(
        cells[:, 1] - centres[:, 1:]
    )


def _init_kmeans_plus_plus(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres with k-means++, sampling cells in proportion to their weighted squared error."""
    centre_indices, sampling_weights = [], weights
    while len(centre_indices) < k and sampling_weights.any():
        centre_indices.append(
            rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            cells, cells[centre_indices]
        ).min(axis=0)
    return cells[centre_indices]


def _run_lloyd(
    cells: np.ndarray, weights: np.ndarray, centres: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run Lloyd's algorithm on the weighted cells."""
    for _ in range(_MAX_ITERATIONS):
        nearest = _squared_distances(cells, centres).argmin(axis=0)
        cluster_weights = np.bincount(nearest, weights, len(centres))[:, None]
        sums = np.column_stack(
            [np.bincount(nearest, weights * coords, len(centres)) for coords in cells.T]
        )
        centres, prev_centres = (
            np.divide(
                sums, cluster_weights, out=centres.copy(), where=cluster_weights > 0
            ),
            centres,
        )
        if np.abs(centres - prev_centres).max() <= tolerance:
            break
    return centres
