"""Deterministic weighted k-means for low-dimensional data.

MLlib's initialisation ignores weights and depends on the partitioning. Here the points are first
aggregated onto a grid of bounded size, where many initialisations can be tried cheaply. The one
with the lowest cost on all points is refined by Lloyd's algorithm, one aggregation per iteration.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_min,
    col,
    explode,
    floor,
    from_json,
    lit,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
)

Centroid = tuple[float, ...]

GRID_CELLS = 2048
SEEDINGS = 20

_CELL_SIDES = [2.0**exponent for exponent in range(-12, 20)]
_CANDIDATES_PER_SEED = 8
_SEEDING_PASSES = 30


def nearest_centroid(coords: Sequence[Column], centroids: Sequence[Centroid]) -> Column:
    """Return the nearest centroid's ``squared`` distance and ``index`` (lowest index on ties)."""
    candidates = [
        struct(
            sum((coord - value) ** 2 for coord, value in zip(coords, centroid)).alias(
                "squared"
            ),
            lit(index).alias("index"),
        )
        for index, centroid in enumerate(centroids)
    ]
    return array_min(
        array(*candidates).cast("array<struct<squared: double, index: int>>")
    )


def _weighted_mean(axes: Sequence[Column]) -> Column:
    """Aggregate points to their weighted mean. Decimal sums make it independent of row order."""
    totals = (F.sum((axis * col("weight")).cast("decimal(38, 15)")) for axis in axes)
    return array(*(total.cast("double") / F.sum("weight") for total in totals))


def _grid_summary(
    points: DataFrame, axes: Sequence[Column]
) -> tuple[np.ndarray, np.ndarray]:
    """Return cell means and weights for the finest grid with up to about ``GRID_CELLS`` in use."""

    def cell_id(side: Column) -> Column:
        return xxhash64(*(floor(axis / side) for axis in axes))

    side = (
        points.withColumn("side", explode(lit(_CELL_SIDES)))
        .groupBy("side")
        .agg(approx_count_distinct(cell_id(col("side"))).alias("cells"))
        .agg(F.min(when(col("cells") <= GRID_CELLS, col("side"))))
        .first()[0]
    )
    cells = (
        points.groupBy(cell_id(lit(side)))
        .agg(_weighted_mean(axes).alias("mean"), F.sum("weight").alias("weight"))
        .select("mean", "weight")
    )
    rows = sorted(cells.collect())
    return np.array([row.mean for row in rows]), np.array(
        [row.weight for row in rows], float
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return sum((p[:, None] - c) ** 2 for p, c in zip(points.T, centroids.T))


def _seeding(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> list[Centroid]:
    """Choose initial centroids with greedy k-means++ and a few Lloyd iterations on the grid."""
    chosen = [rng.choice(len(cells), p=weights / weights.sum())]
    costs = weights * _squared_distances(cells, cells[chosen])[:, 0]
    while len(chosen) < k and costs.sum() > 0:
        candidates = rng.choice(len(cells), _CANDIDATES_PER_SEED, p=costs / costs.sum())
        candidate_costs = np.minimum(
            costs, weights * _squared_distances(cells[candidates], cells)
        )
        best = candidate_costs.sum(axis=1).argmin()
        chosen.append(candidates[best])
        costs = candidate_costs[best]

    centroids = cells[chosen]
    for _ in range(_SEEDING_PASSES):
        _, labels = np.unique(
            _squared_distances(cells, centroids).argmin(axis=1), return_inverse=True
        )
        totals = np.column_stack(
            [np.bincount(labels, weights * axis) for axis in cells.T]
        )
        previous = centroids
        centroids = totals / np.bincount(labels, weights)[:, None]
        if np.array_equal(previous, centroids):
            break
    return sorted(map(tuple, centroids.tolist()))


def _select_best_seeding(
    points: DataFrame, axes: Sequence[Column], seedings: Sequence[Sequence[Centroid]]
) -> list[Centroid]:
    """Return the initial centroids with the lowest cost on all points, using one aggregation."""

    def squared_distance(centroid: Column) -> Column:
        return sum((axis - centroid[index]) ** 2 for index, axis in enumerate(axes))

    candidates = from_json(lit(json.dumps(seedings)), "array<array<array<double>>>")
    cost = col("weight") * array_min(transform("centres", squared_distance))
    costs = (
        points.select("*", posexplode(candidates).alias("seeding", "centres"))
        .groupBy("seeding")
        .agg(F.sum(cost.cast("decimal(38, 9)")).alias("cost"))
    )
    return list(seedings[costs.orderBy("cost", "seeding").first().seeding])


def kmeans(
    df: DataFrame,
    coords: Sequence[Column],
    weight: Column,
    k: int,
    tolerance: float,
    seed: int = 0,
) -> list[Centroid]:
    """Return sorted centroids of ``k`` non-empty clusters, or one per distinct point if fewer.

    Every centroid lies within ``tolerance`` of the mean of its assigned points. ``weight`` is a
    positive integer. ``df`` is scanned once per iteration, so materialize it first if it is costly.
    """
    axis_names = [f"axis_{i}" for i in range(len(coords))]
    points = df.select(*coords, weight).toDF(*axis_names, "weight")
    axes = [col(name) for name in axis_names]
    point = array(*axis_names)
    cells, weights = _grid_summary(points, axes)
    if len(cells) == 0:
        return []
    rng = np.random.default_rng(seed)
    seedings = {tuple(_seeding(cells, weights, k, rng)) for _ in range(SEEDINGS)}
    centroids = _select_best_seeding(points, axes, sorted(seedings))

    seen = set()
    while tuple(centroids) not in seen:
        seen.add(tuple(centroids))
        clusters = (
            points.groupBy(nearest_centroid(axes, centroids)["index"].alias("centre"))
            .agg(
                _weighted_mean(axes).alias("mean"),
                F.min(point).alias("low"),
                F.max(point).alias("high"),
            )
            .collect()
        )
        # Until there are k clusters, split those with several distinct points at their min and max.
        num_missing = k - len(clusters)
        max_shift = 0.0
        new_centroids = []
        for index, mean, low, high in sorted(clusters):
            centroid = low if low == high else mean
            max_shift = max(
                max_shift, np.linalg.norm(np.subtract(centroid, centroids[index]))
            )
            should_split = num_missing > 0 and low != high
            num_missing -= should_split
            new_centroids += [low, high] if should_split else [centroid]
        if (
            len(new_centroids) == len(clusters) == len(centroids)
            and max_shift <= tolerance
        ):
            break
        centroids = sorted(map(tuple, new_centroids))
    return centroids
