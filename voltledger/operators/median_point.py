"""Per-group geometric medians of weighted 2D points."""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, floor, hypot, lit, log

from voltledger.operators.joins import lookup_join
from voltledger.sources.scratch import materialize

_SECTOR_ANGLE = math.pi / 128
_RING_RATIO = 1.05
_INNERMOST_RING = 1e-5
_MAX_PASSES = 100
_MIN_IMPROVEMENT = 1e-14


def _cell_solver(key: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the ``applyInPandas`` function that runs Weiszfeld's algorithm on one group's cells.

    Points are represented as complex numbers. The standard iteration stalls near a heavily weighted
    point, so the nearest cell is excluded from the average and its weight instead shrinks the
    result toward that cell.
    """

    def solve(cells: pd.DataFrame) -> pd.DataFrame:
        points = cells["x"].to_numpy() + 1j * cells["y"].to_numpy()
        weights = cells["weight"].to_numpy(float)
        initial = estimate = complex(cells["median_x"].iat[0], cells["median_y"].iat[0])
        distances = np.abs(points - estimate)
        cost = math.inf
        while weights @ distances < cost * (1 - _MIN_IMPROVEMENT):
            cost = weights @ distances
            nearest = distances.argmin()
            scaled_weights = weights / np.maximum(distances, 1e-12)
            scaled_weights[nearest] = 0
            resultant = scaled_weights @ (points - points[nearest])
            excess = abs(resultant) - weights[nearest]
            step = (
                resultant / abs(resultant) * excess / scaled_weights.sum()
                if excess > 0
                else 0
            )
            estimate = points[nearest] + step
            distances = np.abs(points - estimate)
        old_cost, new_cost = (
            weights @ np.abs(points - median) for median in (initial, estimate)
        )
        gain = 1 - new_cost / old_cost if old_cost > 0 else 0.0
        result = {
            key: cells[key].iat[0],
            "median_x": estimate.real,
            "median_y": estimate.imag,
            "gain": gain,
        }
        return pd.DataFrame([result])

    return solve


def geometric_medians(
    points: DataFrame, key: str, tolerance: float = 1e-6
) -> DataFrame:
    """Compute ``median_x`` and ``median_y`` per ``key`` from ``x``, ``y`` and ``weight``.

    Each pass aggregates a group's points on a polar grid centred on the current estimate. The cells
    are bounded in number and finest near the estimate, so solving on them improves it substantially.
    Iteration stops once no group's mean distance falls by more than the fraction ``tolerance``.
    """
    weight = col("weight")
    mean_x, mean_y = (F.sum(col(axis) * weight) / F.sum(weight) for axis in "xy")
    dx = col("x") - col("median_x")
    dy = col("y") - col("median_y")
    ring = floor(log(_RING_RATIO, hypot(dx, dy) + _INNERMOST_RING))
    sector = floor(atan2(dy, dx) / _SECTOR_ANGLE)

    medians = points.groupBy(key).agg(
        mean_x.alias("median_x"), mean_y.alias("median_y"), lit(1.0).alias("gain")
    )
    for _ in range(_MAX_PASSES):
        medians = materialize(
            lookup_join(points, medians, [key])
            .groupBy(
                key, "median_x", "median_y", ring.alias("ring"), sector.alias("sector")
            )
            .agg(mean_x.alias("x"), mean_y.alias("y"), F.sum(weight).alias("weight"))
            .groupBy(key)
            .applyInPandas(_cell_solver(key), medians.schema)
        )
        if medians.where(col("gain") > tolerance).isEmpty():
            return medians.drop("gain")
    raise ArithmeticError(
        f"the medians did not settle to {tolerance} in {_MAX_PASSES} passes"
    )
