"""Geospatial searches implemented as equi-joins on a hierarchical 3D grid of cubes.

Points have ``latitude`` and ``longitude``; centres have ``centre_latitude`` and
``centre_longitude``. Chord distance never exceeds great-circle distance and increases with it, so
whole cubes of candidates can be accepted or pruned without losing a match.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    from_json,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_add,
    zip_with,
)

from voltledger.functions.columns import sum_where
from voltledger.functions.geo import EARTH_RADIUS_KM, cartesian_km, great_circle_km
from voltledger.operators.joins import lookup_join
from voltledger.sources.scratch import materialize

_POINT = ("latitude", "longitude")
_CENTRE = ("centre_latitude", "centre_longitude")
_AXES = ("_x", "_y", "_z")

# Side lengths of the nested cubes. Eight of the largest cover the whole globe.
_CUBE_SIDES_KM = (8192, 1024, 256, 64, 16, 4)
_ROUNDING_TOLERANCE_KM = 0.002
_PAIRS_PER_POINT = 32


def _with_cartesian_coordinates(
    df: DataFrame, lat_lon_cols: Sequence[str]
) -> DataFrame:
    return df.withColumns(dict(zip(_AXES, cartesian_km(*lat_lon_cols))))


def _cube_index(side_km: float | Column) -> Column:
    return array(*(floor(col(axis) / side_km) for axis in _AXES))


def _explode_cubes(*indexes: int) -> Column:
    cubes = [list(cube) for cube in product(indexes, repeat=len(_AXES))]
    return explode(from_json(lit(str(cubes)), "array<array<long>>"))


def _bounding_box() -> list[Column]:
    """Return aggregates for the ``low`` and ``high`` corners of a group's bounding box."""
    return [
        array(*map(F.min, _AXES)).alias("low"),
        array(*map(F.max, _AXES)).alias("high"),
    ]


def _length(components: Sequence[Column]) -> Column:
    return sqrt(sum(component**2 for component in components))


def _box_axis_distances() -> list[tuple[Column, Column]]:
    """Return the point's signed distances below and above the box per axis; positive if outside."""
    low, high = col("low"), col("high")
    return [(low[i] - col(axis), col(axis) - high[i]) for i, axis in enumerate(_AXES)]


def _min_distance_to_box() -> Column:
    return _length(
        [greatest(*distances, lit(0.0)) for distances in _box_axis_distances()]
    )


def _max_distance_to_box() -> Column:
    return _length([least(*distances) for distances in _box_axis_distances()])


def sum_within_radius(
    points: DataFrame,
    centres: DataFrame,
    radius_km: float,
    pairs_per_point: float = _PAIRS_PER_POINT,
    **values: Column,
) -> DataFrame:
    """Sum ``values`` over the points within ``radius_km`` of each distinct centre that has any.

    To avoid joining a centre to all its points, a cube entirely within the radius contributes its
    pre-aggregated sums. Cubes on the boundary are subdivided until about ``pairs_per_point`` or
    fewer candidate pairs remain per distinct point, and only those distances are computed.
    """
    sums = [F.sum(name).alias(name) for name in values]
    locations = points.withColumns(values).groupBy(*_POINT).agg(*sums)
    locations = materialize(_with_cartesian_coordinates(locations, _POINT))
    chord = (
        2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
    intersects = _min_distance_to_box() <= chord + _ROUNDING_TOLERANCE_KM
    is_inside = _max_distance_to_box() <= chord - _ROUNDING_TOLERANCE_KM

    side, matches = radius_km, []
    frontier = (
        _with_cartesian_coordinates(centres.select(*_CENTRE).distinct(), _CENTRE)
        .withColumn("shift", _explode_cubes(-1, 0, 1))
        .select(
            *_CENTRE,
            *_AXES,
            zip_with(_cube_index(side), "shift", try_add).alias("cube"),
        )
    )
    num_pairs = math.inf
    max_pairs = pairs_per_point * locations.count()
    while num_pairs > max_pairs and side > _ROUNDING_TOLERANCE_KM:
        parent_side, side = side, side / 4
        cubes = locations.groupBy(
            _cube_index(parent_side).alias("cube"), _cube_index(side).alias("child")
        ).agg(*_bounding_box(), count("*").alias("places"), *sums)
        overlaps = (
            lookup_join(frontier, cubes, ["cube"])
            .where(intersects)
            .withColumn("inside", is_inside)
        )
        overlaps = materialize(overlaps.drop("cube", "low", "high"))
        matches.append(overlaps.where("inside"))
        frontier = overlaps.where("NOT inside").select(
            *_CENTRE, *_AXES, col("child").alias("cube")
        )
        num_pairs = overlaps.agg(sum_where(~col("inside"), "places")).first()[0]

    leaves = locations.select(_cube_index(side).alias("cube"), *_POINT, *values)
    is_within_radius = great_circle_km(*_POINT, *_CENTRE) <= radius_km
    matches.append(lookup_join(frontier, leaves, ["cube"]).where(is_within_radius))
    partial_sums = (df.select(*_CENTRE, *values) for df in matches)
    return reduce(DataFrame.union, partial_sums).groupBy(*_CENTRE).agg(*sums)


def _occupied_cubes(centres: DataFrame) -> DataFrame:
    """List each grid level's non-empty cubes with their parent, bounding box and a sample centre."""
    side_pairs = explode(lit([list(sides) for sides in pairwise(_CUBE_SIDES_KM)]))
    parent_side = col("sides")[0]
    side = col("sides")[1]
    return materialize(
        centres.withColumn("sides", side_pairs)
        .groupBy(
            side.alias("side"),
            _cube_index(parent_side).alias("cube"),
            _cube_index(side).alias("child"),
        )
        .agg(*_bounding_box(), F.min(array(*_AXES)).alias("sample"))
    )


def nearest_centres(points: DataFrame, centres: DataFrame, label: str) -> DataFrame:
    """Return the nearest centre's ``label`` and ``distance_m`` for each distinct point.

    There is no distance limit. Distances are compared in whole metres, with ties broken by the
    lowest label. The search descends the grid one level at a time, keeping only the cubes that
    could contain a centre at least as close as the best one seen so far.
    """
    unique_centres = materialize(
        _with_cartesian_coordinates(
            centres.groupBy(*_CENTRE).agg(F.min(label).alias(label)), _CENTRE
        )
    )
    cubes = _occupied_cubes(unique_centres)
    box_distance = _min_distance_to_box()
    sample_distance = _length(
        [col(axis) - col("sample")[i] for i, axis in enumerate(_AXES)]
    )

    query_points = _with_cartesian_coordinates(
        points.select(*_POINT).distinct(), _POINT
    )
    frontier = query_points.withColumn("cube", _explode_cubes(-1, 0))
    for side in _CUBE_SIDES_KM[1:]:
        frontier = (
            lookup_join(frontier, cubes.where(col("side") == side), ["cube"])
            .withColumn(
                "best", F.min(sample_distance).over(Window.partitionBy(*_POINT))
            )
            .where(box_distance <= col("best") + _ROUNDING_TOLERANCE_KM)
            .select(*_POINT, *_AXES, col("child").alias("cube"))
        )

    leaves = unique_centres.select(
        _cube_index(_CUBE_SIDES_KM[-1]).alias("cube"), *_CENTRE, label
    )
    distance_m = F.round(great_circle_km(*_POINT, *_CENTRE) * 1000).cast("long")
    return (
        lookup_join(frontier, leaves, ["cube"])
        .groupBy(*_POINT)
        .agg(F.min(struct(distance_m.alias("distance_m"), label)).alias("nearest"))
        .select(*_POINT, "nearest.*")
    )
