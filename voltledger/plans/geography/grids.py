"""Bounding-box filters, grid aggregation and density clustering of vehicle coordinates."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    min_by,
)

from voltledger.functions.columns import max_by_weight
from voltledger.functions.geo import grid_cell, is_valid_location
from voltledger.functions.vehicles import is_bev
from voltledger.operators.graph import connected_components
from voltledger.schema import KEY
from voltledger.sources.scratch import materialize

_CELL = ("lat_cell", "lon_cell")
_ZOOM_LEVELS = (1, 10, 100)


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive latitude and longitude bounds, in degrees."""

    south: Decimal = Decimal("47")
    north: Decimal = Decimal("48")
    west: Decimal = Decimal("-123")
    east: Decimal = Decimal("-121.5")

    def contains(self) -> Column:
        """Return a predicate that is true when a row's coordinates are inside the box."""
        in_latitude_range = col("latitude").between(self.south, self.north)
        return in_latitude_range & col("longitude").between(self.west, self.east)


def vehicles_in_box(registrations: DataFrame, box: BoundingBox) -> DataFrame:
    """Return the vehicles inside a bounding box. The filter is pushed down to the Parquet scan."""
    in_box = registrations.where(box.contains())
    return in_box.select(
        "id", KEY, "latitude", "longitude", "zip_code", "make", "model", "ev_type"
    )


def _with_grid_cell(registrations: DataFrame, cells_per_degree: int) -> DataFrame:
    cell_indices = (
        grid_cell(axis, cells_per_degree) for axis in ("latitude", "longitude")
    )
    return registrations.where(is_valid_location()).withColumns(
        dict(zip(_CELL, cell_indices))
    )


def density_grid(registrations: DataFrame) -> DataFrame:
    """Return vehicle counts and the top make per grid cell at three zoom levels.

    Coarser levels are rolled up from the finest one.
    """
    max_zoom = max(_ZOOM_LEVELS)
    zoom = col("cells_per_degree")
    totals = [F.sum(name).alias(name) for name in ("vehicles", "bev")]
    return (
        _with_grid_cell(registrations, max_zoom)
        .groupBy(*_CELL, "make")
        .agg(count("*").alias("vehicles"), count_if(is_bev()).alias("bev"))
        .withColumn("cells_per_degree", explode(lit(list(_ZOOM_LEVELS))))
        .withColumns(
            {name: floor(col(name) * zoom / max_zoom).cast("int") for name in _CELL}
        )
        .groupBy(zoom, *_CELL, "make")
        .agg(*totals)
        .groupBy(zoom, *_CELL)
        .agg(*totals, max_by_weight("make", "vehicles").alias("top_make"))
    )


def dense_areas(
    registrations: DataFrame, cells_per_degree: int = 10, density_divisor: int = 2000
) -> DataFrame:
    """Group adjacent dense grid cells into areas using connected components.

    A cell is dense if it holds at least ``1 / density_divisor`` of the vehicles with a valid
    location. At most ``density_divisor`` cells qualify, which bounds the work after the count.
    """
    cells = materialize(
        _with_grid_cell(registrations, cells_per_degree).groupBy(*_CELL).count()
    )
    total = cells.agg(F.sum("count")).first()[0]
    # Cell ids are row-major. The stride is padded so that adjacency does not wrap across rows.
    stride = 360 * cells_per_degree + 2
    cell_id = col("lat_cell").cast("long") * stride + col("lon_cell")
    dense_cells = cells.where(col("count") * density_divisor >= total).withColumn(
        "node", cell_id
    )
    forward_neighbours = [
        col("node") + offset for offset in (1, stride - 1, stride, stride + 1)
    ]
    edges = dense_cells.select(
        col("node").alias("source"), explode(array(*forward_neighbours)).alias("target")
    ).join(dense_cells.select(col("node").alias("target")), "target")

    area_window = Window.partitionBy("area")
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .withColumn("area", coalesce("component", "node"))
        .select(
            *_CELL,
            col("count").alias("vehicles"),
            *(
                min_by(name, "node").over(area_window).alias(f"area_{name}")
                for name in _CELL
            ),
            count("*").over(area_window).alias("area_cells"),
            F.sum("count").over(area_window).alias("area_vehicles"),
        )
    )
