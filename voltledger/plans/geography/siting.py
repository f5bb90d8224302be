"""Facility location for home-state vehicles, using a planar projection in kilometres."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hypot, lit, when

from voltledger.functions.geo import (
    KM_PER_DEGREE_LATITUDE,
    KM_PER_DEGREE_LONGITUDE,
    is_valid_location,
)
from voltledger.functions.vehicles import in_home_state
from voltledger.operators.joins import lookup_join
from voltledger.operators.kmeans import kmeans, nearest_centroid
from voltledger.operators.median_point import geometric_medians
from voltledger.sources.scratch import materialize

CHARGING_SITES = 20

_SITE_TOLERANCE_KM = 0.25


def _weighted_points(registrations: DataFrame, *keys: str) -> DataFrame:
    return materialize(
        registrations.where(in_home_state() & is_valid_location())
        .groupBy(*keys, "latitude", "longitude")
        .agg(count("*").alias("weight"))
        .withColumn("x", col("longitude") * KM_PER_DEGREE_LONGITUDE)
        .withColumn("y", col("latitude") * KM_PER_DEGREE_LATITUDE)
    )


def service_points(registrations: DataFrame) -> DataFrame:
    """Return each county's geometric median, which minimises mean distance to its vehicles."""
    points = _weighted_points(registrations.where(col("county").isNotNull()), "county")
    distance = hypot(col("x") - col("median_x"), col("y") - col("median_y"))
    has_multiple_points = count("*") > 1
    return (
        lookup_join(points, geometric_medians(points, "county"), ["county"])
        .groupBy("county")
        .agg(
            F.sum("weight").alias("vehicles"),
            when(has_multiple_points, F.max("median_y") / KM_PER_DEGREE_LATITUDE)
            .otherwise(F.max("latitude"))
            .alias("latitude"),
            when(has_multiple_points, F.max("median_x") / KM_PER_DEGREE_LONGITUDE)
            .otherwise(F.max("longitude"))
            .alias("longitude"),
            when(has_multiple_points, F.sum(distance * col("weight")) / F.sum("weight"))
            .otherwise(0.0)
            .alias("mean_km"),
        )
    )


def charging_sites(
    registrations: DataFrame, num_sites: int = CHARGING_SITES
) -> DataFrame:
    """Choose charging sites by weighted k-means on vehicle locations, numbered south to north."""
    points = _weighted_points(registrations)
    position = [col("y"), col("x")]
    weight = col("weight")
    centroids = kmeans(points, position, weight, num_sites, _SITE_TOLERANCE_KM)
    centroid = lit(list(map(list, centroids))).cast("array<array<double>>")[
        col("index")
    ]
    return (
        points.select(weight, nearest_centroid(position, centroids).alias("nearest"))
        .groupBy("nearest.index")
        .agg(
            F.sum(weight).alias("vehicles"),
            F.sum(weight * col("nearest.squared")).alias("squared_km"),
        )
        .select(
            (col("index") + 1).alias("site_no"),
            (centroid[0] / KM_PER_DEGREE_LATITUDE).alias("latitude"),
            (centroid[1] / KM_PER_DEGREE_LONGITUDE).alias("longitude"),
            "vehicles",
            "squared_km",
        )
    )
