"""Entry points that run the geospatial analyses on the registrations in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from voltledger.plans.geography import grids, siting, zip_areas
from voltledger.sources.tables import read_registrations


def vehicles_in_box(
    spark: SparkSession, data_dir: str, box: grids.BoundingBox = grids.BoundingBox()
) -> DataFrame:
    """Return the vehicles inside a latitude and longitude bounding box."""
    return grids.vehicles_in_box(read_registrations(spark, data_dir), box)


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles per grid cell at three zoom levels."""
    return grids.density_grid(read_registrations(spark, data_dir))


def dense_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of high vehicle density, regardless of administrative boundaries."""
    return grids.dense_areas(read_registrations(spark, data_dir))


def geocode_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles whose coordinates are missing, invalid, swapped or far from their ZIP code."""
    return zip_areas.geocode_faults(read_registrations(spark, data_dir))


def vehicles_near_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles within 10 km of each ZIP code's centre."""
    return zip_areas.vehicles_near_centres(read_registrations(spark, data_dir))


def nearest_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest ZIP code for each vehicle whose ZIP code is missing or malformed."""
    return zip_areas.propose_zip_codes(read_registrations(spark, data_dir))


def zip_price_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the spatial clustering of ZIP codes with high or low mean MSRP."""
    return zip_areas.price_hot_spots(read_registrations(spark, data_dir))


def county_service_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the service centre location that minimises mean distance to each county's vehicles."""
    return siting.service_points(read_registrations(spark, data_dir))


def charging_sites(
    spark: SparkSession, data_dir: str, num_sites: int = siting.CHARGING_SITES
) -> DataFrame:
    """Propose locations for the state's charging hubs."""
    return siting.charging_sites(read_registrations(spark, data_dir), num_sites)
