"""Entry points that run the approximate queries on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from voltledger.plans.estimates import sampling, sketches
from voltledger.sources.scratch import job_folder
from voltledger.sources.snapshots import Snapshot
from voltledger.sources.tables import read_feed, read_registrations


def approx_msrp_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per ZIP code and for the whole table."""
    return sketches.price_quantiles(read_registrations(spark, data_dir))


def approx_distinct_vehicles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the feed's sketches and estimate distinct vehicles per county, by load and to date."""
    snapshot = Snapshot.latest(spark, job_folder(spark, out_dir))
    new_sketches = sketches.county_sketches(read_feed(spark, data_dir))
    updated_snapshot = snapshot.write(append={"sketches": new_sketches}).publish()
    return sketches.distinct_vehicles(updated_snapshot.read("sketches"))


def approx_frequent_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent makes, models and years in the raw feed."""
    return sketches.frequent_models(read_feed(spark, data_dir))


def approx_load_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of vehicles shared by each pair of loads."""
    return sketches.load_overlap(read_feed(spark, data_dir))


def county_audit_sample(
    spark: SparkSession, data_dir: str, size: int = sampling.SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of vehicles, stratified by county."""
    return sampling.county_sample(read_registrations(spark, data_dir), size, seed)
