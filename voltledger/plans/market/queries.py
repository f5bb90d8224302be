"""Entry points that run the market analyses on a data directory's registrations table."""

from pyspark.sql import DataFrame, SparkSession

from voltledger.plans.market import composition, prices, utilities
from voltledger.sources.tables import read_registrations


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fleet size and composition by city, county and state."""
    return composition.area_rollup(read_registrations(spark, data_dir))


def model_spread_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models statewide and compute their share and lift in each city."""
    return composition.model_spread(read_registrations(spark, data_dir))


def model_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's adoption growth between consecutive model years."""
    return composition.model_year_growth(read_registrations(spark, data_dir))


def make_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the market concentration of makes in each city."""
    return composition.make_concentration(read_registrations(spark, data_dir))


def range_by_model_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute electric range quantiles by vehicle type and model year."""
    return composition.range_by_model_year(read_registrations(spark, data_dir))


def district_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's clean-fuel eligibility with the statewide distribution."""
    return composition.district_eligibility(read_registrations(spark, data_dir))


def similar_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each city, find the three cities with the most similar model mix."""
    return composition.similar_cities(read_registrations(spark, data_dir))


def msrp_zip_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of list price variance explained by ZIP code."""
    return prices.zip_variance_share(read_registrations(spark, data_dir))


def price_deciles_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's vehicle distribution over statewide price deciles."""
    return prices.price_deciles(read_registrations(spark, data_dir))


def price_range_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price per additional mile of range by make and vehicle type."""
    return prices.price_range_fit(read_registrations(spark, data_dir))


def zip_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ZIP code's list price premium, controlling for model mix."""
    return prices.zip_price_premium(read_registrations(spark, data_dir))


def zip_market_segments(
    spark: SparkSession, data_dir: str, segments: int = prices.SEGMENTS
) -> DataFrame:
    """Cluster ZIP codes by mean price, fleet age and BEV share."""
    return prices.market_segments(read_registrations(spark, data_dir), segments)


def utility_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicles served by each utility in each county."""
    return utilities.utility_shares(read_registrations(spark, data_dir))


def utility_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group utilities that are linked, directly or transitively, by shared vehicles."""
    return utilities.utility_networks(read_registrations(spark, data_dir))
