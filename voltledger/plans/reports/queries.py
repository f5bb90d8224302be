"""Entry points for running reports against the registrations in a data directory."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from voltledger.plans.reports import business, extracts
from voltledger.plans.reports.adhoc import Values, run_sql
from voltledger.plans.reports.publishing import (
    ReportLimits,
    publish_reports,
    stack_reports,
)
from voltledger.sources.scratch import job_folder
from voltledger.sources.tables import read_registrations

RECENT_MAKES_BY_COUNTY = """
    SELECT county, make, count(*) AS vehicles
    FROM ev_registrations
    WHERE state = :state AND model_year >= :least_year
    GROUP BY county, make
"""

# The last binding mimics a SQL injection; as a bound parameter, it only matches that literal value.
EXAMPLE_BINDINGS = (
    {"state": "WA", "least_year": 2020},
    {"state": "WA", "least_year": 2024},
    {"state": "WA' OR '1'='1", "least_year": 0},
)


def top_counties(
    spark: SparkSession, data_dir: str, limit: int = business.TOP_COUNTIES
) -> DataFrame:
    """Return the top home-state counties by vehicle count."""
    return business.top_counties(read_registrations(spark, data_dir), limit)


def top_models_per_city(
    spark: SparkSession, data_dir: str, limit: int = business.TOP_MODELS_PER_CITY
) -> DataFrame:
    """Return the most common makes and models in each home-state city."""
    return business.top_models_per_city(read_registrations(spark, data_dir), limit)


def range_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median electric range per vehicle type (BEV and PHEV)."""
    return business.range_by_type(read_registrations(spark, data_dir))


def msrp_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ZIP codes by mean MSRP."""
    return business.msrp_by_zip(read_registrations(spark, data_dir))


def top_utilities(
    spark: SparkSession, data_dir: str, limit: int = business.TOP_UTILITIES
) -> DataFrame:
    """Return the top utilities by vehicle count."""
    return business.top_utilities(read_registrations(spark, data_dir), limit)


def top_counties_per_utility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top counties by vehicle count for each utility."""
    return business.top_counties_per_utility(read_registrations(spark, data_dir))


def run_all_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: ReportLimits = ReportLimits(),
) -> DataFrame:
    """Publish all six reports and return the union of their rows."""
    registrations = read_registrations(spark, data_dir)
    return stack_reports(
        publish_reports(registrations, job_folder(spark, out_dir), limits)
    )


def run_bound_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = RECENT_MAKES_BY_COUNTY,
    bindings: Sequence[Values] = EXAMPLE_BINDINGS,
) -> DataFrame:
    """Run a statement against ``ev_registrations`` once per parameter set and union the results."""
    registrations = read_registrations(spark, data_dir)
    results = (
        run_sql(registrations, statement, params).select(
            lit(binding_no).alias("binding_no"), "*"
        )
        for binding_no, params in enumerate(bindings or [None], start=1)
    )
    return reduce(DataFrame.union, results)


def write_county_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish extracts partitioned by county and return control totals for the written files."""
    registrations = read_registrations(spark, data_dir)
    snapshot = extracts.write_county_extracts(registrations, job_folder(spark, out_dir))
    return snapshot.read(extracts.MANIFEST).drop("county_folder")
