"""Entry points for running data quality audits and repairs against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from voltledger.plans.quality import (
    comparisons,
    export_audits,
    feed_audits,
    gaps,
    keyless,
    spelling,
    table_audits,
)
from voltledger.sources.scratch import job_folder
from voltledger.sources.stored_table import create_working_table
from voltledger.sources.tables import read_export_archive, read_feed, read_registrations


def resolve_field_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields in each export with their cell positions."""
    return export_audits.get_field_positions(read_export_archive(spark, data_dir))


def export_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when the publisher added, dropped or moved a field."""
    return export_audits.detect_layout_drift(read_export_archive(spark, data_dir))


def audit_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag malformed, invalid or duplicate export files."""
    return export_audits.file_verdicts(read_export_archive(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within each load."""
    return feed_audits.find_duplicate_keys(read_feed(spark, data_dir))


def check_type_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that would fail their load because of an unknown vehicle type."""
    return feed_audits.find_unknown_types(read_feed(spark, data_dir))


def check_numeric_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that would fail their load because of a numeric overflow."""
    return feed_audits.find_numeric_overflows(read_feed(spark, data_dir))


def parse_loss_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw numeric and point values that each load parses to null."""
    return feed_audits.summarize_parse_outcomes(read_feed(spark, data_dir))


def shared_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys shared by multiple vehicles, such as placeholder keys."""
    return feed_audits.shared_keys(read_feed(spark, data_dir))


def load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label distribution drift between each load and the stored table."""
    return comparisons.load_drift(
        read_registrations(spark, data_dir), read_feed(spark, data_dir)
    )


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the exports with the feed, column by column, for vehicles present in both."""
    files = read_export_archive(spark, data_dir)
    feed = read_feed(spark, data_dir)
    return comparisons.source_agreement(files, feed)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored column for completeness and formatting issues."""
    return table_audits.column_profile(read_registrations(spark, data_dir))


def vin_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles whose make, model or year conflicts with their VIN prefix."""
    return table_audits.vin_conflicts(read_registrations(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find MSRP outliers within each make, model and year."""
    return table_audits.price_outliers(read_registrations(spark, data_dir))


def fill_county_from_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest values for missing counties based on ZIP code."""
    return gaps.suggest_missing_counties(read_registrations(spark, data_dir))


def fill_range_from_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest values for unassessed electric ranges based on similar vehicles."""
    return gaps.suggest_missing_ranges(read_registrations(spark, data_dir))


def city_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map city name variants and misspellings to their canonical names."""
    return spelling.map_canonical_city_names(read_registrations(spark, data_dir))


def match_keyless_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match keyless rows to candidate vehicle keys."""
    return keyless.suggest_keys(read_registrations(spark, data_dir))


def collapse_keyless_copies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate keyless rows, publish the table and return the removed duplicates."""
    return keyless.remove_keyless_duplicates(
        create_working_table(spark, data_dir, job_folder(spark, out_dir))
    )
