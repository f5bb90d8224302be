"""Entry points for running individual load and report stages against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from voltledger.functions.fields import (
    canonical_type,
    extract_coordinates,
    price_numeral,
)
from voltledger.functions.numbers import integer_numeral, try_cast_numeric
from voltledger.operators.ordered import ordered_scan, rows_before
from voltledger.plans.loading.loads import assign_ids
from voltledger.plans.loading.staging import LINEAGE_COLUMNS, stage_feed
from voltledger.plans.reports import business
from voltledger.plans.steps import tracing
from voltledger.schema import DEGREES, KEY, MONEY, POINT
from voltledger.sources.scratch import materialize
from voltledger.sources.tables import (
    read_export_archive,
    read_feed,
    read_load_runs,
    read_registrations,
)


def _read_raw_field(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    return read_feed(spark, data_dir).select(col(field).alias("raw_text"))


def export_cell_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which cells of each export are populated and which of them the load ignores."""
    return tracing.profile_cell_usage(read_export_archive(spark, data_dir))


def integer_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw model year and range with its parsed value and frequency."""
    raw_values = read_feed(spark, data_dir).unpivot(
        [], ["model_year", "electric_range"], "field_name", "raw_text"
    )
    return tracing.count_cleaned_values(
        raw_values, value=integer_numeral("raw_text").try_cast("int")
    )


def price_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw price with its parsed value and frequency."""
    price = try_cast_numeric(price_numeral("raw_text"), MONEY)
    return tracing.count_cleaned_values(
        _read_raw_field(spark, data_dir, "base_msrp"), base_msrp=price
    )


def type_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw vehicle type with its canonical value and frequency."""
    raw_values = _read_raw_field(spark, data_dir, "ev_type")
    return tracing.count_cleaned_values(raw_values, ev_type=canonical_type("raw_text"))


def point_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw point with its parsed coordinates and frequency."""
    longitude, latitude = (
        try_cast_numeric(extract_coordinates("raw_text")[i], DEGREES) for i in (0, 1)
    )
    raw_values = _read_raw_field(spark, data_dir, POINT)
    return tracing.count_cleaned_values(
        raw_values, latitude=latitude, longitude=longitude
    )


def feed_load_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's record count and whether the load would be accepted."""
    return stage_feed(read_feed(spark, data_dir), read_load_runs(spark, data_dir)).loads


def drawn_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the id and creation time each accepted record would be assigned on insert."""
    max_id = read_registrations(spark, data_dir).agg(F.max("id")).first()[0] or 0
    staged = stage_feed(read_feed(spark, data_dir), read_load_runs(spark, data_dir))
    records = staged.accepted_records().select(*LINEAGE_COLUMNS, KEY).distinct()
    return assign_ids(records, staged, max_id).select(
        "load_id", "id", KEY, "created_at"
    )


def stored_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count id, key and vehicle type constraint violations in the stored registrations."""
    return tracing.count_constraint_violations(read_registrations(spark, data_dir))


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicles included in and filtered out of each report."""
    return tracing.report_coverage(read_registrations(spark, data_dir))


def utility_county_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the utility reports' underlying counts for every utility label and county."""
    return business.utility_county_counts(read_registrations(spark, data_dir))


def price_statistics_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price report's underlying statistics for every ZIP code."""
    return business.price_statistics_by_zip(read_registrations(spark, data_dir))


def city_model_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full model ranking per city, before the city report's top-N limit."""
    counts = materialize(
        business.city_model_counts(read_registrations(spark, data_dir))
    )
    ranked = ordered_scan(
        counts, ["city"], [-col("n"), "make", "model"], rank_no=rows_before()
    )
    return ranked.withColumn("rank_no", col("rank_no") + 1)
