"""Diagnostics that show how loads and reports process their input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode_outer,
    get,
    isnull,
    lit,
    posexplode,
    transform,
    when,
)

from voltledger.functions.vehicles import has_known_type, in_home_state
from voltledger.plans.reports.business import MIN_PRICES_PER_ZIP
from voltledger.schema import KEY, RAW_FIELDS
from voltledger.sources.exports import cell_index, parse_exports


def profile_cell_usage(files: DataFrame) -> DataFrame:
    """Report the mapped field, whether it is loaded and its fill count, per file and cell index."""
    layout = col("layout")
    field_name = col("field_name")
    field_names = transform(
        layout, lambda field, i: when(cell_index(layout, field) == i, field)
    )
    return (
        parse_exports(files)
        .select("file_id", field_names.alias("names"), "records")
        .select("file_id", "names", explode_outer("records").alias("record"))
        .select("file_id", "names", posexplode("record").alias("cell_index", "text"))
        .groupBy(
            "file_id", "cell_index", get("names", "cell_index").alias("field_name")
        )
        .agg(count("*").alias("cells"), count("text").alias("filled"))
        .withColumn("is_loaded", field_name.isNotNull() & field_name.isin(*RAW_FIELDS))
        .select("file_id", "cell_index", field_name, "is_loaded", "cells", "filled")
    )


def count_cleaned_values(raw_values: DataFrame, **cleaned_cols: Column) -> DataFrame:
    """Count the occurrences of each distinct raw row and add its cleaned values."""
    counts = raw_values.groupBy(raw_values.columns).agg(count("*").alias("deliveries"))
    return counts.withColumns(cleaned_cols).select(
        *raw_values.columns, *cleaned_cols, "deliveries"
    )


def count_constraint_violations(registrations: DataFrame) -> DataFrame:
    """Count the rows that would have to be removed to satisfy each table constraint.

    Loads respect these constraints, but Parquet does not enforce them on imported rows.
    """
    violations = registrations.agg(
        count_if(col("id").isNull()).alias("id_present"),
        (count("id") - count_distinct("id")).alias("id_unique"),
        (count(KEY) - count_distinct(KEY)).alias("key_unique"),
        count_if(~has_known_type()).alias("type_known"),
    )
    return violations.unpivot([], None, "constraint_name", "violations")


def report_coverage(registrations: DataFrame) -> DataFrame:
    """Count the vehicles each report includes and excludes, broken down by exclusion reason."""
    is_label_missing = concat("city", "make", "model").isNull()
    status_by_report = {
        "top_counties": when(in_home_state(), "counted").otherwise("other_state"),
        "top_models_per_city": when(in_home_state() & is_label_missing, "missing_label")
        .when(in_home_state(), "counted")
        .otherwise("other_state"),
        "range_by_type": when(
            has_known_type() & isnull("electric_range"), "missing_value"
        )
        .when(has_known_type(), "counted")
        .otherwise("unknown_type"),
        "msrp_by_zip": when(isnull("zip_code"), "missing_label")
        .when(isnull("base_msrp"), "missing_value")
        .otherwise("counted"),
        "top_utilities": lit("counted"),
        "top_counties_per_utility": lit("counted"),
    }
    priced_zip = when(
        (col("report") == "msrp_by_zip") & (col("fate") == "counted"), col("zip_code")
    )
    is_small_group = col("priced_zip").isNotNull() & (col("count") < MIN_PRICES_PER_ZIP)
    return (
        registrations.withColumns(status_by_report)
        .unpivot("zip_code", list(status_by_report), "report", "fate")
        .groupBy("report", "fate", priced_zip.alias("priced_zip"))
        .count()
        .groupBy(
            "report",
            when(is_small_group, "small_group").otherwise(col("fate")).alias("fate"),
        )
        .agg(F.sum("count").alias("vehicles"))
    )
