"""Checks on JSON exports before they are loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    sha2,
    size,
    when,
)

from voltledger.functions.text import is_non_empty
from voltledger.operators.joins import lookup_join
from voltledger.operators.ordered import ordered_scan, previous_row
from voltledger.plans.loading.cleaning import validate_records, is_valid
from voltledger.sources.exports import cell_index, export_records, parse_exports
from voltledger.sources.scratch import materialize


def _read_file_layouts(files: DataFrame) -> DataFrame:
    return (
        parse_exports(files)
        .where(col("file_fault").isNull())
        .select("file_id", "layout")
    )


def _explode_field_names(layout: Column) -> Column:
    return explode(array_distinct(array_compact(layout)))


def get_field_positions(files: DataFrame) -> DataFrame:
    """Return the cell index and descriptor count of each visible field in each readable file."""
    layout = col("layout")
    field_name = col("field_name")
    return (
        _read_file_layouts(files)
        .withColumn("field_name", _explode_field_names(layout))
        .select(
            "file_id",
            "field_name",
            cell_index(layout, field_name).alias("cell_index"),
            (size(layout) - size(array_remove(layout, field_name))).alias(
                "descriptors"
            ),
        )
    )


def detect_layout_drift(files: DataFrame) -> DataFrame:
    """Detect schema drift: fields added, removed or moved since the previous readable file.

    A removed field matters most: the load would silently overwrite its column with nulls.
    """
    layout_pairs = ordered_scan(
        materialize(_read_file_layouts(files)),
        [],
        ["file_id"],
        previous=previous_row("file_id", "layout"),
    )
    old = col("previous.layout")
    new = col("layout")
    old_index, new_index = (
        cell_index(layout, col("field_name")) for layout in (old, new)
    )
    drift = (
        when(old_index.isNull(), "added")
        .when(new_index.isNull(), "removed")
        .when(old_index != new_index, "moved")
    )
    return (
        layout_pairs.where(old != new)
        .withColumn("field_name", _explode_field_names(concat(old, new)))
        .where(drift.isNotNull())
        .select(
            "file_id",
            "field_name",
            col("previous.file_id").alias("previous_file_id"),
            drift.alias("drift"),
            old_index.alias("old_index"),
            new_index.alias("new_index"),
        )
    )


def file_verdicts(files: DataFrame) -> DataFrame:
    """Return each file's status, record counts and the ID of the first identical file."""
    hashed_files = files.select(
        "file_id", "body", when(is_non_empty("body"), sha2("body", 256)).alias("digest")
    )
    is_record = col("record_no").isNotNull()
    is_readable = col("file_fault").isNull()
    count_exprs = {
        "records": count_if(is_record),
        "misshapen_records": count_if(is_record & col("misshapen")),
        "invalid_records": count_if(~is_valid()),
    }
    validation_status = when(count_exprs["invalid_records"] > 0, "invalid").otherwise(
        "ok"
    )
    file_results = materialize(
        validate_records(export_records(hashed_files))
        .groupBy("file_id", "digest", "file_fault")
        .agg(
            coalesce("file_fault", validation_status).alias("status"),
            *(
                when(is_readable, expr).alias(name)
                for name, expr in count_exprs.items()
            ),
        )
    )
    first_copies = file_results.groupBy("digest").agg(
        F.min("file_id").alias("first_copy_id")
    )
    return lookup_join(file_results, first_copies, ["digest"], "left").select(
        "file_id", "status", *count_exprs, "first_copy_id"
    )
