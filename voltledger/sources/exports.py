"""Parse self-describing JSON exports: ``{"meta": {"view": {"columns": [...]}}, "data": [...]}``.

Each export lists its own column descriptors, and its records are arrays of cells in that order.
Column layouts differ between files, so fields are resolved by name, once per file.

These functions expect one row per file, with the file's text in ``body``. ``large_exports`` splits
files that are too large for a single row into chunks in the same format.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    from_json,
    get,
    is_valid_utf8,
    lit,
    nullifzero,
    posexplode_outer,
    reverse,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from voltledger.functions import json
from voltledger.functions.columns import let, with_pushdown_barrier
from voltledger.functions.text import is_non_empty
from voltledger.schema import RAW_FIELDS

RECORD_COLUMNS = ("record_no", "misshapen", *RAW_FIELDS)

_DESCRIPTOR_SCHEMA = "struct<fieldName: variant, flags: variant>"
_RECORD_SCHEMA = "array<string>"
_EXPORT_SECTION_SCHEMAS = (
    f"meta: struct<view: struct<columns: array<{_DESCRIPTOR_SCHEMA}>>>",
    f"data: array<{_RECORD_SCHEMA}>",
)
_EXPORT_TEXT_SCHEMA = (
    "meta struct<view: struct<columns: array<string>>>, data array<string>"
)


def _get_descriptors(export: Column) -> Column:
    return export["meta"]["view"]["columns"]


def _get_records(export: Column) -> Column:
    return export["data"]


def _parse_sections_strict(body: Column) -> Column:
    """Parse descriptors and records in one typed pass, returning null on any schema mismatch."""
    return let(
        json.parse_object(body, *_EXPORT_SECTION_SCHEMAS),
        lambda export: when(
            export.isNotNull(),
            struct(
                _get_descriptors(export).alias("descriptors"),
                _get_records(export).alias("records"),
            ),
        ),
    )


def _parse_sections_permissive(body: Column) -> Column:
    """Parse each descriptor and record separately, replacing any of the wrong type with null."""

    def parse_elements(
        get_section: Callable, opening_bracket: str, parse: Callable
    ) -> Column:
        return zip_with(
            get_section(from_json(body, _EXPORT_TEXT_SCHEMA)),
            get_section(from_json(json.blank_string_values(body), _EXPORT_TEXT_SCHEMA)),
            lambda element, masked: when(
                masked.startswith(opening_bracket), parse(element)
            ),
        )

    descriptors = parse_elements(
        _get_descriptors, "{", lambda text: from_json(text, _DESCRIPTOR_SCHEMA)
    )
    records = parse_elements(
        _get_records, "[", lambda text: from_json(text, _RECORD_SCHEMA)
    )
    return when(
        json.is_object(body),
        struct(descriptors.alias("descriptors"), records.alias("records")),
    )


@cache
def _sections() -> Column:
    """Parse ``body`` into descriptors and records, returning null for invalid JSON.

    Numbers that the parser would round or reject are preserved as strings tagged with a marker.
    The expression is cached because it is slow to build.
    """

    def restore_record_numbers(sections: Column) -> Column:
        def restore_cells(cells: Column) -> Column:
            return transform(cells, json.restore_numbers)

        return sections.withField(
            "records", transform(sections["records"], restore_cells)
        )

    def parse(text: Column) -> Column:
        has_marker = text.contains(json.NUMBER_MARKER)
        return let(
            coalesce(_parse_sections_strict(text), _parse_sections_permissive(text)),
            lambda sections: when(
                has_marker, restore_record_numbers(sections)
            ).otherwise(sections),
        )

    body = col("body")
    quoted = json.quote_high_precision_numbers(body, json.NUMBER_MARKER)
    text = when(json.may_lose_precision(body), quoted).otherwise(body)
    return when(is_valid_utf8(body), let(text, parse))


def _visible_name(descriptor: Column) -> Column:
    name = descriptor["fieldName"]
    is_hidden = to_json(descriptor["flags"]).eqNullSafe('["hidden"]')
    text = when((schema_of_variant(name) == "STRING") & ~is_hidden, name.cast("string"))
    return let(text, lambda text: when(~text.startswith(json.NUMBER_MARKER), text))


def parse_exports(files: DataFrame) -> DataFrame:
    """Parse ``body`` and replace it with ``file_fault``, ``layout`` and ``records``.

    ``layout`` holds the field name at each cell index, or null for unnamed or hidden descriptors.
    If a file cannot be parsed, ``file_fault`` holds the reason and the other two columns are null.
    """
    body, sections = col("body"), col("_sections")
    error = (
        when(~is_non_empty(body), "empty")
        .when(sections.isNull(), "not_json")
        .when(sections["descriptors"].isNull(), "no_columns")
        .when(sections["records"].isNull(), "no_data")
    )
    return (
        with_pushdown_barrier(files, "_sections", _sections())
        .withColumns(
            {
                "file_fault": error,
                "layout": when(
                    error.isNull(), transform(sections["descriptors"], _visible_name)
                ),
                "records": when(error.isNull(), sections["records"]),
            }
        )
        .drop("body", "_sections")
    )


def cell_index(layout: Column, name: Column) -> Column:
    """Return the zero-based index of the last occurrence of ``name`` in ``layout``, or null."""
    return (size(layout) - nullifzero(array_position(reverse(layout), name))).cast(
        "int"
    )


def explode_records(parsed: DataFrame) -> DataFrame:
    """Explode ``parse_exports`` output into rows of ``record_no``, ``misshapen`` and raw fields.

    A file with no records produces one row with a null ``record_no``, so a single pass yields
    both the records and the parse status of every file.
    """
    layout, cells = col("layout"), col("_cells")
    passthrough_cols = [
        name for name in parsed.columns if name not in ("layout", "records")
    ]
    indexes = transform(lit(list(RAW_FIELDS)), lambda name: cell_index(layout, name))
    return (
        parsed.select(
            *passthrough_cols,
            "records",
            size(layout).alias("_width"),
            indexes.alias("_indexes"),
        )
        .select("*", posexplode_outer("records").alias("record_no", "_cells"))
        .select(
            *passthrough_cols,
            "record_no",
            (cells.isNull() | (size(cells) != col("_width"))).alias("misshapen"),
            *(
                get(cells, col("_indexes")[i]).alias(name)
                for i, name in enumerate(RAW_FIELDS)
            ),
        )
    )


def export_records(files: DataFrame) -> DataFrame:
    """Parse and explode exports, replacing ``body`` with ``file_fault`` and ``RECORD_COLUMNS``."""
    return explode_records(parse_exports(files))
