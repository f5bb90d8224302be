"""Parse raw string fields into typed columns and validate them against the table's constraints.

Non-numeric strings silently become null. A numeric overflow or an unknown vehicle type is a
validation error and makes the record invalid.

Validation is much cheaper than cleaning, because most values are too short to overflow. A load
therefore validates every record but cleans only those that are written to the table.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, isnotnull

from voltledger.functions.columns import (
    let,
    concat_matching_names,
    with_pushdown_barrier,
)
from voltledger.functions.fields import (
    canonical_type,
    extract_coordinates,
    price_numeral,
    extract_nonstandard_coordinates,
)
from voltledger.functions.numbers import (
    integer_numeral,
    may_reach_a_billion,
    try_cast_numeric,
)
from voltledger.schema import EV_TYPES, LOADED_COLUMNS, POINT, RAW_FIELDS, REGISTRATIONS

_PARSERS = {
    "model_year": integer_numeral,
    "electric_range": integer_numeral,
    "base_msrp": price_numeral,
}


def _coordinates(point_col: str) -> dict[str, Column]:
    return {"longitude": get(point_col, 0), "latitude": get(point_col, 1)}


def _cast_to_stored_type(name: str, value: Column) -> Column:
    return try_cast_numeric(value, REGISTRATIONS[name].dataType)


def _overflows_stored_type(name: str, value: Column) -> Column:
    return let(
        value, lambda text: text.isNotNull() & _cast_to_stored_type(name, text).isNull()
    )


@cache
def _invalid_columns() -> Column:
    conditions = {"ev_type": ~canonical_type("ev_type").isin(*EV_TYPES)}
    for name, parse in _PARSERS.items():
        conditions[name] = may_reach_a_billion(name) & _overflows_stored_type(
            name, parse(name)
        )
    for name, value in _coordinates("_point").items():
        conditions[name] = isnotnull("_point") & _overflows_stored_type(name, value)
    return concat_matching_names(conditions)


@cache
def _cleaning_steps() -> tuple[dict[str, Column], dict[str, Column]]:
    """Return the expressions that parse raw fields and those that cast them to stored types.

    The result is cached because the expressions are slow to build.
    """
    parsed = {name: parse(name) for name, parse in _PARSERS.items()}
    numeric_strings = {**{name: col(name) for name in parsed}, **_coordinates(POINT)}
    return (
        {
            **parsed,
            POINT: extract_coordinates(POINT),
            "ev_type": canonical_type("ev_type"),
        },
        {
            name: _cast_to_stored_type(name, value)
            for name, value in numeric_strings.items()
        },
    )


def is_valid() -> Column:
    """Return a predicate that is true for rows from ``validate_records`` with no errors."""
    return col("faults") == ""


def validate_records(raw: DataFrame) -> DataFrame:
    """Add ``faults``: the sorted, comma-separated names of invalid columns, or an empty string."""
    with_point = raw.withColumn("_point", extract_nonstandard_coordinates(POINT))
    return with_pushdown_barrier(with_point, "faults", _invalid_columns()).drop(
        "_point"
    )


def clean_records(raw: DataFrame) -> DataFrame:
    """Convert the 16 raw fields into the 17 loaded columns without dropping any rows.

    Other columns are passed through and come first in the output.
    """
    parse_exprs, cast_exprs = _cleaning_steps()
    extra_cols = [name for name in raw.columns if name not in RAW_FIELDS]
    return (
        raw.withColumns(parse_exprs)
        .withColumns(cast_exprs)
        .select(*extra_cols, *LOADED_COLUMNS)
    )
