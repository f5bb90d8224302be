"""Parsers for the publisher's vehicle type, price and point fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    forall,
    isnotnull,
    lit,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
)

from voltledger.functions import json
from voltledger.functions.columns import ColumnOrName, as_column, let
from voltledger.functions.numbers import number_numeral
from voltledger.functions.text import strip
from voltledger.schema import EV_TYPE_PREFIXES, EV_TYPES

# Fast path: nearly all points use one format, with plain numbers below 200, and skip JSON parsing.
_STANDARD_DEGREES_PATTERN = r"-?(?:1[0-9][0-9]|[1-9]?[0-9])(?:\.[0-9]++)?"
_STANDARD_POINT_PATTERN = rf'\A\{{"type":"Point","coordinates":\[{_STANDARD_DEGREES_PATTERN},{_STANDARD_DEGREES_PATTERN}\]\}}\z'


def canonical_type(raw: ColumnOrName) -> Column:
    """Return the full label for a known prefix, null for empty input, or else the stripped text."""
    raw = as_column(raw)
    stripped = strip(raw)
    label = when(raw.isin(*EV_TYPES), raw)
    for prefix, full_label in EV_TYPE_PREFIXES.items():
        label = label.when(stripped.startswith(prefix), full_label)
    return label.when(raw != "", stripped)


def price_numeral(raw: ColumnOrName) -> Column:
    """Extract the numeric string from a price, treating every comma as a thousands separator."""
    return number_numeral(replace(raw, lit(",")))


def _parse_point(raw: Column) -> Column:
    point = json.parse_object(
        json.quote_high_precision_numbers(raw), "coordinates: array<string>"
    )
    coordinates = let(
        transform(point["coordinates"], number_numeral),
        lambda pair: when((size(pair) == 2) & forall(pair, isnotnull), pair),
    )
    return when(raw.contains('"') & raw.contains("}"), coordinates)


def extract_coordinates(raw: ColumnOrName) -> Column:
    """Extract ``[longitude, latitude]`` from a GeoJSON point as numeric strings.

    The result is null unless the point has exactly two numeric coordinates.
    """
    raw = as_column(raw)
    fast_path = split(substring_index(substring_index(raw, "[", -1), "]", 1), ",")
    return when(raw.rlike(_STANDARD_POINT_PATTERN), fast_path).otherwise(
        _parse_point(raw)
    )


def extract_nonstandard_coordinates(raw: ColumnOrName) -> Column:
    """Parse a point like ``extract_coordinates``, but return null for the standard format.

    Coordinates in the standard format are already known to be small.
    """
    raw = as_column(raw)
    return when(~raw.rlike(_STANDARD_POINT_PATTERN), _parse_point(raw))
