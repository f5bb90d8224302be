"""Strict parsing and exact rounding of numbers.

Parsing takes two steps so that callers can distinguish invalid input from overflow: the
``*_numeral`` functions extract a numeric string of any size, and ``try_cast_numeric`` casts it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    lit,
    nullif,
    nullifzero,
    octet_length,
    regexp_extract,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from voltledger.functions.columns import ColumnOrName, as_column

# Spark's casts alone would also accept formats such as "1.5d", "0x1p3" and "NaN".
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _extract_numeric_string(text: ColumnOrName, pattern: str) -> Column:
    full_pattern = rf"\A\p{{IsWhite_Space}}*+({pattern})\p{{IsWhite_Space}}*+\z"
    return nullif(regexp_extract(text, full_pattern, 1), lit(""))


def integer_numeral(text: ColumnOrName) -> Column:
    """Return the stripped text if it is ASCII digits with an optional sign, else null."""
    return _extract_numeric_string(text, _INTEGER_PATTERN)


def number_numeral(text: ColumnOrName) -> Column:
    """Return the stripped text if it is a decimal number with an optional exponent, else null."""
    return _extract_numeric_string(text, _NUMBER_PATTERN)


def may_reach_a_billion(text: ColumnOrName) -> Column:
    """Flag text that has an exponent or is long enough to represent a billion or more."""
    text = as_column(text)
    return (octet_length(text) > 9) | text.contains("e") | text.contains("E")


def try_cast_numeric(numeric_str: Column, dtype: DataType) -> Column:
    """Cast a numeric string to an integer or decimal type, returning null if it does not fit.

    Rounding is half away from zero and uses the original digits, not a floating-point value. The
    approximate magnitude only keeps extreme exponents such as ``1e-999999999`` out of the decimal
    arithmetic.
    """
    if not isinstance(dtype, DecimalType):
        return numeric_str.try_cast(dtype)
    magnitude = F.abs(numeric_str.try_cast("double"))
    return (
        when(~(numeric_str.contains("e") | numeric_str.contains("E")), numeric_str)
        .when(magnitude < 1e-40, "0")
        .when(magnitude < 1e40, numeric_str)
        .try_cast(dtype)
    )


def exact_mean(total: ColumnOrName, count: ColumnOrName, dtype: DecimalType) -> Column:
    """Compute ``total / count``, rounded once to ``dtype``, half away from zero.

    The result is null if ``count`` is zero or the mean does not fit. Plain decimal division already
    rounds to an intermediate scale, and double rounding can leave the result off by a cent.
    """
    total, count = as_column(total), as_column(count)
    factor = 10**dtype.scale
    units = call_function(
        "div", F.abs(total) * (2 * factor) + count, nullifzero(count) * 2
    )
    signed_units = units * when(total < 0, -1).otherwise(1)
    return (signed_units.cast(DecimalType(20, 0)) / factor).try_cast(dtype)
