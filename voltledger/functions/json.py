"""Strict JSON parsing on top of ``from_json``.

By default, ``from_json`` accepts single quotes, ``NaN`` and trailing text, and it parses fractional
numbers as doubles. These helpers enforce strict syntax and keep precision without leaving the JVM.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    when,
    xxhash64,
)

from voltledger.functions.columns import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}

# The string and number tokens of RFC 8259.
STRING = r'"(?:[^"\\]++|\\.)*+"'
NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_DOUBLE_SAFE_NUMBER_PATTERN = r"-?[0-9.]{1,15}+(?:[eE][+-]?[0-9]{1,2}+)?+(?![0-9.eE])"

# A Unicode noncharacter, which is reserved for internal use by applications.
NUMBER_MARKER = chr(0xFDD0)


def parse_object(text: Column, *fields: str) -> Column:
    """Parse the given fields (``name: type``) of a JSON object into a struct.

    The result is null unless the text is exactly one strict JSON object whose fields match their
    types. The text is parsed between two sentinel objects containing its hash, so any leading or
    trailing content either causes a syntax error or displaces a sentinel.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(
        lit('{"doc":[{"_seal":'),
        sentinel,
        lit("},"),
        text,
        lit(',{"_seal":'),
        sentinel,
        lit("}]}"),
    )
    schema = (
        f"doc array<struct<{', '.join([*fields, '_seal: string'])}>>, _corrupt string"
    )

    def unwrap(parsed: Column) -> Column:
        sentinels = parsed["doc"]["_seal"]
        is_valid = (
            (size(sentinels) == 3)
            & (get(sentinels, 0) == sentinel)
            & (get(sentinels, 2) == sentinel)
        )
        return when(parsed["_corrupt"].isNull() & is_valid, get(parsed["doc"], 1))

    return let(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap)


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one strict JSON object."""
    return parse_object(text).isNotNull()


def blank_string_values(text: Column) -> Column:
    """Replace every string value in valid JSON with an empty string to expose the value types."""
    return regexp_replace(text, rf'({STRING}\s*+:)|(?=(")){STRING}', "$1$2$2")


def may_lose_precision(text: Column) -> Column:
    """Flag JSON whose numbers may lose precision as doubles. False positives are possible."""
    return text.rlike(r"[0-9](?:[0-9.]{15}|[eE][+-]?[0-9]{3,}+\s*+[,\]}])")


def quote_high_precision_numbers(text: Column, marker: str = "") -> Column:
    """Quote JSON numbers that may not fit a double, so that parsing preserves their digits.

    Invalid JSON stays invalid.
    """
    skip_pattern = rf'(?:[^"0-9-]++|{STRING}|{_DOUBLE_SAFE_NUMBER_PATTERN})*+'
    return regexp_replace(
        text, rf"\G({skip_pattern})({NUMBER_PATTERN})(?=\s*+[,\]}}])", f'$1"{marker}$2"'
    )


def restore_numbers(value: Column) -> Column:
    """Undo ``quote_high_precision_numbers(text, NUMBER_MARKER)`` in a parsed value.

    The value may be scalar or nested.
    """
    return regexp_replace(
        value,
        rf'"{NUMBER_MARKER}({NUMBER_PATTERN})"|\A{NUMBER_MARKER}({NUMBER_PATTERN})\z',
        "$1$2",
    )
