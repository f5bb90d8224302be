"""String expressions that handle all Unicode whitespace consistently."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    lit,
    regexp_replace,
    split,
    transform,
    trim,
    upper,
    when,
)

from voltledger.functions.columns import ColumnOrName, as_column
from voltledger.schema import UNKNOWN

# The code points with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
_LATIN_SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0]
_OTHER_SPACES = [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
WHITE_SPACE = "".join(map(chr, _LATIN_SPACES + _OTHER_SPACES))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Strip the text and collapse each run of whitespace into a single space."""
    return trim(regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def is_non_empty(text: ColumnOrName) -> Column:
    """Check whether the text is neither null nor empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def or_unknown(name: str) -> Column:
    """Replace nulls in the named column with ``Unknown``, leaving empty strings unchanged."""
    return coalesce(name, lit(UNKNOWN)).alias(name)


def split_names(text: ColumnOrName) -> Column:
    """Split a pipe-delimited string into distinct, stripped, non-empty names."""
    names = transform(split(text, r"\|"), strip)
    return array_distinct(array_remove(names, ""))


def normalize_label(text: ColumnOrName) -> Column:
    """Strip and upper-case a label for comparison, returning null if it is empty or ``Unknown``."""
    label = upper(strip(text))
    return when(~label.isin("", UNKNOWN.upper()), label)
