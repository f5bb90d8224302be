"""Count and number rows by an integer position, without shuffling the rows themselves.

Positions may have gaps, and duplicate positions count once. They are stored in a bitmap, with 64
consecutive positions per word. Each task packs its own rows, so only the words are shuffled and
sorted: one word per 64 rows at best, and one per row at worst.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    shiftright,
    zeroifnull,
)

from voltledger.functions.columns import ColumnOrName
from voltledger.operators.joins import lookup_join
from voltledger.operators.ordered import ordered_scan, sum_before
from voltledger.sizing import fits_broadcast


def _word(position: str) -> Column:
    return shiftright(position, 6).alias("word")


def _bit_offset(position: str) -> Column:
    return col(position).bitwiseAND(63).cast("int")


def _shift_left(bits: Column, num_bits: Column) -> Column:
    return call_function("shiftleft", bits.cast("long"), num_bits)


def build_position_bitmap(
    df: DataFrame, keys: Sequence[ColumnOrName], position: str
) -> DataFrame:
    """Return the position bitmask ``bits`` and lowest position ``first`` per group and ``word``."""
    return df.groupBy(*keys, _word(position)).agg(
        bit_or(_shift_left(lit(1), _bit_offset(position))).alias("bits"),
        F.min(position).alias("first"),
    )


def bitmap_cardinality() -> Column:
    """Count the distinct positions in a row of ``build_position_bitmap`` output."""
    return zeroifnull(bit_count("bits"))


def number_positions(
    df: DataFrame, bitmap: DataFrame, key: str, position: str
) -> DataFrame:
    """Add ``number``, the row's 1-based rank in the whole bitmap, ordered by key and position.

    Any extra columns of ``bitmap`` are added too. A word holds at most 64 positions, so the join
    has no hot key as long as ``df`` has no duplicates.
    """
    offsets = ordered_scan(
        bitmap, [], [key, "word"], start=sum_before(bitmap_cardinality())
    )
    prefix_bits = _shift_left(col("bits"), 63 - _bit_offset(position))
    return (
        df.select("*", _word(position))
        .join(
            broadcast(offsets) if fits_broadcast(bitmap) else offsets.hint("merge"),
            [key, "word"],
        )
        .withColumn("number", col("start") + bit_count(prefix_bits))
        .drop("word", "bits", "first", "start")
    )


def mark_positions(
    df: DataFrame, bitmap: DataFrame, key: str, position: str
) -> DataFrame:
    """Add ``is_marked``, which is true if the row's position is set in ``bitmap`` for its key."""
    keyed = df.select("*", _word(position))
    joined = lookup_join(
        keyed, bitmap.select(key, "word", "bits"), [key, "word"], "left"
    )
    is_marked = getbit(zeroifnull("bits"), _bit_offset(position)) == 1
    return joined.select(*df.columns, is_marked.alias("is_marked"))


def exclude_positions(df: DataFrame, bitmap: DataFrame, position: str) -> DataFrame:
    """Drop rows whose position is set in ``bitmap``, which may have several rows per word."""
    needed_words = df.select(_word(position)).distinct()
    masks = (
        lookup_join(bitmap, needed_words, ["word"], "semi")
        .groupBy("word")
        .agg(bit_or("bits"))
    )
    keyed = df.select("*", _word(position))
    joined = lookup_join(keyed, masks.toDF("word", "bits"), ["word"], "left")
    return joined.where(getbit(zeroifnull("bits"), _bit_offset(position)) == 0).drop(
        "word", "bits"
    )
