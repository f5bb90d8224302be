"""Joins between a large DataFrame and a lookup table, where the join key may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    getbit,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from voltledger.session import create_local_df, shuffle_partitions
from voltledger.sizing import fits_broadcast, is_stored, needs_shuffle
from voltledger.sources.scratch import materialize

ROWS_PER_SALT = 20_000
SALTS_PER_PARTITION = 4

_SAMPLED_PER_SALT = 200
_BLOOM_FILTER_WORDS = 2**19


def _require_same_types(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> None:
    """Require matching join key types, as salting hashes the key and hashes depend on the type."""
    left_types = dict(rows.dtypes)
    right_types = dict(lookup_df.dtypes)
    if any(left_types[name] != right_types[name] for name in on):
        raise TypeError(
            f"the join columns {list(on)} must have the same types on both sides"
        )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``rows`` with a lookup table; ``how`` is inner, left, semi or anti.

    A small lookup is broadcast and a large one uses a salted join. The planner treats an aggregate
    of a large table as large even when it is tiny, and Spark would shuffle all rows before finding
    out, so such a lookup is materialized first to measure its size. If ``rows`` is small and the
    lookup is large, a broadcast semi join filters the lookup first, without shuffling it.
    """
    _require_same_types(rows, lookup_df, on)
    if not (fits_broadcast(lookup_df) or is_stored(lookup_df)):
        lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(on), how)
    if needs_shuffle(rows):
        rows = materialize(rows)
    if fits_broadcast(rows):
        matched_df = lookup_df.join(broadcast(rows.select(*on)), list(on), "semi")
        return rows.join(matched_df, list(on), how)
    return salted_join(rows, lookup_df, on, how)


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prefilter ``rows`` without shuffling them, ahead of an exact join with ``keys_df``.

    The keys of ``keys_df`` are hashed into a Bloom filter of bounded size, so all matching rows are
    kept along with some false positives. If the session does not allow broadcasting the filter,
    ``rows`` is returned unchanged.
    """
    _require_same_types(rows, keys_df, on)
    key_hash = xxhash64(*on)
    word = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
    bit = shiftrightunsigned(key_hash, 58).cast("int")
    bitmask = bit_or(call_function("shiftleft", lit(1).cast("long"), bit))
    bitmap_df = materialize(
        keys_df.groupBy(word.alias("_word")).agg(bitmask.alias("_bits"))
    )
    if not fits_broadcast(bitmap_df):
        return rows
    might_match = (word == col("_word")) & (getbit("_bits", bit) == 1)
    return rows.join(broadcast(bitmap_df), might_match, "semi")


def _find_hot_keys(
    rows: DataFrame, key_hash: Column, rows_per_salt: int
) -> DataFrame | None:
    """Return each hot key's hash (``_tag``) and salt count (``_salts``), or None if none is hot.

    Salting affects only partitioning, never the join result, so a sample is enough to estimate salt
    counts. The list is capped so it can be broadcast; any key left out is smaller than a partition.
    """
    limit = SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    sample_fraction = min(1.0, _SAMPLED_PER_SALT / rows_per_salt)
    num_salts = ceil(col("count") / (sample_fraction * rows_per_salt))
    hot_keys_df = (
        rows.select(key_hash.alias("_tag"))
        .sample(sample_fraction, seed=0)
        .groupBy("_tag")
        .count()
        .where(num_salts > 1)
        .orderBy(desc("count"))
        .select("_tag", least(num_salts, lit(limit)).alias("_salts"))
    )
    top_keys = [row.asDict() for row in hot_keys_df.take(limit)]
    return (
        create_local_df(rows.sparkSession, top_keys, hot_keys_df.schema)
        if top_keys
        else None
    )


def split_hot_keys(rows: DataFrame, key: Column) -> tuple[DataFrame, DataFrame | None]:
    """Split rows by regular and hot keys (None if no key is hot). No key appears in both."""
    key_hash = xxhash64(key)
    hot_keys_df = _find_hot_keys(rows, key_hash, ROWS_PER_SALT)
    if hot_keys_df is None:
        return rows, None
    hot_hashes_df = broadcast(hot_keys_df.select("_tag"))
    is_hot = key_hash == col("_tag")
    return rows.join(hot_hashes_df, is_hot, "anti"), rows.join(
        hot_hashes_df, is_hot, "semi"
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``rows`` in proportion to its row count.

    Only the lookup rows of hot keys are replicated. The join key columns of ``rows`` are scanned
    once beforehand to find those keys.
    """
    _require_same_types(rows, lookup_df, on)
    key_hash = xxhash64(*on)
    hot_keys_df = _find_hot_keys(rows, key_hash, rows_per_salt)
    if hot_keys_df is None:
        return rows.join(lookup_df.hint("merge"), list(on), how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumn("_tag", key_hash).join(
            broadcast(hot_keys_df), "_tag", "left"
        )
        return joined_df.select(*df.columns, salt.alias("_salt"))

    num_salts = coalesce("_salts", lit(1))
    # The partition ID separates duplicate rows and, unlike a random salt, is stable on task retry.
    salted_df = add_salt(
        rows, pmod(F.hash(*rows.columns) % num_salts + spark_partition_id(), num_salts)
    )
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
