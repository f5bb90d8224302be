"""Deduplicate and match rows without a vehicle key, which are appended again on every reload."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    struct,
    when,
    zeroifnull,
)

from voltledger.functions.vehicles import has_key
from voltledger.operators.joins import lookup_join
from voltledger.schema import ATTRIBUTES, KEY
from voltledger.sources.scratch import materialize
from voltledger.sources.stored_table import ROWS_PART, StoredTable

REMOVED_DUPLICATES = "removed_copies"

_BLOCKING_KEYS = ["vin_1_10", "zip_code"]


def find_keyless_duplicates(registrations: DataFrame) -> DataFrame:
    """Find keyless rows that duplicate a lower-id row on all attributes, with the id to keep."""
    keyless = registrations.where(~has_key()).select(
        "id", struct(*ATTRIBUTES).alias("content")
    )
    duplicate_groups = (
        keyless.groupBy("content")
        .agg(F.min("id").alias("kept_id"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    return (
        lookup_join(keyless, duplicate_groups, ["content"])
        .where(col("id") != col("kept_id"))
        .drop("content")
    )


def remove_keyless_duplicates(table: StoredTable) -> DataFrame:
    """Deduplicate keyless rows, publish the table and return the removed duplicates."""
    snapshot = table.snapshot()
    rows = snapshot.read(ROWS_PART)
    draft = snapshot.write({REMOVED_DUPLICATES: find_keyless_duplicates(rows)})
    deduplicated = rows.join(draft.read(REMOVED_DUPLICATES), "id", "anti")
    return table.publish(draft.write({ROWS_PART: deduplicated})).read(
        REMOVED_DUPLICATES
    )


def suggest_keys(registrations: DataFrame) -> DataFrame:
    """Count candidate keys for each keyless row and return the key if the match is unique.

    Candidates match on VIN prefix, ZIP code and price; a null price on either side matches any
    price. To avoid pairwise comparison, each (VIN prefix, ZIP code) block is pre-aggregated to key
    counts, and each keyless row sums the counts that apply to it.
    """
    keyless = registrations.where(~has_key()).select("id", *_BLOCKING_KEYS, "base_msrp")
    keyed = registrations.where(has_key()).select(*_BLOCKING_KEYS, KEY, "base_msrp")
    candidates = materialize(
        lookup_join(
            keyed, keyless.select(_BLOCKING_KEYS).distinct(), _BLOCKING_KEYS, "semi"
        ).distinct()
    )
    unpriced = candidates.where(col("base_msrp").isNull()).drop("base_msrp")
    only_priced = lookup_join(candidates, unpriced, [*_BLOCKING_KEYS, KEY], "anti")

    key_stats = struct(count_distinct(KEY).alias("keys"), F.min(KEY).alias("key"))
    matched = keyless
    for name, df, join_keys in (
        ("any_price", candidates, _BLOCKING_KEYS),
        ("no_price", unpriced, _BLOCKING_KEYS),
        ("same_price", only_priced, [*_BLOCKING_KEYS, "base_msrp"]),
    ):
        matched = lookup_join(
            matched, df.groupBy(join_keys).agg(key_stats.alias(name)), join_keys, "left"
        )

    wildcard_match = when(col("base_msrp").isNull(), col("any_price")).otherwise(
        col("no_price")
    )
    candidate_count = zeroifnull(wildcard_match["keys"]) + zeroifnull("same_price.keys")
    return matched.select(
        "id",
        candidate_count.alias("candidates"),
        when(
            candidate_count == 1, coalesce(wildcard_match["key"], "same_price.key")
        ).alias("matched_key"),
    )
