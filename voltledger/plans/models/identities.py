"""Entity resolution that maps stored rows and feed records to distinct vehicles.

A trusted key identifies a vehicle despite location changes and typos. Observations without one are
matched by fingerprint: VIN prefix, price and a location attribute. Each fingerprint is aggregated
to a single lookup row, which avoids pairwise comparisons.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    levenshtein,
    lit,
    ltrim,
    min_by,
    nullif,
    posexplode,
    soundex,
    split,
    substring_index,
    transform,
    when,
)

from voltledger.functions.geo import is_valid_location
from voltledger.functions.text import normalize_label, strip
from voltledger.operators.graph import connected_components
from voltledger.operators.joins import lookup_join, bloom_prefilter
from voltledger.plans.loading.cleaning import clean_records
from voltledger.schema import KEY, RAW_FIELDS
from voltledger.sizing import bounded_tasks
from voltledger.sources.scratch import materialize
from voltledger.sources.tables import deduplicate_records

_FINGERPRINT = ["vin", "base_msrp", "strength", "place"]


def _normalize_code(col_name: str) -> Column:
    """Strip whitespace and leading zeros from a numeric code, returning null if it is empty."""
    return nullif(ltrim(strip(col_name), lit("0")), lit(""))


def _build_observations(registrations: DataFrame, feed: DataFrame) -> DataFrame:
    def normalize(df: DataFrame, source: str, id_col: str) -> DataFrame:
        return df.select(
            lit(source).alias("source"),
            col(id_col).alias("record_id"),
            KEY,
            _normalize_code(KEY).alias("key"),
            normalize_label("vin_1_10").alias("vin"),
            "base_msrp",
            substring_index(_normalize_code("zip_code"), "-", 1).alias("zip"),
            when(is_valid_location(), concat_ws(" ", "latitude", "longitude")).alias(
                "point"
            ),
            normalize_label("city").alias("city"),
        )

    records = clean_records(deduplicate_records(feed, *RAW_FIELDS))
    return normalize(registrations, "stored", "id").union(
        normalize(records, "feed", "seq")
    )


def _drop_placeholder_keys(observations: DataFrame) -> DataFrame:
    """Null out keys with no majority VIN prefix, unless they have just two, one edit apart."""
    is_typo = (count("*") == 2) & (levenshtein(F.min("vin"), F.max("vin")) == 1)
    placeholders = (
        observations.dropna(subset=["key", "vin"])
        .groupBy("key", "vin")
        .count()
        .groupBy("key")
        .agg(
            ((2 * F.max("count") <= F.sum("count")) & ~is_typo).alias("is_placeholder")
        )
        .where("is_placeholder")
    )
    return lookup_join(
        observations, materialize(placeholders), ["key"], "left"
    ).withColumn("key", when(col("is_placeholder").isNull(), col("key")))


def _fingerprints(observations: DataFrame, id_col: str) -> DataFrame:
    """Build up to three fingerprints per observation; a lower ``strength`` is a stronger match."""
    city_soundex = array_join(transform(split("city", " "), soundex), " ")
    locations = posexplode(array("zip", "point", city_soundex)).alias(
        "strength", "place"
    )
    return observations.select(id_col, "vin", "base_msrp", locations).dropna()


def _unambiguous_matches(unkeyed: DataFrame, keyed: DataFrame) -> DataFrame:
    """Map each ``node`` to a key (``holder``) if its best matching fingerprint has exactly one."""
    key_lookup = (
        bloom_prefilter(keyed, unkeyed, _FINGERPRINT)
        .groupBy(_FINGERPRINT)
        .agg(when(F.min("key") == F.max("key"), F.min("key")).alias("holder"))
    )
    return materialize(
        lookup_join(unkeyed, key_lookup, _FINGERPRINT)
        .groupBy("node")
        .agg(min_by("holder", "strength").alias("holder"))
        .dropna()
    )


def resolve_identities(registrations: DataFrame, feed: DataFrame) -> DataFrame:
    """Return ``source``, ``record_id``, raw key, ``vehicle_id`` and ``matched_by`` per observation.

    ``matched_by`` is ``key`` for a trusted key, and ``fingerprint`` if the strongest fingerprint
    shared with any keyed observation maps to exactly one key. The rest are ``unkeyed`` and grouped
    into connected components by shared fingerprints. Two trusted keys are never merged.
    """
    is_trusted = col("key").isNotNull()
    node = concat("source", lit(":"), "record_id")
    with bounded_tasks(
        registrations.sparkSession, registrations.count() + feed.count()
    ):
        df = _drop_placeholder_keys(
            materialize(_build_observations(registrations, feed))
        )
        keyed, unkeyed = df.where(is_trusted), df.where(~is_trusted).withColumn(
            "node", node
        )
        unkeyed = materialize(unkeyed)
        unkeyed_fingerprints = materialize(_fingerprints(unkeyed, "node"))
        matches = _unambiguous_matches(
            unkeyed_fingerprints, _fingerprints(keyed, "key")
        )

    unmatched = unkeyed_fingerprints.join(matches, "node", "anti").withColumnRenamed(
        "node", "source"
    )
    min_nodes = unmatched.groupBy(_FINGERPRINT).agg(F.min("source").alias("target"))
    clusters = connected_components(lookup_join(unmatched, min_nodes, _FINGERPRINT))

    keyed_id = concat(lit("key:"), coalesce("key", "holder"))
    vehicle_id = coalesce(keyed_id, "component", "node")
    matched_by = when(is_trusted, "key").when(col("holder").isNotNull(), "fingerprint")
    resolved = matches.unionByName(clusters, allowMissingColumns=True)
    return keyed.unionByName(
        unkeyed.join(resolved, "node", "left"), allowMissingColumns=True
    ).select(
        "source",
        "record_id",
        KEY,
        vehicle_id.alias("vehicle_id"),
        matched_by.otherwise("unkeyed").alias("matched_by"),
    )
