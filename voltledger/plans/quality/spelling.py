"""Canonicalize city names so that reports do not split a city across spelling variants."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    pandas_udf,
    sequence,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from voltledger.functions.columns import max_by_weight
from voltledger.functions.text import normalize_whitespace
from voltledger.operators.joins import lookup_join
from voltledger.sources.scratch import materialize


def _normalize_city(city: str) -> Column:
    """Apply NFC, lowercase and normalize whitespace. Uses a UDF as Spark has no built-in NFC."""

    @pandas_udf("string")
    def to_nfc_lowercase(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC").str.lower()

    return normalize_whitespace(to_nfc_lowercase(city))


def _wildcard_pattern_hashes(text: Column) -> Column:
    """Hash each pattern formed by replacing one code point with a wildcard or inserting a wildcard.

    Two distinct strings have an edit distance of 1 if and only if they share such a pattern.
    """

    def hash_patterns(replace_len: int) -> Column:
        return transform(
            sequence(lit(0), length(text) - replace_len),
            lambda pos: xxhash64(
                left(text, pos), pos, substr(text, pos + 1 + replace_len)
            ),
        )

    return concat(hash_patterns(replace_len=1), hash_patterns(replace_len=0))


def map_canonical_city_names(
    registrations: DataFrame, min_frequency_ratio: int = 10
) -> DataFrame:
    """Map each city spelling in a county to the most frequent spelling of its normalized form.

    A form at edit distance 1 takes precedence if it is at least ``min_frequency_ratio`` times as
    frequent (the ratio must exceed 1). To avoid pairwise comparison, only the most frequent form
    is kept for each wildcard pattern.
    """
    spellings = materialize(
        registrations.select("county", "city")
        .dropna()
        .groupBy("county", "city")
        .agg(count("*").alias("vehicles"))
        .withColumn("form", _normalize_city("city"))
    ).where(col("form") != "")
    patterns = (
        spellings.groupBy("county", "form")
        .agg(
            F.sum("vehicles").alias("weight"),
            max_by_weight("city", "vehicles").alias("usual"),
        )
        .withColumn("pattern", explode(_wildcard_pattern_hashes(col("form"))))
    )
    top_forms = patterns.groupBy("county", "pattern").agg(
        max_by_weight(struct("form", "weight", "usual"), "weight").alias("leader")
    )
    top_form = col("leader")
    dominant_form = when(
        top_form["weight"] >= col("weight") * min_frequency_ratio, top_form
    )
    corrections = (
        lookup_join(patterns, top_forms, ["county", "pattern"])
        .groupBy("county", "form", "usual")
        .agg(max_by_weight(dominant_form, top_form["weight"])["usual"].alias("target"))
    )
    return lookup_join(spellings, corrections, ["county", "form"]).select(
        "county",
        "city",
        "vehicles",
        coalesce("target", "usual").alias("canonical_city"),
    )
