"""Data quality checks on the raw feed for values that would fail a load or be silently lost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    count,
    count_distinct,
    find_in_set,
    lit,
    split,
    stack,
    struct,
    when,
)

from voltledger.functions.columns import max_by_weight, sum_where
from voltledger.functions.fields import canonical_type
from voltledger.functions.text import is_non_empty, strip
from voltledger.functions.vehicles import has_key
from voltledger.operators.joins import lookup_join
from voltledger.operators.numbering import build_position_bitmap, bitmap_cardinality
from voltledger.plans.loading.cleaning import validate_records, clean_records, is_valid
from voltledger.schema import EV_TYPES, KEY, POINT, RAW_ATTRIBUTES
from voltledger.sources.scratch import materialize
from voltledger.sources.tables import deduplicate_records

# Maps each raw numeric field to the target columns it populates.
_NUMERIC_FIELDS = {
    "model_year": ["model_year"],
    "electric_range": ["electric_range"],
    "base_msrp": ["base_msrp"],
    POINT: ["latitude", "longitude"],
}
_PARSE_OUTCOMES = ("missing", "unparsable", "too_large", "parsed")


def find_duplicate_keys(feed: DataFrame) -> DataFrame:
    """Find keys with multiple records in a load. ``versions`` is 1 for exact duplicates."""
    keyed = feed.where(has_key())
    group_cols = ["load_id", KEY]
    duplicate_keys = materialize(
        keyed.groupBy(group_cols)
        .agg(
            count_distinct("seq").alias("records"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .where(col("records") > 1)
    )
    version_counts = (
        lookup_join(
            keyed.select(*group_cols, *RAW_ATTRIBUTES),
            duplicate_keys,
            group_cols,
            "semi",
        )
        .distinct()
        .groupBy(group_cols)
        .agg(count("*").alias("versions"))
    )
    return duplicate_keys.join(version_counts, group_cols)


def find_unknown_types(feed: DataFrame) -> DataFrame:
    """Find records whose vehicle type is present but not one of ``EV_TYPES``."""
    invalid_records = feed.where(~canonical_type("ev_type").isin(*EV_TYPES))
    return (
        deduplicate_records(invalid_records, "load_id", KEY, "ev_type")
        .withColumnRenamed("ev_type", "raw_type")
        .withColumn("cleaned_type", strip("raw_type"))
    )


def find_numeric_overflows(feed: DataFrame) -> DataFrame:
    """Find raw values that parse as numbers but overflow their target column type."""
    raw_values = [
        col(field).alias(column)
        for field, columns in _NUMERIC_FIELDS.items()
        for column in columns
    ]
    return (
        validate_records(feed)
        .where(~is_valid())
        .unpivot(
            ["seq", "load_id", KEY, "faults"], raw_values, "column_name", "raw_value"
        )
        .where(find_in_set("column_name", "faults") > 0)
        .select("seq", "column_name", "load_id", KEY, "raw_value")
        .distinct()
    )


def summarize_parse_outcomes(feed: DataFrame) -> DataFrame:
    """Count parse outcomes per load and numeric field, with the most frequent unparsable value."""
    failed_columns = split("faults", ",")
    stack_args = []
    for field, columns in _NUMERIC_FIELDS.items():
        raw_text = col("raw")[field]
        outcome = (
            when(
                ~is_valid() & arrays_overlap(failed_columns, lit(columns)), "too_large"
            )
            .when(col(columns[0]).isNotNull(), "parsed")
            .when(is_non_empty(strip(raw_text)), "unparsable")
            .otherwise("missing")
        )
        stack_args += [lit(field), outcome, raw_text]

    outcome, group_cols = col("outcome"), ["load_id", "field_name", "outcome", "text"]
    field_outcomes = (
        clean_records(
            validate_records(feed).withColumn("raw", struct(*_NUMERIC_FIELDS))
        )
        .select(
            "seq",
            "load_id",
            stack(lit(len(_NUMERIC_FIELDS)), *stack_args).alias(*group_cols[1:]),
        )
        .withColumn("text", when(outcome == "unparsable", col("text")))
    )
    return (
        build_position_bitmap(field_outcomes, group_cols, "seq")
        .groupBy(group_cols)
        .agg(F.sum(bitmap_cardinality()).alias("count"))
        .groupBy("load_id", "field_name")
        .agg(
            *(
                sum_where(outcome == name, "count").alias(name)
                for name in _PARSE_OUTCOMES
            ),
            max_by_weight("text", "count").alias("top_unparsable"),
        )
    )


def shared_keys(feed: DataFrame) -> DataFrame:
    """Find keys with multiple VIN prefixes, where an upsert would merge different vehicles."""
    conflicting_keys = materialize(
        feed.where(has_key())
        .groupBy(KEY)
        .agg(count_distinct("vin_1_10").alias("vins"))
        .where(col("vins") > 1)
    )
    records = lookup_join(
        feed.select(KEY, "vin_1_10", "load_id", "seq"), conflicting_keys, [KEY], "semi"
    )
    load_counts = records.groupBy(KEY).agg(count_distinct("load_id").alias("loads"))
    total_records = (
        build_position_bitmap(feed, [], "seq").agg(F.sum(bitmap_cardinality())).scalar()
    )
    return (
        records.groupBy(KEY, "vin_1_10")
        .agg(count_distinct("seq").alias("n"))
        .groupBy(KEY)
        .agg(
            F.sum("n").alias("records"),
            count("vin_1_10").alias("vins"),
            max_by_weight("vin_1_10", "n").alias("top_vin"),
        )
        .join(load_counts, KEY)
        .select(KEY, "records", "vins", "loads", "top_vin")
        .withColumn("feed_share", col("records") / total_records)
    )
