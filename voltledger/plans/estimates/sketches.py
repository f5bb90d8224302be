"""Approximate aggregations using Spark's mergeable, bounded-size sketches."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    to_json,
    xxhash64,
)

from voltledger.functions.text import or_unknown
from voltledger.functions.vehicles import has_key
from voltledger.operators.joins import lookup_join
from voltledger.operators.ordered import ordered_scan, rows_before
from voltledger.schema import KEY
from voltledger.session import shuffle_partitions
from voltledger.sources.scratch import materialize

# Rank error 0.05%; standard errors of about 0.8% for distinct counts and 0.6% for set sizes.
_QUANTILE_ACCURACY = 2000
_HLL_BITS = 14
_THETA_BITS = 15

# A frequent-items sketch of this size has a count error below 0.035% of the total row count.
_TRACKED_ITEMS = 10_000
_FREQUENCY_MARGIN = 0.0005


def _key_hash() -> Column:
    """Hash the vehicle key, because sketches ignore the empty string, which is a valid key."""
    return xxhash64(KEY)


def price_quantiles(registrations: DataFrame, min_prices: int = 10) -> DataFrame:
    """Estimate median, p90 and p99 MSRP per ZIP code, plus an overall row with a null ZIP code."""
    fractions = {"median_msrp": 0.5, "p90_msrp": 0.9, "p99_msrp": 0.99}
    quantiles = percentile_approx(
        "base_msrp", list(fractions.values()), _QUANTILE_ACCURACY
    )
    return (
        registrations.dropna(subset=["zip_code", "base_msrp"])
        .rollup("zip_code")
        .agg(
            count("*").alias("n"),
            *(quantiles[i].alias(n) for i, n in enumerate(fractions)),
        )
        .where(col("zip_code").isNull() | (col("n") >= min_prices))
    )


def county_sketches(feed: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of vehicle keys per load and county."""
    return (
        feed.where(has_key())
        .groupBy("load_id", or_unknown("county"))
        .agg(hll_sketch_agg(_key_hash(), _HLL_BITS).alias("sketch"))
    )


def distinct_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate each county's per-load and cumulative distinct vehicles from saved sketches.

    Sketch unions are idempotent, so saving a load twice does not affect the result.
    """
    cumulative = hll_union_agg("sketch").over(
        Window.partitionBy("county").orderBy("load_id")
    )
    return (
        sketches.groupBy("load_id", "county")
        .agg(hll_union_agg("sketch").alias("sketch"))
        .select(
            "load_id",
            "county",
            hll_sketch_estimate("sketch").alias("vehicles"),
            hll_sketch_estimate(cumulative).alias("vehicles_to_date"),
        )
    )


def frequent_models(feed: DataFrame, share: float = 0.005) -> DataFrame:
    """Find raw make, model and year combinations that make up at least ``share`` of feed rows.

    Combinations up to 0.1% below the threshold may also be returned. Per-task sketches are merged
    in two stages so that no single task receives them all.
    """
    if share <= 2 * _FREQUENCY_MARGIN:
        raise ValueError(f"share must be above {2 * _FREQUENCY_MARGIN}")
    fields = ("make", "model", "model_year")
    min_share = share - _FREQUENCY_MARGIN
    max_items = lit(_TRACKED_ITEMS)
    sketch = call_function("approx_top_k_accumulate", col("item"), max_items)
    merged = call_function("approx_top_k_combine", col("sketch"), max_items)
    top_k = call_function(
        "approx_top_k_estimate", merged, lit(math.ceil(2 / min_share))
    )
    parsed_item = from_json("item", "array<string>")
    items = feed.dropna(subset=fields).select(to_json(array(*fields)).alias("item"))
    # Spark cannot combine zero sketches, so add a null item to keep the input non-empty.
    return (
        items.union(feed.sparkSession.range(1).select(lit(None)))
        .withColumn(
            "merger", pmod(spark_partition_id(), shuffle_partitions(feed.sparkSession))
        )
        .groupBy("merger")
        .agg(count("item").alias("rows"), sketch.alias("sketch"))
        .agg(F.sum("rows").alias("total_rows"), top_k.alias("top"))
        .select(inline("top"), "total_rows")
        .dropna()
        .where(col("count") >= min_share * col("total_rows"))
        .select(
            *(parsed_item[i].alias(name) for i, name in enumerate(fields)),
            col("count").alias("deliveries"),
            "total_rows",
        )
    )


def load_overlap(feed: DataFrame) -> DataFrame:
    """Estimate the size of the key union and intersection for every pair of loads.

    Each load is aggregated into one theta sketch, so the cost per pair is independent of load size.
    """
    sketches = materialize(
        feed.where(has_key())
        .groupBy("load_id")
        .agg(theta_sketch_agg(_key_hash(), _THETA_BITS).alias("sketch"))
    )
    loads = materialize(ordered_scan(sketches, [], ["load_id"], place=rows_before()))
    later_loads = (
        loads.toDF("load_b", "sketch_b", "place")
        .where(col("place") > 0)
        .withColumn("place", explode(sequence(lit(0), col("place") - 1)))
    )
    union_size = theta_sketch_estimate(theta_union("sketch_a", "sketch_b", _THETA_BITS))
    overlap = theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b"))
    return (
        lookup_join(later_loads, loads.toDF("load_a", "sketch_a", "place"), ["place"])
        .select(
            "load_a",
            "load_b",
            union_size.alias("either_keys"),
            overlap.alias("shared_keys"),
        )
        .withColumn("shared_keys", least("shared_keys", "either_keys"))
    )
