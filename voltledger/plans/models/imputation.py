"""Peer-group imputation of price, range and vehicle type, with held-out accuracy.

These values are fixed per trim and model year rather than varying smoothly, so the model is a
lookup table of peer groups, from the exact trim to the whole fleet. It trains in one aggregation,
is robust to outliers, and falls back to a broader group for null, misspelt or unseen values.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    overlay,
    when,
    xxhash64,
    zeroifnull,
)

from voltledger.functions.columns import ColumnOrName, sum_where
from voltledger.functions.vehicles import (
    has_known_type,
    has_assessed_range,
    is_bev,
    is_priced,
)
from voltledger.operators.peers import PeerLevels
from voltledger.schema import BEV, PHEV

_TEST_SHARE = 0.2
_VIN_CHECK_DIGIT = 9


@dataclass(frozen=True)
class Predictions:
    """A model's predictions and its accuracy metrics on held-out data."""

    rows: DataFrame
    accuracy: DataFrame


def _peer_levels(fallback_col: str) -> PeerLevels:
    return PeerLevels(
        trim=["make", "model", "vin_pattern"],
        vin=["vin_pattern"],
        model_year=["make", "model", "model_year"],
        model=["make", "model"],
        kind=[fallback_col],
        fleet=[],
    )


def _assign_split(
    df: DataFrame, has_label: Column, columns: list[ColumnOrName], seed: int
) -> DataFrame:
    """Add ``split``, from a hash of the id, and ``vin_pattern``, the VIN with check digit masked."""
    hash_fraction = xxhash64(lit(seed), "id") / 2.0**64 + 0.5
    split = when(
        has_label, when(hash_fraction < _TEST_SHARE, "test").otherwise("train")
    )
    return df.select(
        "id",
        "make",
        "model",
        "model_year",
        *columns,
        overlay("vin_1_10", lit("_"), _VIN_CHECK_DIGIT).alias("vin_pattern"),
        split.otherwise("unlabelled").alias("split"),
    )


def _filter_split(df: DataFrame, split: str) -> DataFrame:
    return df.where(col("split") == split)


def _predict_median(
    df: DataFrame, label_col: str, pred_col: str, baseline: list[str]
) -> Predictions:
    """Predict the most specific peer median; compare with using only the ``baseline`` levels."""
    levels = _peer_levels("ev_type")
    predictions = levels.attach(
        df, levels.medians(_filter_split(df, "train"), label_col)
    ).select(
        "id",
        label_col,
        "split",
        coalesce(*levels.peers())["median"].alias(pred_col),
        coalesce(*levels.peers(*baseline))["median"].alias("baseline"),
    )
    accuracy = _filter_split(predictions, "test").agg(
        count("*").alias("test_rows"),
        avg(F.abs(col(pred_col) - col(label_col))).alias("mean_absolute_error"),
        avg(F.abs(col("baseline") - col(label_col))).alias("baseline_error"),
    )
    return Predictions(predictions.drop("baseline"), accuracy)


def predict_prices(registrations: DataFrame, seed: int = 0) -> Predictions:
    """Predict list prices from peer medians, with the overall median as the baseline."""
    df = _assign_split(registrations, is_priced(), ["ev_type", "base_msrp"], seed)
    return _predict_median(df, "base_msrp", "predicted_msrp", baseline=["fleet"])


def predict_ranges(registrations: DataFrame, seed: int = 0) -> Predictions:
    """Predict ranges from peer medians, with the vehicle type's median as the baseline."""
    # Treat null as its own type, using a sentinel that cannot collide with a stored type.
    type_key = coalesce(concat("ev_type", lit("=")), lit("")).alias("ev_type")
    df = _assign_split(
        registrations, has_assessed_range(), [type_key, "electric_range"], seed
    )
    return _predict_median(
        df, "electric_range", "predicted_range", baseline=["kind", "fleet"]
    )


def classify_types(registrations: DataFrame, seed: int = 0) -> Predictions:
    """Classify each vehicle as BEV or PHEV without using its range.

    Each peer group's BEV share is smoothed toward that of the next broader group, with a
    pseudocount of 0.5.
    """
    df = _assign_split(registrations, has_known_type(), ["ev_type"], seed)
    levels = _peer_levels("make")
    group_counts = (
        levels.counts(_filter_split(df, "train"), "ev_type")
        .groupBy("level", "cell")
        .agg(F.sum("count").alias("n"), sum_where(is_bev(), "count").alias("bev"))
    )
    probability = lit(0.5)
    for group in reversed(levels.peers()):
        bev_count = zeroifnull(group["bev"])
        group_size = zeroifnull(group["n"])
        probability = (bev_count + probability / 2) / (group_size + 0.5)
    predictions = (
        levels.attach(df, group_counts)
        .select("id", "ev_type", "split", probability.alias("bev_probability"))
        .withColumn(
            "predicted_type", when(col("bev_probability") >= 0.5, BEV).otherwise(PHEV)
        )
    )
    is_correct = col("predicted_type") == col("ev_type")
    accuracy = (
        _filter_split(predictions, "test")
        .groupBy("ev_type")
        .agg(
            count("*").alias("test_rows"),
            avg(is_correct.cast("int")).alias("share_right"),
        )
    )
    return Predictions(predictions, accuracy)
