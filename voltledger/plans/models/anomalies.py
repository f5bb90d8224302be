"""Anomaly scores for stored vehicles, with the top contributing feature for each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    lit,
    log,
    log2,
    sqrt,
    when,
    zeroifnull,
)

from voltledger.functions.geo import grid_cell
from voltledger.functions.text import normalize_label
from voltledger.operators.joins import lookup_join
from voltledger.operators.ordered import ordered_scan, rows_before
from voltledger.operators.peers import PeerLevels
from voltledger.operators.quantiles import exact_medians
from voltledger.sources.scratch import materialize

_PRODUCT = ["make", "model"]
_MEASURES = ["base_msrp", "electric_range"]

# For each feature, the last column is scored within the peer group defined by the other columns.
_FEATURES = {
    "model": _PRODUCT,
    "model_year": [*_PRODUCT, "model_year"],
    "ev_type": [*_PRODUCT, "ev_type"],
    "electric_range": ["electric_range_band"],
    "base_msrp": ["base_msrp_band"],
    "county": ["zip_code", "county"],
    "position": ["zip_code", "map_cell"],
}


def _extract_features(registrations: DataFrame) -> DataFrame:
    """Normalize labels and bucket price and range by their log2 ratio to the model's median."""
    labels = {name: normalize_label(name) for name in (*_PRODUCT, "county", "zip_code")}
    map_cell = concat(grid_cell("latitude", 1), lit("/"), grid_cell("longitude", 1))
    positive_measures = {name: when(col(name) > 0, col(name)) for name in _MEASURES}
    df = registrations.withColumns(
        {**labels, **positive_measures, "map_cell": map_cell}
    ).select("id", *labels, "model_year", "ev_type", "map_cell", *_MEASURES)
    median_cols = {name: f"usual_{name}" for name in _MEASURES}
    medians = exact_medians(df, _PRODUCT, _MEASURES).withColumnsRenamed(median_cols)
    bands = {
        f"{name}_band": F.round(log2(name) - log2(median_cols[name])).cast("int")
        for name in median_cols
    }
    return materialize(lookup_join(df, medians, _PRODUCT, "left").withColumns(bands))


def rank_anomalies(registrations: DataFrame) -> DataFrame:
    """Return ``rank_no``, ``id``, ``score`` and ``main_reason``; rank 1 is the most anomalous.

    A feature's rarity is the log ratio of the mode's frequency to the observed value's frequency
    in the vehicle's peer group, so it is 0 for the mode and low in small groups. The score is the
    L2 norm of the rarities, so one extreme feature outweighs several mildly rare ones. Missing
    values do not contribute to the score.
    """
    features_df = _extract_features(registrations)
    levels = PeerLevels(**_FEATURES)
    context_levels = PeerLevels(
        **{feature: columns[:-1] for feature, columns in _FEATURES.items()}
    )
    value_counts = materialize(
        levels.counts(features_df)
        .groupBy("level", "cell")
        .agg(F.sum("count").alias("n"))
        .withColumn("context", context_levels.cell(prefix="cell."))
    )
    mode_counts = value_counts.groupBy("level", "context").agg(
        F.max("n").alias("commonest")
    )
    rarities = lookup_join(value_counts, mode_counts, ["level", "context"]).select(
        log(col("commonest") / col("n")).alias("rarity"), "level", "cell"
    )
    sum_of_squares = sum(
        zeroifnull(feature["rarity"]) ** 2 for feature in levels.peers()
    )
    top_feature = greatest(*levels.peers())
    scored = materialize(
        levels.attach(features_df, rarities).select(
            "id",
            sqrt(sum_of_squares).alias("score"),
            when(top_feature["rarity"] > 0, top_feature["level"]).alias("main_reason"),
        )
    )
    ranked = ordered_scan(scored, [], [-col("score"), "id"], odder=rows_before())
    return ranked.select((col("odder") + 1).alias("rank_no"), *scored.columns)
