"""Exact nearest neighbour search by cosine similarity, without a full cross join."""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    sequence,
    sqrt,
    when,
    zeroifnull,
)

from voltledger.operators.joins import lookup_join
from voltledger.operators.ordered import ordered_scan, rows_before
from voltledger.operators.ranking import top_per_group
from voltledger.sources.scratch import materialize

BLOCK_SIZE = 512
RANK_PLACES = 9

_FEATURE_BATCH_SIZE = 2048
_ZONE_ANGLE = math.pi / 128
_ANGLE_TOLERANCE = 1e-3


def _tile_search(limit: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the ``applyInPandas`` function that finds each query item's top matches in one tile.

    Queries (``is_guest``) are scored against candidates (``is_host``) by matrix multiplication.
    """

    def search(tile: pd.DataFrame) -> pd.DataFrame:
        row_idx, items = pd.factorize(tile["item"], sort=True)
        col_idx, features = pd.factorize(tile["feature"])
        queries = np.unique(row_idx[tile["is_guest"]])
        candidates = np.unique(row_idx[tile["is_host"]])
        dot_products = np.zeros((len(queries), len(candidates)))
        squared_norms = np.zeros(len(items))
        for start in range(0, len(features), _FEATURE_BATCH_SIZE):
            in_batch = (col_idx >= start) & (col_idx < start + _FEATURE_BATCH_SIZE)
            matrix = np.zeros(
                (len(items), min(_FEATURE_BATCH_SIZE, len(features) - start))
            )
            matrix[row_idx[in_batch], col_idx[in_batch] - start] = tile["weight"][
                in_batch
            ]
            dot_products += matrix[queries] @ matrix[candidates].T
            squared_norms += (matrix**2).sum(axis=1)

        cosines = dot_products / np.sqrt(
            np.outer(squared_norms[queries], squared_norms[candidates])
        )
        eligible = (dot_products > 0) & (queries[:, None] != candidates)
        scores = np.where(eligible, cosines.round(RANK_PLACES), -1.0)
        top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :limit]
        matches = pd.DataFrame(
            {
                "item": items[queries].repeat(top_idx.shape[1]),
                "other": items[candidates[top_idx.ravel()]],
                "similarity": np.take_along_axis(cosines, top_idx, axis=1).ravel(),
                "level": np.take_along_axis(scores, top_idx, axis=1).ravel(),
            }
        )
        return matches[matches["level"] >= 0]

    return search


def _with_roles(df: DataFrame, guest: bool, host: bool) -> DataFrame:
    return df.withColumns({"is_guest": lit(guest), "is_host": lit(host)})


def _assign_blocks(entries: DataFrame, block_size: int) -> DataFrame:
    """Assign each item a ``block`` by its ``angle`` to the pivot, the sum of all vectors."""
    weight = col("weight").cast("double")
    pivot = entries.groupBy("feature").agg(F.sum(weight).alias("pivot"))
    pivot_norm = pivot.agg(sqrt(F.sum(col("pivot") ** 2))).scalar()
    angles = materialize(
        lookup_join(entries, pivot, ["feature"])
        .groupBy("item")
        .agg((F.sum(weight * col("pivot")) / sqrt(F.sum(weight**2))).alias("along"))
        .select("item", acos(least(col("along") / pivot_norm, lit(1.0))).alias("angle"))
    )
    ranked = ordered_scan(angles, [], ["angle", "item"], place=rows_before())
    block = floor(col("place") / block_size)
    return materialize(ranked.select("item", "angle", block.alias("block")))


def _candidate_blocks(
    blocks: DataFrame, local_matches: DataFrame, limit: int
) -> DataFrame:
    """List the other blocks (``visited``) that could hold a better match for each ``item``."""

    def zone(angle: Column) -> Column:
        return floor(angle / _ZONE_ANGLE)

    threshold = when(count("*") == limit, least(F.min("similarity"), lit(1.0)))
    angle = col("angle")
    radius = acos(zeroifnull("worst")) + _ANGLE_TOLERANCE
    search_zones = (
        blocks.join(
            local_matches.groupBy("item").agg(threshold.alias("worst")), "item", "left"
        )
        .withColumn(
            "zone", explode(sequence(zone(angle - radius), zone(angle + radius)))
        )
        .select("item", "block", "zone")
    )
    zones = blocks.select(
        zone(angle).alias("zone"), col("block").alias("visited")
    ).distinct()
    candidates = lookup_join(search_zones, zones, ["zone"]).where(
        col("visited") != col("block")
    )
    return materialize(candidates.drop("zone").distinct())


def most_similar(
    entries: DataFrame, limit: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each item's nearest neighbours as ``item``, ``rank_no``, ``other`` and ``similarity``.

    ``entries`` holds sparse vectors, with one positive ``weight`` per ``item`` and ``feature``
    (both strings). Neighbours must share a feature, and are ranked by similarity rounded to
    ``RANK_PLACES`` decimal places, then by name.

    Items are partitioned into blocks, and each task compares one pair of blocks. An item's own
    block is searched first to get a search radius. By the triangle inequality, a better neighbour's
    angle to the pivot must be within that radius of the item's, so blocks outside it are pruned.
    """

    def search(tiles: DataFrame, *tile_keys: str) -> DataFrame:
        schema = "item string, other string, similarity double, level double"
        return tiles.groupBy(*tile_keys).applyInPandas(_tile_search(limit), schema)

    blocks = _assign_blocks(entries, block_size)
    vectors = lookup_join(entries, blocks.drop("angle"), ["item"])
    local_matches = materialize(
        search(_with_roles(vectors, guest=True, host=True), "block")
    )

    probes = _candidate_blocks(blocks, local_matches, limit)
    queries = _with_roles(
        lookup_join(entries, probes, ["item"]), guest=True, host=False
    )
    candidates = lookup_join(
        _with_roles(vectors, guest=False, host=True).withColumnRenamed(
            "block", "visited"
        ),
        probes.drop("item").distinct(),
        ["visited"],
    )
    matches = local_matches.union(
        search(queries.unionByName(candidates), "block", "visited")
    )
    top_matches = top_per_group(matches, ["item"], [-col("level"), "other"], limit)
    return top_matches.select("item", "rank_no", "other", "similarity")
