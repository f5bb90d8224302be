"""Near-duplicate vector detection with cross-polytope locality-sensitive hashing (LSH).

Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015. A vector is rotated by three
passes of random sign flips and a fast Hadamard transform, then hashed to the nearest signed axis.
Each table combines several such hashes into a bucket key. A vector is indexed in one bucket per
table and probes the next most likely ones. Candidate pairs are verified by exact cosine similarity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    exists,
    forall,
    lit,
    sqrt,
    when,
    xxhash64,
    zip_with,
)

from voltledger.llm.arrays import RaggedArray, chunk_slices, mix_hashes
from voltledger.llm.keys import assign_row_keys
from voltledger.llm.linking import SLICE_ITEMS, Similarity, link_rows
from voltledger.llm.tasks import Batches, Columns, map_batches
from voltledger.sources.scratch import materialize_with_cleanup

_PASSES = 3
_MIN_DIMENSIONS = 16
_CHUNK_VALUES = 2**16
_TRIAL_PAIRS = 2000

# Buckets in a table per probe made, so that unrelated vectors rarely collide.
_BUCKETS_PER_PROBE = 4


def _normalize_rows(vectors: RaggedArray, width: int) -> np.ndarray:
    """Return the vectors scaled to unit length and zero-padded to ``width`` components."""
    matrix = np.zeros((len(vectors.offsets) - 1, width))
    matrix[np.arange(width) < vectors.lengths[:, None]] = vectors.values
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns of power-of-two length."""
    axes, count = columns.shape
    for level in range(axes.bit_length() - 1):
        halves = columns.reshape(-1, 2, count << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(axes, count) / math.sqrt(axes)


@dataclass(frozen=True)
class LshParams:
    """Multi-probe LSH settings: ``tables`` tables, each with ``hashes`` hashes and ``probes``."""

    axes: int
    hashes: int
    probes: int
    seed: int
    tables: int = 1

    def buckets(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each row's bucket keys in one table: its own, then the nearest ones to probe."""
        rng = np.random.default_rng([self.seed, table])
        keys = mix_hashes(np.full((len(unit_vectors), 1), table + 1, np.uint64))
        costs = np.zeros((len(unit_vectors), 1))
        for passes in rng.choice([-1.0, 1.0], (self.hashes, _PASSES, self.axes, 1)):
            rotated = np.ascontiguousarray(unit_vectors.T)
            for signs in passes:
                rotated = hadamard_transform(rotated * signs)
            nearest = np.argsort(-np.abs(rotated.T), axis=1)[:, : self.probes]
            projections = np.take_along_axis(rotated.T, nearest, axis=1)
            vertices = (2 * nearest + (projections < 0)).astype(np.uint64)
            gaps = (np.abs(projections[:, :1]) - np.abs(projections)) ** 2
            keys = mix_hashes(keys[:, :, None] + vertices[:, None]).reshape(
                len(unit_vectors), -1
            )
            costs = (costs[:, :, None] + gaps[:, None]).reshape(len(unit_vectors), -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys = np.take_along_axis(keys, best, 1)
            costs = np.take_along_axis(costs, best, 1)
        return keys.view(np.int64)


def tune_lsh_params(
    count: int, dimensions: int, threshold: float, recall: float, probes: int, seed: int
) -> LshParams:
    """Choose enough hashes to separate ``count`` vectors and enough tables to reach ``recall``.

    The per-table collision probability is estimated from random pairs exactly at the threshold.
    """
    axes = max(_MIN_DIMENSIONS, 1 << (dimensions - 1).bit_length())
    hashes = math.ceil(math.log(_BUCKETS_PER_PROBE * probes * count, 2 * axes))
    lsh = LshParams(axes, hashes, probes, seed)
    left, orthogonal = np.random.default_rng(seed).normal(size=(2, _TRIAL_PAIRS, axes))
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    orthogonal -= left * (left * orthogonal).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
    left_keys = lsh.buckets(left, 0)
    right_keys = lsh.buckets(right, 0)
    hits = (
        ((left_keys == right_keys[:, :1]) | (right_keys == left_keys[:, :1]))
        .any(axis=1)
        .sum()
    )
    collision_prob = (hits + 1) / (_TRIAL_PAIRS + 2)
    return replace(lsh, tables=math.ceil(math.log(1 - recall, 1 - collision_prob)))


def _assign_probe_buckets(items: DataFrame, **settings: float) -> DataFrame:
    count, dimensions = items.agg(F.count("*"), F.max("size")).first()
    lsh = tune_lsh_params(count or 1, dimensions or 1, **settings)

    def hash_vectors(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            item_ids = batch["item"].to_numpy()
            vectors = RaggedArray.of(batch["payload"])
            for chunk in chunk_slices(np.full(len(batch), lsh.axes), _CHUNK_VALUES):
                unit_vectors = _normalize_rows(vectors.part(chunk), lsh.axes)
                buckets = np.stack(
                    [lsh.buckets(unit_vectors, t) for t in range(lsh.tables)], 1
                )
                row, _, probe = np.indices(buckets.shape).reshape(3, -1)
                sizes = vectors.lengths[chunk][row]
                yield item_ids[chunk][row], sizes, buckets.ravel(), probe == 0

    schema = "item long, size long, block long, resides boolean"
    return map_batches(items.select("item", "payload"), hash_vectors, schema)


def _match_matrix(
    left: RaggedArray, right: RaggedArray, threshold: float
) -> np.ndarray:
    left_lengths = left.lengths
    right_lengths = right.lengths
    width = max(left_lengths.max(), right_lengths.max())
    cosines = _normalize_rows(left, width) @ _normalize_rows(right, width).T
    return (cosines >= threshold) & (left_lengths[:, None] == right_lengths)


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def _is_within_clique_radius(left: Column, right: Column, threshold: float) -> Column:
    """Check that two vectors are within half the threshold angle, with a margin for rounding.

    Always false for vectors of extreme magnitude.
    """
    min_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    left_norm_sq = _dot(left, left)
    right_norm_sq = _dot(right, right)
    is_in_range = left_norm_sq.between(1e-100, 1e100) & right_norm_sq.between(
        1e-100, 1e100
    )
    return is_in_range & (
        _dot(left, right) >= min_cosine * sqrt(left_norm_sq * right_norm_sq)
    )


def _vector_digest(vector: Column) -> Column:
    """Return a 128-bit hash of a finite, non-zero vector, or null for any other vector."""
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    hashes = [xxhash64(lit(salt), vector) for salt in range(2)]
    return when(is_finite & exists(vector, lambda x: x != 0), concat_ws(":", *hashes))


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    *,
    recall: float = 0.999,
    probes: int = 4,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    slice_items: int = SLICE_ITEMS,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (the smallest reachable id) and ``kept``.

    Pairs with cosine similarity below ``threshold``, in double precision, are never linked. A pair
    exactly at the threshold is found with probability about ``recall`` at any input size, closer
    pairs with higher probability, and identical vectors always. In each connected component, one
    row with the smallest id is kept.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different lengths. Every row is treated as a separate record, even if its id
    is null or duplicated. Other columns are ignored, and an empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and probes >= 1):
        raise ValueError(
            "threshold must be in (0, 1], recall in (0, 1) and probes positive"
        )
    similarity = Similarity(
        partial(
            _assign_probe_buckets,
            threshold=threshold,
            recall=recall,
            probes=probes,
            seed=seed,
        ),
        partial(_match_matrix, threshold=threshold),
        partial(_is_within_clique_radius, threshold=threshold),
    )
    keyed = assign_row_keys(vectors, id_column, vector_column)
    vector = col("value")
    rows = keyed.rows.select(
        "key", "id", _vector_digest(vector).alias("digest"), vector.alias("payload")
    )
    components = materialize_with_cleanup(
        lambda: link_rows(rows, similarity, slice_items)
    )
    return keyed.with_id_of(components, "component", "component_id").select(
        col("id").alias(id_column),
        "n_links",
        "component_id",
        (col("key") == col("component")).alias("kept"),
    )
