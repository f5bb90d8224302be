"""Exact Jaccard self-join of documents on their word shingles.

Intersection sizes are the product of the document-by-shingle incidence matrix with its transpose.
A set of ``n`` shingles must share at least ``ceil(threshold * n)`` of them with any match, and that
bound determines which blocks of the product can contain a link:

1. Rows with too many exclusive shingles are pruned. For most rows a sample of the shingles is
   enough to prove this, so most of the matrix is never shuffled.
2. Prefix filtering: with shingles ordered from rare to common, the prefixes of linked rows overlap
   (Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning", 2006). Shingles
   with the same first row form a block, and each row is assigned to the blocks of its prefix.
3. Within each block the full rows are multiplied tile by tile, and pairs below the minimum overlap
   for their two sizes are discarded.

Shingles are compared by their 64-bit hashes.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, desc, explode, lit, size

from voltledger.llm.arrays import (
    RaggedArray,
    row_change_mask,
    list_column,
    mix_hashes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from voltledger.llm.incidence import intersection_sizes
from voltledger.llm.keys import KeyedRows, shuffle_hash_join, assign_row_keys
from voltledger.llm.linking import SLICE_ITEMS, Similarity, link_rows
from voltledger.llm.tasks import Columns, map_texts
from voltledger.llm.words import split_words
from voltledger.operators.joins import lookup_join
from voltledger.sources.scratch import materialize, materialize_with_cleanup


def _shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct shingle hashes in ascending order."""
    words = split_words(texts)
    hashes = words.hashes()
    lengths = np.diff(words.offsets)
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    # Zero-pad each text so that one with fewer than `width` words still yields a shingle.
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(hashes) + width * len(texts), np.uint64)
    padded[concat_ranges(starts, lengths)] = hashes
    shingles = padded
    for shift in range(1, width):
        shingles = mix_hashes(shingles[:-1]) + padded[shift:]
    shingles = shingles[concat_ranges(starts, counts)].view(np.int64)
    offsets = lengths_to_offsets(counts)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    distinct_indices = np.flatnonzero(
        row_change_mask(shingles, parent_indices(offsets))
    )
    return RaggedArray(
        shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)
    )


def _count_exclusive_shingles(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``key`` and ``own``, a lower bound on the number of shingles unique to that row."""
    # Sampling twice the allowed fraction of exclusive shingles is enough to prune a unique text.
    sample_cutoff = int(2 * (1 - threshold) * 2**16)

    def sample_shingles(texts: pa.Array, keys: pa.Array) -> Columns:
        sets = _shingle_sets(texts, width)
        is_sampled = (sets.values & 0xFFFF) < sample_cutoff
        return (
            sets.values[is_sampled],
            keys.to_numpy()[parent_indices(sets.offsets)[is_sampled]],
        )

    return (
        map_texts(
            docs.select("value", "key"), sample_shingles, "shingle long, key long"
        )
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("key").alias("key"))
        .where("holders = 1")
        .groupBy("key")
        .agg(F.count("*").alias("own"))
    )


def _build_shingle_rows(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute ``n_shingles`` for every row, plus the shingle set and digest for candidate rows."""

    def shingle_batch(
        texts: pa.Array, keys: pa.Array, ids: pa.Array, exclusive_counts: pa.Array
    ) -> Columns:
        sets = _shingle_sets(texts, width)
        sizes = sets.lengths
        max_overlap = sizes - exclusive_counts.fill_null(0).to_numpy()
        candidate_mask = (sizes > 0) & (
            max_overlap * threshold.denominator >= sizes * threshold.numerator
        )
        digests = [
            xxhash.xxh3_128_digest(values) if is_candidate else None
            for values, is_candidate in zip(
                np.split(sets.values, sets.offsets[1:-1]), candidate_mask
            )
        ]
        payloads = list_column(
            sets.values[np.repeat(candidate_mask, sizes)],
            lengths_to_offsets(sizes * candidate_mask),
        )
        return keys, ids, sizes, digests, payloads

    exclusive_counts = materialize(_count_exclusive_shingles(docs, width, threshold))
    id_type = dict(docs.dtypes)["id"]
    return map_texts(
        shuffle_hash_join(docs, exclusive_counts).select("value", "key", "id", "own"),
        shingle_batch,
        f"key long, id {id_type}, n_shingles long, digest binary, payload array<long>",
    )


def _prefix_filter_blocks(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to the blocks of its prefix: the rarest shingles, which a match must overlap."""
    item_shingles = items.select("item", "size", explode("payload").alias("shingle"))
    shared_shingles = (
        item_shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("item").alias("block"))
        .where("holders > 1")
    )
    frequency_window = Window.partitionBy("item").orderBy(
        desc("holders"), desc("block")
    )
    scaled_min_overlap = col("size").cast("long") * threshold.numerator
    return (
        lookup_join(item_shingles, shared_shingles, ["shingle"])
        .groupBy("item", "size", "holders", "block")
        .count()
        .withColumn("reachable", F.sum("count").over(frequency_window))
        .where(col("reachable") * threshold.denominator >= scaled_min_overlap)
        .select("item", "size", "block", lit(True).alias("resides"))
        .distinct()
    )


def _match_matrix(
    left: RaggedArray, right: RaggedArray, threshold: Fraction
) -> np.ndarray:
    numerator, denominator = threshold.as_integer_ratio()
    size_sums = left.lengths[:, None] + right.lengths
    return (
        intersection_sizes(left, right) * (numerator + denominator)
        >= size_sums * numerator
    )


def _is_within_clique_radius(
    left: Column, right: Column, threshold: Fraction
) -> Column:
    numerator, denominator = ((1 + threshold) / 2).as_integer_ratio()
    overlap = size(array_intersect(left, right)).cast("long")
    return (
        overlap * (numerator + denominator)
        >= (size(left) + size(right)).cast("long") * numerator
    )


def _cluster_documents(
    docs: KeyedRows, width: int, threshold: float, slice_items: int, *, count: bool
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    steps = (
        partial(step, threshold=exact_threshold)
        for step in (_prefix_filter_blocks, _match_matrix, _is_within_clique_radius)
    )
    link = partial(
        link_rows, similarity=Similarity(*steps), slice_items=slice_items, count=count
    )
    return materialize_with_cleanup(
        lambda: link(_build_shingle_rows(docs.rows, width, exact_threshold))
    )


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    slice_items: int = SLICE_ITEMS,
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Two rows are linked if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``threshold``, compared as an exact fraction. Words are split on ASCII whitespace, and A to Z
    are lowercased. ``component_id`` is the smallest id in the row's connected component.

    A text with fewer than ``width`` words is one shingle. Null texts and texts with no words match
    nothing. Each row is a separate document, even if its id is null or duplicated. Other columns
    are ignored, and empty input returns no rows.
    """
    keyed = assign_row_keys(docs, id_column, text_column)
    clusters = _cluster_documents(keyed, width, threshold, slice_items, count=True)
    with_component_ids = keyed.with_id_of(clusters, "component", "component_id")
    return with_component_ids.select(
        col("id").alias(id_column), "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    slice_items: int = SLICE_ITEMS,
) -> DataFrame:
    """Keep one row with the smallest id per ``jaccard_join`` component, preserving all columns.

    Links are not counted, so near-duplicates that are already connected are not compared again.
    """
    keyed = assign_row_keys(docs, id_column, text_column)
    clusters = _cluster_documents(keyed, width, threshold, slice_items, count=False)
    duplicate_keys = clusters.where(col("key") != col("component")).select("key")
    return shuffle_hash_join(keyed.rows, duplicate_keys, how="anti").select("row.*")
