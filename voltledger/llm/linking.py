"""Exact link counts and connected components from candidate blocks, without a row per pair.

Rows with the same payload, such as a shingle set or a vector, are deduplicated into one *item*. The
caller assigns items to *blocks*; two items are compared if they share a block in which at least one
of them has ``resides`` set. Three techniques limit the cost of a heavily skewed block:

- Items within half the link distance of a common leader are all linked to each other, by the
  triangle inequality. Links within such a *clique* are counted without pairwise comparison.
- The remaining items are split into slices of bounded size, and each pair of slices, a *tile*, is
  compared as a matrix on any executor.
- A tile returns one row per linked item: its link count and one edge of a spanning forest.

When only the components are needed, items already known to be connected are not compared either.
A first pass compares each slice of a large block with at most three others. The resulting
components replace the cliques, so the work on a group of near-duplicates is linear in its size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from voltledger.llm.arrays import RaggedArray
from voltledger.llm.incidence import intersection_sizes
from voltledger.llm.keys import shuffle_hash_join
from voltledger.llm.tasks import Columns, map_groups
from voltledger.operators.graph import connected_components
from voltledger.operators.joins import lookup_join
from voltledger.sources.scratch import materialize

SLICE_ITEMS = 1024

# A long payload counts as several items towards a slice's capacity.
_VALUES_PER_ITEM = 512

# A few full tiles would leave most cores idle, so split _FINENESS times finer, up to _FINE_SLICES.
_FINE_SLICES, _FINENESS = 24, 10

# Maps a slice index and the number of candidate slices to the slices to compare it with.
PairPredicate = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Similarity:
    """Blocking and comparison functions for one payload type.

    ``blocks`` maps items (``item``, ``size``, ``payload``) to distinct rows of ``item``, ``size``,
    ``block`` and ``resides``. ``links`` returns the boolean match matrix for two slices of
    payloads. ``is_tight`` is true only for payloads within half the link distance.
    """

    blocks: Callable[[DataFrame], DataFrame]
    links: Callable[[RaggedArray, RaggedArray], np.ndarray]
    is_tight: Callable[[Column, Column], Column]


def _select_block_leaders(members: DataFrame, slice_items: int) -> DataFrame:
    """Select one item as ``leader`` for each ``block`` larger than one slice."""
    return materialize(
        members.groupBy("block")
        .agg(
            F.sum("room").alias("room"),
            min_by("item", xxhash64("item")).alias("leader"),
        )
        .where(col("room") > slice_items)
        .drop("room")
    )


def _find_cliques(
    members: DataFrame, items: DataFrame, similarity: Similarity, slice_items: int
) -> DataFrame:
    """Return ``item``, ``copies`` and ``clique`` for items close to a large block's leader."""
    leaders = _select_block_leaders(members, slice_items)
    if leaders.isEmpty():
        return items.select("item", "copies", col("item").alias("clique")).limit(0)
    item_leaders = (
        lookup_join(members, leaders, ["block"]).select("item", "leader").distinct()
    )
    centres = items.select("item", "payload").toDF("leader", "centre")
    return materialize(
        lookup_join(
            item_leaders.join(items, "item"),
            centres.join(leaders, "leader", "semi"),
            ["leader"],
        )
        .where(similarity.is_tight(col("payload"), col("centre")))
        .groupBy("item", "copies")
        .agg(min_by("leader", xxhash64("leader")).alias("clique"))
    )


def _plan_slices(members: DataFrame, slice_items: int) -> DataFrame:
    """Return the largest clique and the core and outer slice counts for each block to compare."""

    def count_slices(weight: Column) -> Column:
        fine_slices = least(ceil(weight * _FINENESS / slice_items), lit(_FINE_SLICES))
        return greatest(ceil(weight / slice_items), fine_slices)

    clique_weight = when(col("clique").isNotNull(), col("room"))
    core_weight = zeroifnull(F.max(clique_weight))
    return (
        members.groupBy("block", "clique")
        .agg(
            F.count("*").alias("n"),
            F.sum("room").alias("room"),
            F.max("resides").alias("any"),
        )
        .groupBy("block")
        .agg(
            ((F.sum("n") > 1) & F.max("any")).alias("has_pairs"),
            max_by("clique", clique_weight).alias("core"),
            count_slices(core_weight).alias("core_slices"),
            count_slices(F.sum("room") - core_weight).alias("outer_slices"),
        )
        .where(col("has_pairs") & (col("outer_slices") > 0))
        .drop("has_pairs")
    )


def _all_slices(_: Column, count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _adjacent_slices(own: Column, count: Column) -> Column:
    """Return a slice's parent and children in a binary tree. The root is its own parent."""
    adjacent = array(shiftright(greatest(own - 1, lit(0)), 1), 2 * own + 1, 2 * own + 2)
    return F.filter(adjacent, lambda index: index < count)


def _assign_tiles(
    members: DataFrame, items: DataFrame, slice_items: int, pair_slices: PairPredicate
) -> DataFrame:
    """Replicate each item per tile (``block``, ``low``, ``high``), with its lower-numbered blocks."""
    assignment = struct("block", "resides", "core", "core_slices", "outer_slices")
    assignments = (
        lookup_join(members, _plan_slices(members, slice_items), ["block"])
        .groupBy("item")
        .agg(F.min("clique").alias("clique"), collect_list(assignment).alias("seats"))
    )
    assigned_items = shuffle_hash_join(items, assignments, "item", "inner").select(
        "*", inline("seats")
    )
    slice_hash = xxhash64("block", "item")
    n_outer = col("outer_slices")
    n_core = col("core_slices")
    in_core = col("clique") == col("core")
    slice_id = when(in_core, n_outer + pmod(slice_hash, n_core)).otherwise(
        pmod(slice_hash, n_outer)
    )
    paired_slices = pair_slices(
        slice_id, when(in_core, n_outer).otherwise(n_outer + n_core)
    )
    lower_blocks = F.filter("seats", lambda entry: entry["block"] < col("block"))
    return assigned_items.withColumns(
        {"slice": slice_id, "other": explode(paired_slices)}
    ).select(
        "block",
        least("slice", "other").alias("low"),
        greatest("slice", "other").alias("high"),
        "slice",
        "item",
        coalesce("clique", "item").alias("clique"),
        "copies",
        "resides",
        "payload",
        lower_blocks["block"].alias("visited"),
        F.filter(lower_blocks, lambda entry: entry["resides"])["block"].alias(
            "resided"
        ),
    )


def _label_components(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the smallest node in its connected component."""
    labels = np.arange(n_nodes)
    while (sources != targets).any():
        np.minimum.at(
            labels, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
        sources = labels[sources]
        targets = labels[targets]
    return labels


def _find_tile_links(
    rows: pa.RecordBatch,
    offsets: np.ndarray,
    match_fn: Callable[[RaggedArray, RaggedArray], np.ndarray],
) -> Columns:
    """Return ``item``, ``links`` and ``root`` per tile. A pair counts only in its lowest block."""
    item, clique, copies, slice_ids, low, high, resides = (
        rows[name].to_numpy(zero_copy_only=False)
        for name in ("item", "clique", "copies", "slice", "low", "high", "resides")
    )
    payload, visited, resided = (
        RaggedArray.of(rows[name]) for name in ("payload", "visited", "resided")
    )
    counts, roots = np.zeros_like(copies), item.copy()
    for start, stop in pairwise(offsets.tolist()):
        left = right = slice(start, stop)
        if low[start] != high[start]:
            middle = start + int(np.searchsorted(slice_ids[left], high[start]))
            left = slice(start, middle)
            right = slice(middle, stop)
        if left.start == left.stop or right.start == right.stop:
            continue
        linked = match_fn(payload.part(left), payload.part(right))
        linked &= (clique[left, None] != clique[right]) & (
            resides[left, None] | resides[right]
        )
        for left_blocks, right_blocks in ((resided, visited), (visited, resided)):
            if linked.any():
                linked &= (
                    intersection_sizes(left_blocks.part(left), right_blocks.part(right))
                    == 0
                )
        if linked.any():
            counts[left], counts[right] = linked @ copies[right], copies[left] @ linked
            sources, targets = np.nonzero(linked)
            labels = _label_components(
                stop - start, sources, targets + right.start - start
            )
            roots[start:stop] = item[start + labels]
    return item[counts > 0], counts[counts > 0], roots[counts > 0]


def _compare_tiles(
    tiles: DataFrame, match_fn: Callable[[RaggedArray, RaggedArray], np.ndarray]
) -> DataFrame:
    """Return rows of ``item``, a partial ``links`` count, and a ``root`` item connected to it."""

    def compare_batch(rows: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        yield _find_tile_links(rows, offsets, match_fn)

    schema = "item long, links long, root long"
    return map_groups(
        tiles, ["block", "low", "high"], ["slice", "item"], compare_batch, schema
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.select("item", "root").toDF("source", "target"))


def _find_all_links(
    members: DataFrame, items: DataFrame, similarity: Similarity, slice_items: int
) -> DataFrame:
    """Return rows like ``_compare_tiles``, whose ``links`` sum to an item's links to other items."""
    cliques = _find_cliques(members, items, similarity, slice_items)
    grouped = members.join(cliques.drop("copies"), "item", "left")
    tile_links = _compare_tiles(
        _assign_tiles(grouped, items, slice_items, _all_slices), similarity.links
    )
    clique_sizes = cliques.groupBy("clique").agg(F.sum("copies").alias("total"))
    clique_members = lookup_join(cliques, clique_sizes, ["clique"])
    return tile_links.union(
        clique_members.select("item", col("total") - col("copies"), "clique")
    )


def _find_spanning_links(
    members: DataFrame, items: DataFrame, similarity: Similarity, slice_items: int
) -> DataFrame:
    """Return rows like ``_compare_tiles``, with enough links to span every connected component."""

    def compare_slices(grouped: DataFrame, pair_slices: PairPredicate) -> DataFrame:
        return _compare_tiles(
            _assign_tiles(grouped, items, slice_items, pair_slices), similarity.links
        )

    large_blocks = _select_block_leaders(members, slice_items).select("block")
    ungrouped = members.withColumn("clique", lit(None).cast("long"))
    if large_blocks.isEmpty():
        return compare_slices(ungrouped, _all_slices)
    large_block_members = lookup_join(ungrouped, large_blocks, ["block"], "semi")
    initial_components = _find_components(
        compare_slices(large_block_members, _adjacent_slices)
    ).toDF("item", "clique")
    groups = initial_components.union(
        initial_components.select("clique").distinct().select("clique", "clique")
    )
    remaining_links = compare_slices(
        shuffle_hash_join(members, groups, "item"), _all_slices
    )
    return remaining_links.union(initial_components.select("item", lit(0), "clique"))


def link_rows(
    rows: DataFrame,
    similarity: Similarity,
    slice_items: int = SLICE_ITEMS,
    count: bool = True,
) -> DataFrame:
    """Replace ``digest`` and ``payload`` with ``n_links`` and ``component`` (its smallest key).

    ``rows`` must have a unique ``key``. Rows with the same ``digest`` must have the same ``payload``
    and are linked to each other; a null digest matches nothing. With ``count=False``, ``n_links``
    is omitted and the same components are cheaper to compute.
    """
    rows = materialize(rows)
    candidates = rows.where(col("digest").isNotNull())
    items = materialize(
        candidates.groupBy("digest")
        .agg(F.min("key"), F.count("*"), any_value("payload"))
        .toDF("digest", "item", "copies", "payload")
        .withColumn("size", size("payload"))
    )
    weight = least(ceil(col("size") / _VALUES_PER_ITEM), lit(max(1, slice_items // 8)))
    members = materialize(
        similarity.blocks(items).withColumn("room", weight).drop("size")
    )
    find_links = _find_all_links if count else _find_spanning_links
    links = materialize(find_links(members, items, similarity, slice_items))
    components = (
        items.join(
            links.groupBy("item").agg(F.sum("links").alias("links")), "item", "left"
        )
        .join(_find_components(links).toDF("item", "component"), "item", "left")
        .select(
            "digest",
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            coalesce("component", "item").alias("component"),
        )
    )
    linked = lookup_join(candidates.drop("payload"), components, ["digest"])
    singletons = rows.where(col("digest").isNull()).drop("payload")
    singletons = singletons.withColumns(
        {"n_links": lit(0).cast("long"), "component": col("key")}
    )
    result = linked.unionByName(singletons).drop("digest")
    return result if count else result.drop("n_links")
