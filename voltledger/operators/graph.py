"""Graph algorithms on edge tables, implemented as joins and aggregations."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)

from voltledger.operators.joins import ROWS_PER_SALT, lookup_join
from voltledger.sources.scratch import materialize

_STEPS_PER_CHECKPOINT = 8


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "high", "low", "low", "high").alias("node", "other")
    )


def _local_stars(edges: DataFrame) -> DataFrame:
    """Reduce each batch to the fewest edges that preserve connectivity: one star per component."""

    def build_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            endpoints, nodes = pd.factorize(
                pd.concat([batch["high"], batch["low"]]), sort=True
            )
            endpoints = endpoints.reshape(2, -1)
            parents = np.arange(len(nodes))
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
                while (parents != parents[parents]).any():
                    parents = parents[parents]
                endpoints = parents[endpoints]
            is_leaf = parents < np.arange(len(nodes))
            yield pd.DataFrame({"high": nodes[is_leaf], "low": nodes[parents[is_leaf]]})

    return edges.mapInPandas(build_stars, edges.schema)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min(edges["low"]).alias("least")
    )
    joined = lookup_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, min_neighbours, ["high"])
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbours."""
    is_leaf = bool_or(col("other") < col("node"))
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("links"), is_leaf.alias("is_leaf"))
        .where(col("is_leaf") & (col("links") > 1))
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given edges from ``source`` to ``target``.

    Nodes may be numbers or strings. A component is identified by its smallest node, which gets no
    row of its own. Alternating large-star and small-star operations (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) never adds edges and converges in few iterations,
    even on long chains. Between iterations, each task merges components locally.
    """
    endpoint_cols = ("source", "target")
    edges = materialize(
        edges.where(col("source") != col("target"))
        .select(
            greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
        )
        .distinct()
        .transform(_local_stars)
    )
    while not _is_star_forest(edges):
        edges = materialize(_local_stars(_large_star(materialize(_small_star(edges)))))
    return edges.toDF("node", "component")


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, hub: Column, damping: float
) -> DataFrame:
    """Build salted transitions from ``state`` to ``next``, each with probability ``chance``."""
    sources = nodes.select(col("node").alias("source"), "state", "weight_out")
    targets = nodes.select("node", "state").toDF("target", "next")
    via_edges = lookup_join(
        lookup_join(edges, sources, ["source"]), targets, ["target"]
    ).select(
        "state", "next", (damping * col("weight") / col("weight_out")).alias("chance")
    )
    to_hub = nodes.select(
        "state", hub, when(col("weight_out") > 0, 1 - damping).otherwise(1.0)
    )
    from_hub = nodes.select(hub, "state", damping * col("share"))
    hub_self_loop = edges.sparkSession.range(1).select(hub, hub, lit(1 - damping))
    transitions = via_edges.union(to_hub).union(from_hub).union(hub_self_loop)
    return transitions.withColumn("salt", pmod(xxhash64("next"), "state.salts"))


def _run_power_iteration(
    transitions: DataFrame, ranks: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Iterate until the L1 change between two checkpoints bounds the error by ``tolerance``."""
    exploded_salts = explode(sequence(lit(0), col("state.salts") - 1))
    contraction = damping**_STEPS_PER_CHECKPOINT
    for _ in range(math.ceil(math.log(tolerance / 2, contraction))):
        prev_ranks = ranks
        for _ in range(_STEPS_PER_CHECKPOINT):
            ranks = (
                transitions.join(
                    ranks.withColumn("salt", exploded_salts), ["state", "salt"]
                )
                .groupBy(col("next").alias("state"))
                .agg(F.sum(col("share") * col("chance")).alias("share"))
            )
        ranks = materialize(ranks)
        l1_delta = (
            ranks.union(prev_ranks.withColumn("share", -col("share")))
            .groupBy("state")
            .agg(F.abs(F.sum("share")).alias("moved"))
            .agg(F.sum("moved"))
            .first()[0]
        )
        if l1_delta * contraction / (1 - contraction) <= tolerance:
            break
    return ranks


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Compute weighted PageRank from edges with ``source``, ``target`` and ``weight`` columns.

    Returns ``node``, ``weight_in``, ``weight_out`` and ``score``. The scores sum to 1, with a total
    error of at most about ``tolerance``.

    Teleportation is routed through one extra state, the hub, so an iteration is a single join and
    aggregation with no global sum in between. The stationary probabilities outside the hub are
    proportional to PageRank. Every state, including the hub, transitions to the hub with
    probability at least 1 - damping, so each iteration shrinks the error by the damping factor.
    High-degree states are salted once for all iterations.
    """
    edges = materialize(edges)
    zero = lit(0).cast(edges.schema["weight"].dataType)
    endpoints = stack(lit(2), "source", zero, "weight", "target", "weight", zero)
    weight_cols = ("weight_in", "weight_out")
    nodes = materialize(
        edges.select(endpoints.alias("node", *weight_cols))
        .groupBy("node")
        .agg(
            *(F.sum(name).alias(name) for name in weight_cols),
            count("*").alias("links")
        )
    )
    num_nodes = nodes.count()
    if num_nodes == 0:
        return nodes.select("node", *weight_cols, lit(0.0).alias("score"))

    def build_state(node: Column, degree: Column) -> Column:
        num_salts = floor(degree / rows_per_salt) + 1
        node = node.cast(edges.schema["source"].dataType)
        return struct(node.alias("node"), num_salts.alias("salts"))

    node_state = build_state(col("node"), col("links"))
    hub = build_state(lit(None), lit(num_nodes))
    initial = nodes.withColumns({"state": node_state, "share": lit(1 / num_nodes)})
    transitions = materialize(_build_transitions(edges, initial, hub, damping))
    ranks = _run_power_iteration(
        transitions, initial.select("state", "share"), damping, tolerance
    )

    scores = ranks.select("state.node", "share").dropna()
    score = col("share") / scores.agg(F.sum("share")).scalar()
    return nodes.join(scores, "node").select("node", *weight_cols, score.alias("score"))
