"""Weighted PageRank, computed by iteratively joining scores to a fixed transition table."""

from __future__ import annotations

import math
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.sources.scratch import (
    IntermediateResults,
    materialize,
    create_small_dataframe,
)

# Nodes with more outgoing edges than this are salted across several join keys.
EDGES_PER_SLICE = 1_000_000
ITERATIONS_PER_CHECKPOINT = 5

# Id of the virtual node that holds the uniform score every real node receives in the next iteration.
_DANGLING_POOL_NODE = -1


def pagerank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_slice: int = EDGES_PER_SLICE,
) -> DataFrame:
    """Compute the ``score`` of each ``node`` from edges with a ``source``, a ``target`` and a positive ``weight``.

    Dangling nodes (no outgoing edges) distribute their score uniformly. It is routed through a virtual pool node
    instead of being summed and broadcast each time, so an iteration needs only one join and one aggregation.
    Nodes can be of any type: they are assigned numeric ids once, and only those ids are shuffled afterwards.
    """
    weighted_edges = materialize(
        edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )
    nodes = materialize(_index_nodes(weighted_edges, links_per_slice))
    num_nodes, num_dangling = nodes.agg(
        F.count("*"), F.count_if(F.isnull("outgoing"))
    ).first()
    if not num_nodes:
        return nodes.select("node", F.lit(0.0).alias("score"))

    teleport_score = (1 - damping) / num_nodes
    pool_row = (
        _DANGLING_POOL_NODE,
        teleport_score + damping * num_dangling / num_nodes**2,
        math.ceil(num_nodes / links_per_slice),
    )
    pool = create_small_dataframe(
        edges.sparkSession, [pool_row], "number bigint, score double, slices bigint"
    )
    scores = nodes.select(
        "number", F.lit(1 / num_nodes).alias("score"), "slices"
    ).union(pool)
    with IntermediateResults(
        edges.sparkSession
    ) as intermediates, ExitStack() as cleanup:
        # Cache transitions partitioned and sorted by join key to shuffle them once. Lost blocks are reread from the table.
        transitions = intermediates.write(
            "flows",
            _build_transitions(weighted_edges, nodes, pool_row[2], damping, num_nodes),
        )
        transitions = (
            transitions.repartition("giver", "slice")
            .sortWithinPartitions("giver", "slice")
            .persist()
        )
        cleanup.callback(transitions.unpersist)
        for iteration in range(iterations):
            if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
                scores = intermediates.write("scores", scores)
            scores = _update_scores(scores, transitions, teleport_score)
        return materialize(scores.join(nodes, "number").select("node", "score"))


def _index_nodes(edges: DataFrame, links_per_slice: int) -> DataFrame:
    """Return each node with a numeric id, its ``outgoing`` weight (null if dangling) and its salt count, ``slices``."""
    endpoints = edges.select(F.col("source").alias("node"), "weight").union(
        edges.select("target", F.lit(None))
    )
    num_slices = F.greatest(F.ceil(F.count("weight") / links_per_slice), F.lit(1))
    nodes = endpoints.groupBy("node").agg(
        F.sum("weight").alias("outgoing"), num_slices.alias("slices")
    )
    return nodes.withColumn("number", F.monotonically_increasing_id())


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, pool_slices: int, damping: float, num_nodes: int
) -> DataFrame:
    """Build the transition table, where ``part`` is the fraction of a source's score sent to a target per iteration.

    The pool node sends its full score to every node. Score sent to a dangling node also contributes to the pool.
    """
    sources = nodes.toDF("source", "outgoing", "slices", "giver")
    targets = nodes.toDF("target", "onward", "taker_slices", "taker")
    columns = ["giver", "slices", "taker", "taker_slices", "part", "onward"]
    edge_transitions = edges.join(sources, "source").join(targets, "target")
    edge_transitions = edge_transitions.withColumn(
        "part", damping * F.col("weight") / F.col("outgoing")
    )
    from_pool = targets.withColumns(
        {
            "giver": F.lit(_DANGLING_POOL_NODE),
            "slices": F.lit(pool_slices),
            "part": F.lit(1.0),
        }
    )
    direct_transitions = edge_transitions.select(columns).union(
        from_pool.select(columns)
    )
    # The pool always has a self-loop, possibly of zero weight, so it keeps a score in graphs without dangling nodes.
    dangling_fraction = F.sum(F.when(F.isnull("onward"), F.col("part")).otherwise(0.0))
    to_pool = (
        direct_transitions.filter(
            F.isnull("onward") | (F.col("giver") == _DANGLING_POOL_NODE)
        )
        .groupBy("giver", "slices")
        .agg((dangling_fraction * damping / num_nodes).alias("part"))
        .withColumns(
            {"taker": F.lit(_DANGLING_POOL_NODE), "taker_slices": F.lit(pool_slices)}
        )
    )
    transitions = direct_transitions.drop("onward").unionByName(to_pool)
    return transitions.withColumn("slice", F.pmod(F.hash("taker"), "slices")).drop(
        "slices"
    )


def _update_scores(
    scores: DataFrame, transitions: DataFrame, teleport_score: float
) -> DataFrame:
    salt = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    new_score = F.sum(F.col("score") * F.col("part")) + F.when(
        F.col("taker") == _DANGLING_POOL_NODE, teleport_score
    ).otherwise(0.0)
    return (
        scores.select(F.col("number").alias("giver"), "score", salt.alias("slice"))
        .join(transitions, ["giver", "slice"])
        .groupBy("taker")
        .agg(new_score, F.max("taker_slices"))
        .toDF("number", "score", "slices")
    )
