"""Earliest arrival in a temporal graph, where each edge (hop) is valid on one day only.

Edges are range-partitioned by day once, with the partition id stored in ``share``. In each iteration, nodes whose
arrival just improved activate the partitions that hold their usable outgoing edges, and a task relaxes each active
partition to convergence. Paths never go back in time and connected same-day edges are colocated, so a path enters a
partition at most once and needs one iteration per partition, not per edge. Edges that can no longer improve an
arrival are pruned after every iteration.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.operators.components import connected_components
from ledgerhouse.operators.joins import lookup
from ledgerhouse.operators.tasks import register_pickle_by_value
from ledgerhouse.sources.scratch import IntermediateResults, materialize

register_pickle_by_value(__name__)

# Approximate number of edges a task holds in memory, and the minimum partition count. Neither affects the result.
EDGES_PER_TASK = 1_000_000
MIN_PARTITIONS = 8

_UNREACHABLE = 2**31 - 1


def earliest_arrival(
    hops: DataFrame, start_nodes: DataFrame, hops_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the earliest ``day`` on which each ``node`` is reachable, over paths of any length.

    ``start_nodes`` has a string ``node`` and a ``day``. An edge leads from ``source`` to ``target`` on its ``day``,
    provided the source was reached by then. The search stops when an iteration improves no arrival.
    """
    day = F.unix_date("day").alias("day")
    with IntermediateResults(hops.sparkSession) as scratch:
        distinct_edges = scratch.write(
            "hops", hops.select("source", "target", day).distinct()
        )
        seeds = (
            start_nodes.select("node", day)
            .groupBy("node")
            .agg(F.min("day").alias("day"), F.lit(True).alias("improved"))
        )
        reached = scratch.write("reached", seeds)
        usable_edges = scratch.write(
            "hops", _filter_usable_edges(distinct_edges, reached)
        )
        partitioned = scratch.write(
            "hops", _assign_partitions(usable_edges, hops_per_task, scratch)
        )
        while True:
            exits = partitioned.groupBy("share", F.col("source").alias("node")).agg(
                F.max("day").alias("last_day")
            )
            entries = (
                reached.filter("improved").join(exits, "node").filter("day <= last_day")
            )
            entries = scratch.write("entries", entries.select("share", "node", "day"))
            active_ids = [
                row.share for row in entries.select("share").distinct().collect()
            ]
            if not active_ids:
                return materialize(
                    reached.select("node", F.date_from_unix_date("day").alias("day"))
                )
            # Set the partition count explicitly so that adaptive query execution does not coalesce small partitions.
            active_edges = partitioned.filter(
                F.col("share").isin(active_ids)
            ).repartition(2 * len(active_ids), "share")
            cogrouped = active_edges.groupBy("share").cogroup(entries.groupBy("share"))
            reached = scratch.write(
                "reached",
                _improved(
                    reached,
                    cogrouped.applyInArrow(
                        _compute_partition_arrivals, "node string, day int"
                    ),
                ),
            )
            partitioned = scratch.write(
                "hops", _filter_unsettled_edges(partitioned, reached)
            )


def _filter_usable_edges(hops: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Keep edges whose source is a start node or an edge target on or before their day. No path can use the rest."""
    inbound = hops.select("target", "day").union(start_nodes.select("node", "day"))
    earliest_inbound = (
        inbound.groupBy("target").agg(F.min("day")).toDF("source", "soonest")
    )
    return (
        lookup(hops, earliest_inbound, "source", "inner")
        .filter("soonest <= day")
        .select(hops.columns)
    )


def _filter_unsettled_edges(hops: DataFrame, reached: DataFrame) -> DataFrame:
    """Keep edges whose target has no known arrival on or before their day."""
    known = reached.select(F.col("node").alias("target"), F.col("day").alias("arrival"))
    return (
        hops.join(known, "target", "left")
        .filter("arrival IS NULL OR day < arrival")
        .select(hops.columns)
    )


def _assign_partitions(
    hops: DataFrame, hops_per_task: int, scratch: IntermediateResults
) -> DataFrame:
    """Add each edge's partition id as ``share``. Only days larger than a partition are split, by cluster."""
    # Safe to collect: there is only one row per calendar day.
    day_counts = dict(hops.groupBy("day").count().collect())
    total_edges = sum(day_counts.values())
    num_partitions = max(math.ceil(total_edges / hops_per_task), MIN_PARTITIONS)
    if skewed_days := [
        day for day, count in day_counts.items() if count > total_edges / num_partitions
    ]:
        is_skewed = F.col("day").isin(skewed_days).eqNullSafe(True)
        clustered = _assign_clusters(hops.filter(is_skewed), hops_per_task, scratch)
        all_edges = clustered.unionByName(
            hops.filter(~is_skewed), allowMissingColumns=True
        )
        partitioned = all_edges.repartitionByRange(
            num_partitions, "day", "cluster", "piece"
        )
    else:
        partitioned = hops.repartitionByRange(num_partitions, "day")
    return partitioned.select(*hops.columns, F.spark_partition_id().alias("share"))


def _assign_clusters(
    hops: DataFrame, hops_per_task: int, scratch: IntermediateResults
) -> DataFrame:
    """Add each edge's same-day connected component as ``cluster``, and a salt ``piece`` if it is too big for a task.

    Components are computed on hashes. A collision is harmless, as it only colocates two components.
    """
    hashed = hops.withColumns(
        {"node": F.xxhash64("source", "day"), "other": F.xxhash64("target", "day")}
    )
    components = connected_components(
        hashed, "node", "other", keep=partial(scratch.write, "clusters")
    )
    joined = hashed.join(components, "node", "left")
    clustered = scratch.write(
        "clusters",
        joined.select(*hops.columns, F.coalesce("component", "node").alias("cluster")),
    )
    salt_counts = (
        clustered.groupBy("cluster")
        .agg(F.ceil(F.count("*") / hops_per_task).alias("pieces"))
        .filter("pieces > 1")
    )
    salt = F.pmod(F.xxhash64("source", "target"), "pieces")
    return lookup(clustered, salt_counts, "cluster").select(
        *clustered.columns, salt.alias("piece")
    )


def _improved(reached: DataFrame, arrivals: DataFrame) -> DataFrame:
    known = reached.select("node", "day", F.col("day").alias("before"))
    combined = known.union(arrivals.withColumn("before", F.lit(_UNREACHABLE)))
    return combined.groupBy("node").agg(
        F.min("day").alias("day"), (F.min("day") < F.min("before")).alias("improved")
    )


def _compute_partition_arrivals(hops: pa.Table, entries: pa.Table) -> pa.Table:
    """Return the arrivals improved by traversing one partition's edges from its entry nodes."""
    nodes = pa.concat_arrays(
        [*hops["source"].chunks, *hops["target"].chunks]
    ).dictionary_encode()
    sources, targets = np.split(nodes.indices.to_numpy(), 2)
    known = np.full(len(nodes.dictionary), _UNREACHABLE, dtype=np.int32)
    known[pc.index_in(entries["node"], nodes.dictionary).to_numpy()] = entries[
        "day"
    ].to_numpy()
    arrivals = _relax_edges(known.copy(), sources, targets, hops["day"].to_numpy())
    improved = arrivals < known
    return pa.table(
        {"node": nodes.dictionary.filter(improved), "day": arrivals[improved]}
    )


def _relax_edges(
    arrivals: np.ndarray, sources: np.ndarray, targets: np.ndarray, days: np.ndarray
) -> np.ndarray:
    """Relax the outgoing edges of every node whose arrival just improved, until convergence."""
    by_source = np.argsort(sources)
    offsets = np.searchsorted(sources[by_source], np.arange(len(arrivals) + 1))
    frontier = np.flatnonzero(arrivals < _UNREACHABLE)
    while frontier.size:
        out_degrees = offsets[frontier + 1] - offsets[frontier]
        hops = by_source[
            np.arange(out_degrees.sum())
            + np.repeat(offsets[frontier + 1] - out_degrees.cumsum(), out_degrees)
        ]
        hops = hops[
            (arrivals[sources[hops]] <= days[hops])
            & (days[hops] < arrivals[targets[hops]])
        ]
        np.minimum.at(arrivals, targets[hops], days[hops])
        frontier = np.unique(targets[hops])
    return arrivals
