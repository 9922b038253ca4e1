"""Connected components for graphs of any size and diameter.

Based on the alternating star contraction of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of iterations is polylogarithmic in the component size. Each task also
merges its own edges locally, which resolves most small components in one iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.operators.joins import lookup
from ledgerhouse.operators.tasks import register_pickle_by_value
from ledgerhouse.sources.scratch import IntermediateResults, materialize

register_pickle_by_value(__name__)

# Number of edges a task holds in memory at a time.
LINKS_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame,
    source_col: str,
    target_col: str,
    chunk_size: int = LINKS_PER_CHUNK,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Map each bigint ``node`` to its ``component``, the smallest node id it is connected to.

    These root nodes are omitted from the result. ``keep`` materializes the result, by default until the application ends.
    """
    parent_edges = edges.select(
        F.greatest(source_col, target_col).alias("node"),
        F.least(source_col, target_col).alias("parent"),
    )
    # Rebalance nodes with very many parents. This is only needed up front, as a merge leaves one parent per chunk.
    parent_edges = parent_edges.filter("node <> parent").hint("rebalance", "node")
    merge_partition = partial(_merge_in_chunks, chunk_size=chunk_size)
    with IntermediateResults(edges.sparkSession) as intermediates:
        while True:
            merged = parent_edges.sortWithinPartitions("node").mapInArrow(
                merge_partition, "node bigint, parent bigint"
            )
            parent_edges = intermediates.write("links", merged)
            if _is_star_forest(parent_edges):
                return keep(
                    parent_edges.distinct().withColumnRenamed("parent", "component")
                )
            grandparents = (
                parent_edges.groupBy("node")
                .agg(F.min("parent"))
                .toDF("parent", "grandparent")
            )
            compressed = lookup(parent_edges, grandparents, "parent").select(
                "node", F.coalesce("grandparent", "parent").alias("parent")
            )
            parent_edges = compressed.repartition("node").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and every parent is a root."""
    endpoints = edges.select(
        F.explode(F.array("node", "parent")).alias("node"), "parent"
    )
    return (
        endpoints.groupBy("node")
        .agg((F.min("parent") != F.max("parent")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )


def _merge_in_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Merge edges in chunks that overlap by one edge, so a node's parents stay connected across chunk boundaries."""
    buffer = np.empty((2, 0), dtype=np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        while buffer.shape[1] > chunk_size:
            yield compute_star_edges(buffer[:, :chunk_size])
            buffer = buffer[:, chunk_size - 1 :]
    yield compute_star_edges(buffer)


def compute_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Link each node directly to the smallest node in its local component. ``edges`` has one edge per column."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_child = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[roots][is_child]})
