"""Executor-side vector operations: random projection hashing, similarity search in small groups and link counting.

All arithmetic uses double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from ledgerhouse.llm.batches import find_run_starts, rebatch_by_key
from ledgerhouse.operators.components import compute_star_edges
from ledgerhouse.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

EDGES_SCHEMA = "node bigint, neighbour bigint, cosine double"
COUNTS_SCHEMA = "node bigint, links bigint"
CODE_BITS = 48
_AUDIT_BATCH_SIZE = 1024

Batches = Iterator[pa.RecordBatch]
# Row indices within a batch: the queries, and the candidates they are compared with.
CandidateGroup = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class VectorComparator:
    """Compares vectors within candidate groups and emits ``EDGES_SCHEMA`` rows.

    Each query keeps its top ``nearest`` candidates that exceed its similarity cutoff (``bar``), and its top ``most``
    links, which are candidates with a similarity of at least ``threshold``. Rows with a null cosine are
    connectivity-only edges, at most one per vector. They preserve the connected components of the link graph even
    when neighbour lists are truncated.
    """

    threshold: float
    nearest: int
    most: int

    def in_leaves(self, batches: Batches, leaf_size: int) -> Batches:
        """Split rows into leaves and compare all pairs in each. Input must be sorted by dimension, tree and code."""
        for batch in batches:
            for rows, unit_vectors in group_by_dimension(batch):
                tree_bounds = pairwise(
                    [*find_run_starts(rows["tree"].to_numpy()), len(rows)]
                )
                leaves_by_tree = (
                    np.array_split(np.arange(a, b), -(-(b - a) // leaf_size))
                    for a, b in tree_bounds
                )
                groups = ((leaf, leaf) for leaves in leaves_by_tree for leaf in leaves)
                yield from self._edges(
                    rows, unit_vectors, groups, np.full(len(rows), -np.inf)
                )

    def in_meetings(self, batches: Batches) -> Batches:
        """Compare vectors within each candidate group. Input must be sorted by the group key, ``meeting``."""
        for rows, unit_vectors, groups in _iter_candidate_groups(batches):
            yield from self._edges(rows, unit_vectors, groups, rows["bar"].to_numpy())

    def _edges(
        self,
        rows: pa.RecordBatch,
        unit_vectors: np.ndarray,
        groups: Iterable[CandidateGroup],
        cutoffs: np.ndarray,
    ) -> Batches:
        nodes = rows["node"].to_numpy()
        edges = []
        links = []
        for queries, candidates in groups:
            cosines = _cosine_similarities(nodes, unit_vectors, queries, candidates)
            is_link = cosines >= self.threshold
            is_neighbour = (cosines > cutoffs[queries, None]) & _top_k_mask(
                cosines, self.nearest
            )
            query_idx, cand_idx = (
                is_neighbour | is_link & _top_k_mask(cosines, self.most)
            ).nonzero()
            edges.append(
                (
                    nodes[queries[query_idx]],
                    nodes[candidates[cand_idx]],
                    cosines[query_idx, cand_idx],
                )
            )
            query_idx, cand_idx = is_link.nonzero()
            pairs = np.stack([nodes[queries[query_idx]], nodes[candidates[cand_idx]]])
            links.append(
                np.stack(compute_star_edges(pairs).columns)
                if len(query_idx) > len(queries) + len(candidates)
                else pairs
            )
        yield pa.record_batch(
            list(map(np.concatenate, zip(*edges))),
            names=["node", "neighbour", "cosine"],
        )
        star_edges = compute_star_edges(np.hstack(links)).rename_columns(
            ["node", "neighbour"]
        )
        yield star_edges.append_column(
            "cosine", pa.nulls(len(star_edges), pa.float64())
        )


def group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group rows by ``vector`` dimension and yield each group with its L2-normalised vectors."""
    dimensions = pc.list_value_length(batch["vector"])
    for dimension in pc.unique(dimensions):
        rows = batch.filter(pc.equal(dimensions, dimension))
        matrix = (
            rows["vector"]
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(rows), -1)
        )
        # Scale by the largest absolute component first to avoid overflow or underflow when squaring.
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def project(batches: Batches, trees: range, seed: int) -> Batches:
    """Emit each row once per ``tree``, with the sign bits of that tree's random projections as its ``code``."""
    for batch in batches:
        for (rows, unit_vectors), tree in product(group_by_dimension(batch), trees):
            hyperplanes = np.random.default_rng([seed, tree]).standard_normal(
                (unit_vectors.shape[1], CODE_BITS)
            )
            codes = (unit_vectors @ hyperplanes > 0) @ (1 << np.arange(CODE_BITS))
            rows_with_tree = rows.append_column("tree", pa.repeat(tree, len(rows)))
            yield rows_with_tree.append_column("code", pa.array(codes))


def count_in_meetings(batches: Batches, threshold: float) -> Batches:
    """Count linked rows for each query, and each candidate with ``ever_asks`` false, as ``COUNTS_SCHEMA`` rows."""
    for rows, unit_vectors, groups in _iter_candidate_groups(batches):
        nodes = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        counts = np.zeros(len(rows), np.int64)
        is_candidate_only = ~rows["ever_asks"].to_numpy(zero_copy_only=False)
        for queries, candidates in groups:
            is_link = (
                _cosine_similarities(nodes, unit_vectors, queries, candidates)
                >= threshold
            )
            counts[queries], counts[candidates] = (
                is_link @ copies[candidates],
                copies[queries] @ is_link * is_candidate_only[candidates],
            )
        yield pa.record_batch({"node": nodes[counts > 0], "links": counts[counts > 0]})


def count_by_brute_force(
    batches: Batches, queries: Broadcast[pa.Table], threshold: float
) -> Batches:
    """Count linked rows for each broadcast query by exhaustive comparison, as ``COUNTS_SCHEMA`` rows."""
    query_groups = [
        group
        for batch in queries.value.to_batches()
        for group in group_by_dimension(batch)
    ]
    block_size = _AUDIT_BATCH_SIZE
    for block in (
        batch.slice(start, block_size)
        for batch in batches
        for start in range(0, len(batch), block_size)
    ):
        for (query_rows, query_vectors), (rows, unit_vectors) in product(
            query_groups, group_by_dimension(block)
        ):
            if query_vectors.shape[1] == unit_vectors.shape[1]:
                nodes = query_rows["node"].to_numpy()
                is_link = (query_vectors @ unit_vectors.T >= threshold) & (
                    nodes[:, None] != rows["node"].to_numpy()
                )
                has_link = is_link.any(axis=1)
                yield pa.record_batch(
                    {
                        "node": nodes[has_link],
                        "links": is_link[has_link] @ rows["copies"].to_numpy(),
                    }
                )


def _iter_candidate_groups(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[CandidateGroup]]]:
    for batch, _ in rebatch_by_key(batches, "meeting"):
        for rows, unit_vectors in group_by_dimension(batch):
            is_query, is_candidate = (
                rows[role].to_numpy(zero_copy_only=False)
                for role in ("asks", "offered")
            )
            bounds = pairwise([*find_run_starts(rows["meeting"].to_numpy()), len(rows)])
            yield rows, unit_vectors, [
                (a + is_query[a:b].nonzero()[0], a + is_candidate[a:b].nonzero()[0])
                for a, b in bounds
            ]


def _cosine_similarities(
    nodes: np.ndarray,
    unit_vectors: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
) -> np.ndarray:
    cosines = unit_vectors[queries] @ unit_vectors[candidates].T
    cosines[nodes[queries, None] == nodes[candidates]] = -np.inf
    return cosines


def _top_k_mask(cosines: np.ndarray, k: int) -> np.ndarray | bool:
    return (
        cosines.shape[1] <= k
        or cosines >= np.partition(cosines, -k, axis=1)[:, -k, None]
    )
