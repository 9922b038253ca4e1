"""Find near-duplicate embeddings with NN-descent, an approximate nearest-neighbour graph algorithm.

Based on Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity Measures"
(2011). Each distinct vector has a neighbour list, initialized from the leaves of random projection trees. Each
iteration compares a vector's neighbours with one another (a local join), updates the lists with closer matches, and
expands saturated lists. *Links* are edges whose cosine similarity meets the threshold.

List size is capped because the number of links in a near-duplicate cluster is quadratic in its size. A vector that
saturates the largest list is marked ``crowded``, and its links are counted rather than stored. All vectors in the
dense *core* of a component are guaranteed to be linked, so they need no pairwise comparison. Saturated vectors are
compared with the rest of their component in tiles.

Once an iteration finds no new links, recall is estimated against brute-force link counts for a sample. If recall is
too low, the search continues with a new forest.
"""

from __future__ import annotations

import math
import sys
import warnings
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import sum_or_zero, sums
from ledgerhouse.llm.cores import find_core_members
from ledgerhouse.llm.frames import named, get_shuffle_partitions
from ledgerhouse.llm.neighbour_lists import (
    build_local_joins,
    improved,
    split_into_tiles,
    build_candidate_pools,
)
from ledgerhouse.llm.vector_tasks import (
    COUNTS_SCHEMA,
    EDGES_SCHEMA,
    VectorComparator,
    count_by_brute_force,
    count_in_meetings,
    project,
)
from ledgerhouse.operators.components import connected_components
from ledgerhouse.operators.joins import lookup
from ledgerhouse.sources.scratch import (
    IntermediateResults,
    materialize,
    create_small_dataframe,
)


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for an NN-descent search.

    Neighbour list capacity starts at ``neighbours`` and grows to ``max_neighbours``. Leaves hold ``leaf_size``
    vectors, and each task compares about ``tile_size`` by ``tile_size`` vectors. Recall is estimated on ``audit_size``
    vectors; if it is still below ``min_recall`` after ``max_forests`` forests, the search ends with a warning. Each
    tree shuffles a copy of the vectors and larger tables need more trees, so trees are built in batches of
    ``trees_at_a_time``.
    """

    threshold: float = 0.95
    neighbours: int = 8
    max_neighbours: int = 64
    leaf_size: int = 256
    tile_size: int = 1024
    audit_size: int = 2048
    min_recall: float = 0.99
    max_forests: int = 6
    trees_at_a_time: int = 12
    seed: int = 0


class NearDuplicates(NamedTuple):
    """Search results: one row per vector, the estimated recall, and the links between distinct vectors.

    ``links`` identifies each distinct vector by its smallest id. Links in large clusters are enumerated lazily, only
    when that DataFrame is evaluated.
    """

    rows: DataFrame
    recall: float
    links: DataFrame


def find_near_duplicate_vectors(
    vectors: DataFrame,
    settings: NNDescentConfig = NNDescentConfig(),
    *,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> NearDuplicates:
    """Link vectors whose cosine similarity meets the threshold.

    There are no false positives, but some links may be missed, as reflected in the estimated recall.

    Each output row has its id, ``n_links`` (the number of other rows directly linked to it), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether those two ids are equal, using null-safe equality).

    Identical vectors are deduplicated before the search and are always linked. Null, empty and zero vectors, and those
    with a null or non-finite element, have no links. Vectors of different dimensions are never linked, and sharing an
    id does not link rows. Other columns are ignored. Empty input returns no rows and a recall of 1.
    """
    vector = F.when(_is_valid_vector(named(embedding)), named(embedding))
    rows = materialize(
        vectors.select(named(vec_id).alias("id"), vector.alias("vector"))
    )
    valid_rows = rows.filter("vector IS NOT NULL")
    distinct_vectors = valid_rows.groupBy("vector").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = materialize(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id())
    )
    with IntermediateResults(vectors.sparkSession) as intermediates:
        graph = _NeighbourGraph(nodes.drop("first_id"), settings, intermediates)
        members, recall = graph.search()
        links = graph.links(members)

    members = nodes.join(members, "node")
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    vector_stats = lookup(members, component_ids, "component").selectExpr(
        "vector", "copies - 1 + links AS n_links", "component_id"
    )
    invalid_rows = rows.filter("vector IS NULL").select("id", F.lit(0), "id")
    result = (
        lookup(valid_rows, vector_stats, "vector")
        .drop("vector")
        .union(invalid_rows)
        .selectExpr("*", "id <=> component_id AS kept")
    )

    ids = nodes.select("node", "first_id")
    pairs = links.join(ids.toDF("node", "one"), "node").join(
        ids.toDF("neighbour", "other"), "neighbour"
    )
    pairs = pairs.selectExpr(
        "least(one, other) AS first_id", "greatest(one, other) AS second_id", "cosine"
    )
    return NearDuplicates(result.withColumnRenamed("id", vec_id), recall, pairs)


def _is_valid_vector(vector: Column) -> Column:
    return F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )


class _NeighbourGraph:
    """State of one search over materialized ``nodes``, each with a ``vector`` and its row count in ``copies``."""

    def __init__(
        self,
        nodes: DataFrame,
        settings: NNDescentConfig,
        intermediates: IntermediateResults,
    ):
        self._nodes = nodes
        self._settings = settings
        self._steps = intermediates
        self._is_link = F.col("cosine") >= settings.threshold
        self._compare = VectorComparator(
            settings.threshold, settings.neighbours, settings.max_neighbours
        )
        self._lists: DataFrame | None = None
        self._bridges = create_small_dataframe(
            nodes.sparkSession, [], "node bigint, neighbour bigint"
        )

    def search(self) -> tuple[DataFrame, float]:
        """Run NN-descent and return the component membership and estimated recall.

        Each ``node`` has its ``component``, its number of linked rows in ``links``, and the ``crowded`` flag.
        """
        ground_truth = self._steps.write("truth", self._audited_counts())
        for forest_index in range(self._settings.max_forests):
            self._grow(forest_index)
            self._take(self._from_neighbours())
            while not self._lists.filter(
                F.col("fresh") & self._is_link & ~F.col("crowded")
            ).isEmpty():
                self._take(self._from_neighbours())
            members = materialize(self._members())
            if (
                recall := _estimate_recall(members, ground_truth)
            ) >= self._settings.min_recall:
                break
        else:
            warnings.warn(
                f"The search ended with a recall of {recall:.3f}", stacklevel=3
            )
        return members, recall

    def links(self, members: DataFrame) -> DataFrame:
        """Return deduplicated links as a DataFrame that stays valid after intermediate results are cleaned up."""
        unbounded_comparator = VectorComparator(
            self._settings.threshold, 1, sys.maxsize
        )
        tiles = self._tiles(members, F.col("crowded"), F.lit(True)).withColumn(
            "bar", F.lit(math.inf)
        )
        edges = materialize(self._listed_links(members)).union(
            tiles.mapInArrow(unbounded_comparator.in_meetings, EDGES_SCHEMA)
        )
        endpoints = F.least("node", "neighbour").alias("node"), F.greatest(
            "node", "neighbour"
        ).alias("neighbour")
        return (
            edges.filter(self._is_link)
            .groupBy(*endpoints)
            .agg(F.max("cosine").alias("cosine"))
        )

    def _take(self, new_edges: DataFrame) -> None:
        new_edges = self._steps.write("found", new_edges)
        settings = self._settings
        bridges = self._bridges.union(
            new_edges.filter("cosine IS NULL").drop("cosine")
        ).distinct()
        neighbour_lists = improved(
            self._lists,
            new_edges.dropna(),
            self._is_link,
            settings.neighbours,
            settings.max_neighbours,
        )
        self._bridges, self._lists = self._steps.write(
            "bridges", bridges
        ), self._steps.write("lists", neighbour_lists)

    def _grow(self, forest_index: int) -> None:
        """Add enough trees for a pair at the similarity threshold to share a leaf with probability ``min_recall``."""
        settings = self._settings
        count = self._nodes.count()
        depth = 1 + math.log2(max(count / settings.leaf_size, 1))
        collision_prob = min(
            max(1 - math.acos(settings.threshold) / math.pi, 0.5) ** depth, 0.99
        )
        num_trees = max(
            math.ceil(
                math.log(max(1 - settings.min_recall, 1e-4))
                / math.log1p(-collision_prob)
            ),
            1,
        )
        trees = range(forest_index * num_trees, (forest_index + 1) * num_trees)
        for start in range(0, num_trees, settings.trees_at_a_time):
            self._take(
                self._from_trees(trees[start : start + settings.trees_at_a_time], count)
            )
        # Mark all edges as new, since those from earlier tree batches have not been through a local join either.
        self._lists = self._lists.withColumn("fresh", F.lit(True))

    def _from_trees(self, trees: range, count: int) -> DataFrame:
        """Find candidate edges within each leaf.

        A leaf is a slice of the vectors sorted by projection code, so its size stays bounded in dense regions.
        """
        nodes = self._nodes.drop("copies")
        settings = self._settings
        encode = partial(project, trees=trees, seed=settings.seed)
        encoded = nodes.mapInArrow(
            encode, f"{nodes.schema.toDDL()}, tree bigint, code bigint"
        )
        sort_keys = F.size("vector"), "tree", "code", F.xxhash64("tree", "node")
        num_partitions = min(
            count * len(trees) // (8 * settings.leaf_size) + 1,
            get_shuffle_partitions(nodes),
        )
        sorted_nodes = encoded.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        return sorted_nodes.mapInArrow(
            partial(self._compare.in_leaves, leaf_size=settings.leaf_size), EDGES_SCHEMA
        )

    def _from_neighbours(self) -> DataFrame:
        """Find candidate edges for one iteration. ``bar`` is the similarity a vector's new neighbour must exceed."""
        neighbour_lists = self._lists
        settings = self._settings
        cutoffs = neighbour_lists.filter(F.col("place") == settings.neighbours).select(
            "node", F.col("cosine").alias("bar")
        )
        vectors = (
            self._nodes.drop("copies")
            .join(cutoffs, "node", "left")
            .fillna(-math.inf, ["bar"])
        )
        pools = self._steps.write(
            "pools", build_candidate_pools(neighbour_lists, self._is_link)
        )
        assignments = build_local_joins(neighbour_lists, settings.neighbours).union(
            split_into_tiles(pools, settings.tile_size)
        )
        return _colocate_vectors(assignments, vectors).mapInArrow(
            self._compare.in_meetings, EDGES_SCHEMA
        )

    def _members(self) -> DataFrame:
        components = connected_components(
            self._bridges,
            "node",
            "neighbour",
            keep=partial(self._steps.write, "joined"),
        )
        saturated_nodes = self._lists.filter("place = 1 AND crowded").select(
            "node", "crowded"
        )
        members = self._nodes.join(components, "node", "left").join(
            saturated_nodes, "node", "left"
        )
        columns = (
            "node",
            "coalesce(component, node) AS component",
            "crowded IS NOT NULL AS crowded",
        )
        members = self._steps.write("members", members.selectExpr(*columns))

        listed_links = self._listed_links(members).join(
            self._nodes.withColumnRenamed("node", "neighbour"), "neighbour"
        )
        counts = self._crowded_counts(members).union(
            listed_links.select("node", "copies")
        )
        return members.join(
            counts.groupBy("node").agg(*sums("links")), "node", "left"
        ).fillna(0, ["links"])

    def _listed_links(self, members: DataFrame) -> DataFrame:
        """Return the links between unsaturated nodes, in both directions."""
        links = self._lists.filter(self._is_link & ~F.col("crowded"))
        saturated_nodes = members.filter("crowded").select(
            F.col("node").alias("neighbour")
        )
        return links.join(saturated_nodes, "neighbour", "left_anti").select(
            "node", "neighbour", "cosine"
        )

    def _crowded_counts(self, members: DataFrame) -> DataFrame:
        """Count the links with a saturated endpoint, returning ``COUNTS_SCHEMA`` rows.

        Saturated vectors outside a component's core form its *periphery*.
        """
        threshold = self._settings.threshold
        core_members = find_core_members(
            self._nodes.join(members.filter("crowded"), "node"), threshold
        )
        flagged = members.join(
            core_members.withColumn("core", F.lit(True)), "node", "left"
        ).fillna(False, ["core"])
        flagged = self._steps.write(
            "cores", flagged.join(self._nodes.drop("vector"), "node")
        )

        core_sizes = (
            flagged.filter("core")
            .groupBy("component")
            .agg(F.sum("copies").alias("in_core"))
        )
        intra_core_counts = lookup(
            flagged.filter("core"), core_sizes, "component"
        ).selectExpr("node", "in_core - copies")
        periphery_tiles = self._tiles(
            flagged, F.col("crowded") & ~F.col("core"), F.lit(True)
        )
        core_tiles = self._tiles(flagged, F.col("core"), ~F.col("crowded"))
        count_links = partial(count_in_meetings, threshold=threshold)
        return (
            periphery_tiles.mapInArrow(count_links, COUNTS_SCHEMA)
            .union(core_tiles.mapInArrow(count_links, COUNTS_SCHEMA))
            .union(intra_core_counts)
        )

    def _tiles(
        self, members: DataFrame, is_query: Column, is_candidate: Column
    ) -> DataFrame:
        """Build tiles that pair each query vector with every candidate in its component."""
        roles = F.explode(
            F.array_compact(
                F.array(F.when(is_query, True), F.when(is_candidate, False))
            )
        ).alias("asks")
        pools = members.select(
            F.col("component").alias("hub"), "node", roles, is_query.alias("fresh")
        )
        vectors = self._nodes.join(
            members.select("node", is_query.alias("ever_asks")), "node"
        )
        return _colocate_vectors(
            split_into_tiles(pools, self._settings.tile_size), vectors
        )

    def _audited_counts(self) -> DataFrame:
        """Count links by brute force for a seeded sample of bounded size, omitting nodes with no links."""
        nodes, settings = self._nodes, self._settings
        sample = (
            nodes.orderBy(F.xxhash64(F.lit(settings.seed), "node"))
            .limit(settings.audit_size)
            .toArrow()
        )
        queries = nodes.sparkSession.sparkContext.broadcast(sample)
        counts = nodes.mapInArrow(
            partial(
                count_by_brute_force, queries=queries, threshold=settings.threshold
            ),
            COUNTS_SCHEMA,
        )
        return counts.groupBy("node").agg(F.sum("links").alias("true_links"))


def _colocate_vectors(assignments: DataFrame, vectors: DataFrame) -> DataFrame:
    return (
        lookup(assignments, vectors, "node", "inner")
        .repartition("meeting")
        .sortWithinPartitions("meeting")
    )


def _estimate_recall(members: DataFrame, ground_truth: DataFrame) -> float:
    """Return recall macro-averaged over the sampled vectors, so large clusters cannot mask missed pairs."""
    node_recall = F.least(F.col("links") / F.col("true_links"), F.lit(1.0))
    recall_sum, num_sampled = (
        ground_truth.join(members, "node")
        .agg(sum_or_zero(node_recall), F.count("*"))
        .first()
    )
    return recall_sum / num_sampled if num_sampled else 1.0
