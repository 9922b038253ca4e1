"""Eulerian trails for edge groups of any size, computed using only joins.

Based on Atallah and Vishkin, "Finding Euler tours in parallel" (1984). A closing edge turns a trail into a
tour. Pairing incoming and outgoing edges at each vertex decomposes the tour into cycles, which are spliced at
shared vertices. If one cycle remains, the trail is connected and its edges are numbered by pointer jumping.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.operators.components import connected_components
from ledgerhouse.operators.joins import lookup
from ledgerhouse.operators.latest import first_per_key
from ledgerhouse.operators.ordered import (
    with_row_number,
    with_blocks,
    with_previous_value,
)
from ledgerhouse.sources.scratch import IntermediateResults, materialize

_VERTEX_KEY = ["trail", "place"]
_EDGE_COLUMNS = ["trail", "id", "origin", "destination"]


def compute_trail_positions(edges: DataFrame) -> DataFrame:
    """Return each edge ``id`` with its ``position`` in its group's Eulerian trail, or null if no trail exists.

    The ``trail`` column identifies each group by its smallest edge id.
    """
    with IntermediateResults(edges.sparkSession) as intermediates:
        edges = intermediates.write("steps", edges.select(_EDGE_COLUMNS))
        closing_edges = intermediates.write("closing", _build_closing_edges(edges))
        tours = intermediates.write(
            "tours",
            edges.join(closing_edges, "trail", "left_semi").unionByName(closing_edges),
        )
        positions = _compute_distances_from_start(
            _merge_cycles(_pair_edges(tours), intermediates), intermediates
        )
        return materialize(edges.select("id").join(positions, "id", "left"))


def _pair_edges(tours: DataFrame) -> DataFrame:
    """Pair the n-th incoming edge at each vertex with the n-th outgoing edge, stored as its ``next``."""
    incoming, outgoing = (
        with_row_number(
            tours.select("trail", F.col(endpoint).alias("place"), "id"),
            _VERTEX_KEY,
            "id",
            "number",
        )
        for endpoint in ("destination", "origin")
    )
    return incoming.join(
        outgoing.withColumnRenamed("id", "next"), [*_VERTEX_KEY, "number"]
    )


def _merge_cycles(
    successors: DataFrame, intermediates: IntermediateResults
) -> DataFrame:
    """Splice cycles until none share a vertex, then keep the tours that form a single cycle."""
    while True:
        successors = intermediates.write(
            "links", successors.select(*_VERTEX_KEY, "id", "next")
        )
        components = connected_components(
            successors, "id", "next", keep=partial(intermediates.write, "cycles")
        )
        cycles = successors.join(
            components.toDF("id", "cycle"), "id", "left"
        ).withColumn("cycle", F.coalesce("cycle", "id"))
        cycle_vertices = intermediates.write(
            "visits", first_per_key(cycles, [*_VERTEX_KEY, "cycle"], ["id"])
        )
        splice_points = intermediates.write(
            "guests", _find_splice_points(cycle_vertices)
        )
        if splice_points.isEmpty():
            break
        successors = successors.join(
            _compute_spliced_successors(splice_points), "id", "left"
        ).withColumn("next", F.coalesce("spliced", "next"))
    connected_trails = (
        cycle_vertices.groupBy("trail")
        .agg((F.min("cycle") == F.max("cycle")).alias("connected"))
        .filter("connected")
    )
    return lookup(successors, connected_trails, "trail", "left_semi")


def _build_closing_edges(edges: DataFrame) -> DataFrame:
    """Build an end-to-start edge with a negative id for each trail with at most one start and one end vertex."""
    net_degree = F.col("excess")
    outgoing = edges.select(
        "trail", F.col("origin").alias("place"), F.lit(1).alias("excess")
    )
    return (
        outgoing.union(edges.select("trail", "destination", F.lit(-1)))
        .groupBy(_VERTEX_KEY)
        .agg(F.sum(net_degree).alias("excess"))
        .groupBy("trail")
        .agg(
            F.sum(F.abs(net_degree)).alias("loose_ends"),
            F.min_by("place", F.struct(net_degree, "place")).alias("origin"),
            F.min_by("place", F.struct(-net_degree, "place")).alias("destination"),
        )
        .filter("loose_ends <= 2")
        .withColumn("id", -1 - F.col("trail"))
        .select(_EDGE_COLUMNS)
    )


def _find_splice_points(cycle_vertices: DataFrame) -> DataFrame:
    """Choose one splice point for each cycle that shares a vertex with a lower-id cycle (its ``host``).

    Each cycle is spliced into a host at only one vertex, so the splices form a forest and cannot split a cycle again.
    """
    hosts = first_per_key(cycle_vertices, _VERTEX_KEY, ["cycle"]).select(
        *_VERTEX_KEY, "cycle", "id", "next"
    )
    candidates = lookup(
        cycle_vertices,
        hosts.toDF(*_VERTEX_KEY, "host", "host_id", "host_next"),
        _VERTEX_KEY,
    ).filter("cycle > host")
    return first_per_key(candidates, ["cycle"], ["host", "place"])


def _compute_spliced_successors(splice_points: DataFrame) -> DataFrame:
    """Rotate successors among the cycles being merged at each vertex, returning the new ones as ``spliced``."""
    shifted = with_previous_value(
        with_blocks(splice_points, "id", _VERTEX_KEY),
        "next",
        _VERTEX_KEY,
        ["id"],
        "passed_on",
    )
    host_successors = splice_points.groupBy("host_id").agg(F.max_by("next", "id"))
    return shifted.select(
        "id", F.coalesce("passed_on", "host_next").alias("spliced")
    ).union(host_successors)


def _compute_distances_from_start(
    successors: DataFrame, intermediates: IntermediateResults
) -> DataFrame:
    """Compute each edge's distance from the closing edge by pointer jumping, doubling the jump each iteration."""
    ranks = (
        successors.filter("next >= 0")
        .select("next", "id", F.lit(1).cast("bigint"))
        .toDF("id", "back", "position")
    )
    while True:
        ranks = intermediates.write("ranks", ranks)
        pending = ranks.filter("back >= 0")
        if pending.isEmpty():
            return ranks.drop("back")
        jumped = pending.join(ranks.toDF("back", "further", "distance"), "back")
        ranks = ranks.filter("back < 0").union(
            jumped.select("id", "further", F.col("position") + F.col("distance"))
        )
