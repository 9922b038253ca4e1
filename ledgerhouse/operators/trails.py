"""Order each group's edges into an Eulerian trail, where every edge starts at the previous edge's destination."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.operators.euler import compute_trail_positions
from ledgerhouse.operators.joins import lookup
from ledgerhouse.operators.ordered import with_row_number
from ledgerhouse.sources.scratch import materialize


def order_trails(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return each edge's ``position`` within its group and whether the group is ``chained``.

    Each edge must have non-null group keys, an ``origin``, a ``destination``, and a non-negative ``id`` that is
    unique across groups. A group is chained if its edges form an Eulerian trail; otherwise its positions follow
    id order.

    Single-edge groups and groups already connected in id order only need row numbering, so the trail search runs
    on the rest. Groups of any size are distributed across tasks, and positions depend only on the input edges.
    """
    group_keys = list(group_keys)
    edges = materialize(edges)
    group_sizes = edges.groupBy(group_keys).agg(
        F.min("id").alias("trail"), F.count("*").alias("size")
    )
    with_trail_id = materialize(
        lookup(edges, group_sizes.filter("size > 1").drop("size"), group_keys)
    )
    numbered = materialize(
        with_row_number(
            with_trail_id.filter("trail IS NOT NULL"), ["trail"], "id", "number"
        )
    )

    endpoints = numbered.selectExpr(
        "trail", "number", "posexplode(array(origin, destination)) AS (side, place)"
    )
    adjacent_endpoints = endpoints.groupBy("trail", F.col("number") + F.col("side"))
    mismatches = adjacent_endpoints.agg(
        (F.min("place") != F.max("place")).alias("torn")
    ).filter("torn")
    positions = compute_trail_positions(
        lookup(numbered, mismatches.select("trail").distinct(), "trail", "left_semi")
    )

    single_edge = with_trail_id.filter("trail IS NULL").withColumns(
        {"chained": F.lit(True), "position": F.lit(1)}
    )
    exprs = {
        "chained": F.isnotnull("position") | F.isnull("searched"),
        "position": F.coalesce("position", "number"),
    }
    multi_edge = numbered.join(
        positions.withColumn("searched", F.lit(True)), "id", "left"
    ).withColumns(exprs)
    columns = [*group_keys, "id", "chained", F.col("position").cast("int")]
    return single_edge.select(columns).union(multi_edge.select(columns))
