"""Find the core of a group of vectors: a clique whose edges can be counted without pairwise comparisons.

Angular distance satisfies the triangle inequality, so two vectors within half the threshold angle of any common
centre meet the similarity threshold. Near-duplicate vectors cluster tightly around their mean direction.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.words import let
from ledgerhouse.operators.joins import lookup

# Well above the rounding error of a cosine. Vectors within this margin of the core boundary are excluded.
_EPSILON = 1e-9


def find_core_members(members: DataFrame, threshold: float) -> DataFrame:
    """Return the ``node`` of each member in the core of its ``component``.

    Any two core members have a cosine similarity of at least ``threshold``. Each ``vector`` must be finite, nonzero
    and of the same dimension as the rest of its component. A component whose unit vectors sum to zero has no core.
    Centroids use partial aggregation, so a component of any size shuffles one row per task and dimension.
    """
    normalized = members.select(
        "node",
        "component",
        _l2_normalize(F.col("vector").cast("array<double>")).alias("unit"),
    )
    sums = (
        normalized.select("component", F.posexplode("unit"))
        .groupBy("component", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    centroids = sums.groupBy("component").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum"))).alias("sums")
    )
    centroids = centroids.select(
        "component", _l2_normalize(F.col("sums.sum")).alias("centre")
    )
    is_in_core = (
        _dot(F.col("unit"), F.col("centre"))
        >= math.cos(math.acos(threshold) / 2) + _EPSILON
    )
    return (
        lookup(normalized, centroids, "component", "inner")
        .filter(is_in_core)
        .select("node")
    )


def _l2_normalize(vector: Column) -> Column:
    """Scale to unit length, or nulls for a zero vector. Max-abs scaling first prevents overflow and underflow."""
    scaled = _divide_vector(
        vector, F.greatest(F.array_max(vector), -F.array_min(vector))
    )
    return let(scaled, lambda vec: _divide_vector(vec, F.sqrt(_dot(vec, vec))))


def _divide_vector(vector: Column, divisor: Column) -> Column:
    return let(
        divisor,
        lambda denominator: F.transform(
            vector, lambda value: F.try_divide(value, denominator)
        ),
    )


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )
