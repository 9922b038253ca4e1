"""Mix sources according to a curriculum: mixture weights that change over the course of training.

Training progress runs from 0 to 1. A source's share of the token stream is specified at a few progress values,
the *knots*, and linearly interpolated between them. The integral of the share is the source's cumulative token
demand, and its inverse gives the progress at which each of the source's tokens is scheduled.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import sum_or_zero
from ledgerhouse.llm.frames import ROW_COLUMN, named, row_hash, unwrap_rows, wrap_rows
from ledgerhouse.llm.ranking import hash_block, with_ranks, with_running_totals
from ledgerhouse.operators.joins import lookup
from ledgerhouse.sources.scratch import materialize


def compute_source_sizes(
    docs: DataFrame, *, source: str = "source", size: str = "size"
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and 0-based rank (``place``) in code point order, nulls last."""
    sizes = docs.groupBy(named(source).alias("source")).agg(
        F.sum(_token_count(size)).alias("source_size")
    )
    sizes = materialize(
        sizes.withColumn("order", F.struct(F.isnull("source").alias("last"), "source"))
    )
    partitioned = sizes.repartitionByRange("order").withColumns(
        {"group": F.lit(0), "block": F.spark_partition_id()}
    )
    return with_ranks(materialize(partitioned)).select(
        "source", "source_size", F.col("before").alias("place")
    )


def build_sharpening_schedule(weights: DataFrame, strength: float = 0.5) -> DataFrame:
    """Build a schedule for knots 0 and 1 whose mean for each ``source`` equals its overall ``weight``.

    Training starts closer to a uniform mixture and ends shifted equally far in the opposite direction. ``strength``
    is the interpolation factor toward the uniform mixture, capped so that no final weight is negative.
    """
    weights = materialize(weights.select("source", "weight"))
    mean_weight, min_weight = weights.agg(F.avg("weight"), F.min("weight")).first()
    if mean_weight is not None and min_weight < mean_weight:
        strength = min(strength, min_weight / (mean_weight - min_weight))
    shift = strength * (F.lit(mean_weight) - F.col("weight"))
    return weights.select(
        "source",
        F.array(F.col("weight") + shift, F.col("weight") - shift).alias("weights"),
    )


def plan_curriculum(
    docs: DataFrame,
    schedule: DataFrame,
    *,
    knots: Sequence[float] = (0.0, 1.0),
    budget: float = 1.0,
    max_repeats: int = 3,
    source: str = "source",
    size: str = "size",
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each document is sampled. ``docs`` is read three times, so materialize it first.

    ``schedule`` holds the relative ``weights`` of each ``source``, one per knot. The token budget is ``budget`` times
    the total token count. Each source's ``target`` is proportional to the integral of its share, capped at
    ``max_repeats`` times its ``source_size``; the excess is redistributed proportionally to the other sources.

    Each source cycles through its documents in a seeded order. A document is sampled whole each time its midpoint
    falls within the target, so a source deviates from its target by at most half a document. A document's
    ``positions`` are the progress values at which the source's cumulative demand reaches that midpoint, and
    ``taken`` is its token count including repeats.

    A null source forms its own group. Null or negative sizes and weights count as 0, and the weights of duplicate
    schedule rows are summed. Zero-token documents and zero-weight sources are never sampled. Duplicate rows are
    treated as separate documents.
    """
    if (
        len(knots) < 2
        or (knots[0], knots[-1]) != (0, 1)
        or any(a >= b for a, b in pairwise(knots))
    ):
        raise ValueError("Knots must rise from 0 to 1")
    wrapped = wrap_rows(
        docs,
        group=F.struct(named(source).alias("source")),
        tokens=_token_count(size),
        order=row_hash(docs, seed),
    )
    sizes = wrapped.groupBy("group").agg(F.sum("tokens").alias("source_size"))
    sources = _with_token_targets(
        _with_shares(sizes, schedule, knots), budget, max_repeats
    )

    with_offsets = with_running_totals(
        wrapped.withColumn("block", hash_block(docs, "order")), F.col("tokens")
    )
    midpoints = F.transform(
        F.sequence(F.lit(0), F.lit(max_repeats - 1)),
        lambda epoch: epoch * F.col("source_size")
        + F.col("before")
        + F.col("tokens") / 2,
    )
    sampled = F.filter(
        midpoints, lambda midpoint: (midpoint < F.col("target")) & (F.col("tokens") > 0)
    )
    positions = F.transform(
        sampled,
        lambda midpoint: _progress_at(
            midpoint / F.col("target") * F.col("demand"), knots
        ),
    )
    planned = lookup(with_offsets, sources, "group", "inner").withColumn(
        "positions", positions
    )
    return unwrap_rows(
        planned,
        "source_size",
        "target",
        "positions",
        taken=F.col("tokens") * F.size("positions"),
    )


def expand_to_training_order(planned: DataFrame) -> DataFrame:
    """Explode the plan into one row per document occurrence, globally sorted by ``position``."""
    docs = planned.drop("positions")
    exploded = planned.select(
        F.struct(*map(named, docs.columns)).alias(ROW_COLUMN),
        row_hash(docs, 0).alias("order"),
        F.explode("positions").alias("position"),
    )
    return unwrap_rows(exploded.sort("position", "order"), "position")


def _token_count(size_col: str) -> Column:
    return F.greatest(named(size_col).cast("bigint"), F.lit(0))


def _with_shares(
    sizes: DataFrame, schedule: DataFrame, knots: Sequence[float]
) -> DataFrame:
    """Add each source's normalized weights at the knots (``shares``) and their integral (``demand``).

    Weights are summed as decimals so that reruns are bit-for-bit reproducible.
    """
    knot_cols = [f"knot_{index}" for index in range(len(knots))]
    knot_weights = [
        F.greatest(F.get("weights", index), F.lit(0)).cast("decimal(38,15)")
        for index in range(len(knots))
    ]
    weights = (
        schedule.groupBy(F.struct("source").alias("group"))
        .agg(*map(F.sum, knot_weights))
        .toDF("group", *knot_cols)
    )
    sources = materialize(sizes.join(weights, "group", "left"))
    totals = sources.agg(*map(sum_or_zero, knot_cols)).first()
    shares = [
        F.zeroifnull(name).cast("double") / float(total or 1)
        for name, total in zip(knot_cols, totals)
    ]
    shares_df = sources.select("group", "source_size", F.array(*shares).alias("shares"))
    return shares_df.withColumn("demand", _demand_at_knots(knots)[-1])


def _with_token_targets(
    sources: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Add each ``target`` by water-filling: raise tokens per unit of demand until uncapped sources absorb the excess."""
    token_cap = (F.col("source_size") * max_repeats).cast("double")
    level = 0.0
    while True:
        is_capped = token_cap <= level * F.col("demand")
        total_size, capped_size, uncapped_demand = sources.agg(
            sum_or_zero("source_size"),
            sum_or_zero("source_size", is_capped),
            sum_or_zero(F.col("demand").cast("decimal(38,24)"), ~is_capped),
        ).first()
        next_level = (
            (budget * total_size - max_repeats * capped_size) / float(uncapped_demand)
            if uncapped_demand
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(token_cap, level * F.col("demand"))
            )
        level = next_level


def _demand_at_knots(knots: Sequence[float]) -> list[Column]:
    """Integrate the share from 0 to each knot using the trapezoidal rule."""
    shares = F.col("shares")
    areas = (
        (shares[i] + shares[i + 1]) * (end - start) / 2
        for i, (start, end) in enumerate(pairwise(knots))
    )
    return list(accumulate(areas, initial=F.lit(0.0)))


def _progress_at(demand: Column, knots: Sequence[float]) -> Column:
    """Invert the piecewise quadratic cumulative demand. This form of the quadratic formula also handles zero slope."""
    shares = F.col("shares")
    cumulative_demand = _demand_at_knots(knots)
    progress = F.lit(1.0)
    for i, (start, end) in reversed(list(enumerate(pairwise(knots)))):
        remaining = demand - cumulative_demand[i]
        slope = (shares[i + 1] - shares[i]) / (end - start)
        share_at_root = F.sqrt(
            F.greatest(shares[i] * shares[i] + 2 * slope * remaining, F.lit(0.0))
        )
        root = F.least(
            start + F.try_divide(2 * remaining, shares[i] + share_at_root),
            F.lit(float(end)),
        )
        progress = F.when(demand <= cumulative_demand[i + 1], root).otherwise(progress)
    return progress
