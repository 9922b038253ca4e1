"""URL filtering based on reputation scores propagated over the host link graph.

Reputable hosts rarely link to spam. Trust therefore propagates along the outgoing links of trusted hosts (Gyöngyi
et al., "Combating Web Spam with TrustRank", 2004), and distrust propagates backwards along the incoming links of
blocked hosts (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import sum_or_zero
from ledgerhouse.llm.frames import text_or_empty, unwrap_rows, wrap_rows
from ledgerhouse.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    longest_matching_rule,
    extract_host,
    extract_path,
)
from ledgerhouse.operators.joins import lookup
from ledgerhouse.sources.scratch import IntermediateResults, materialize

SCORE_TYPES = ("trust", "distrust")
CHECKPOINT_INTERVAL = 4


def find_seed_hosts(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    blocked_words: Sequence[str] = (),
    *,
    url: str = "url",
    majority: float = 0.5,
) -> DataFrame:
    """Return the seed hosts for propagation, each with ``trust`` and ``distrust`` scores of 0 or 1.

    A host is blocked if the rules block more than the ``majority`` fraction of its pages, or if its name, split on
    dots and hyphens, contains one of ``blocked_words``. Otherwise it is trusted if the rules allow more than that
    fraction.
    """
    page_url = text_or_empty(url)
    verdict = longest_matching_rule(F.col("host"), F.col("path"), rules)["verdict"]
    by_host = pages_df.select(
        extract_host(page_url).alias("host"), extract_path(page_url).alias("path")
    ).groupBy("host")
    page_threshold = majority * F.count("*")
    majority_df = by_host.agg(
        *(
            (F.count_if(verdict == action) > page_threshold).alias(action)
            for action in (ALLOW, BLOCK)
        )
    )
    blocklist = F.lit(list(blocked_words)).cast("array<string>")
    is_blocked = F.col(BLOCK) | F.arrays_overlap(F.split("host", r"[.-]"), blocklist)
    seeds_df = majority_df.filter(is_blocked | F.col(ALLOW))
    return seeds_df.select(
        "host",
        (~is_blocked).cast("double").alias("trust"),
        is_blocked.cast("double").alias("distrust"),
    )


def propagate_reputation(
    links_df: DataFrame,
    seeds_df: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute personalised PageRank ``trust`` and ``distrust`` scores for each ``host`` reachable from a seed.

    ``links_df`` has ``source``, ``target`` and ``weight`` columns; ``seeds_df`` has ``host``, ``trust`` and
    ``distrust``. A host's score is its seed score plus ``damping`` times its neighbours' contributions, which are
    distributed by link weight. This is PageRank with restarts at the seeds, scaled so that scores are comparable
    regardless of the number of seeds. Each iteration adds less than the previous one, and propagation stops once
    the increase per iteration is at most ``tolerance`` times the total seed score.

    Duplicate links and seeds are summed. Self-links, links with a null endpoint or no positive weight, and seeds
    with a null host or no positive score are ignored.
    """
    if not 0 <= damping < 1 or not 0 < tolerance < 1:
        raise ValueError(
            "Scores settle only with a damping from 0 to below 1 and a tolerance between 0 and 1"
        )
    contribution = damping * F.col("score") * F.col("part")
    score_aggs = [
        sum_or_zero("score", F.col("kind") == score_type).alias(score_type)
        for score_type in SCORE_TYPES
    ]
    seed_scores_df = seeds_df.unpivot(
        "host", list(SCORE_TYPES), "kind", "score"
    ).filter("host IS NOT NULL AND score > 0")
    seed_scores_df = seed_scores_df.groupBy("kind", "host").agg(
        F.sum("score").cast("double").alias("score")
    )
    with IntermediateResults(links_df.sparkSession) as checkpoints:
        transitions_df = checkpoints.write(
            "flows", _build_transition_weights(checkpoints.write("links", links_df))
        )
        scores_df = seed_scores_df = checkpoints.write("seeds", seed_scores_df)
        deltas = totals = seed_totals = np.array(
            seed_scores_df.agg(*score_aggs).first()
        )
        while (deltas > tolerance * seed_totals).any():
            for _ in range(CHECKPOINT_INTERVAL):
                contribs_df = lookup(
                    transitions_df, scores_df, ["kind", "host"], "inner"
                ).select("kind", "taker", contribution)
                scores_df = (
                    seed_scores_df.union(contribs_df)
                    .groupBy("kind", "host")
                    .agg(F.sum("score").alias("score"))
                )
            scores_df = checkpoints.write("scores", scores_df)
            previous_totals, totals = totals, np.array(
                scores_df.agg(*score_aggs).first()
            )
            deltas = (totals - previous_totals) / CHECKPOINT_INTERVAL
        return materialize(scores_df.groupBy("host").agg(*score_aggs))


def apply_seed_overrides(reputation_df: DataFrame, seeds_df: DataFrame) -> DataFrame:
    """Set trust to zero for blocked seeds and distrust to zero for trusted seeds.

    This prevents a few links injected into trusted hosts from unblocking a known bad host. A host seeded as both
    trusted and blocked is treated as blocked.
    """
    seed_flags_df = seeds_df.groupBy("host").agg(
        F.bool_or(F.col("trust") > 0), F.bool_or(F.col("distrust") > 0)
    )
    is_blocked = F.col("blocked")
    is_trusted = F.col("trusted")
    return reputation_df.join(
        seed_flags_df.toDF("host", "trusted", "blocked"), "host", "left"
    ).select(
        "host",
        F.when(is_blocked, 0.0).otherwise(F.col("trust")).alias("trust"),
        F.when(is_blocked, F.col("distrust"))
        .when(is_trusted, 0.0)
        .otherwise(F.col("distrust"))
        .alias("distrust"),
    )


def filter_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    reputation_df: DataFrame,
    *,
    url: str = "url",
    min_distrust: float = 0.1,
) -> DataFrame:
    """Add each page's ``host``, ``path``, matching ``rule``, ``verdict``, ``trust`` and ``distrust``.

    A matching rule takes precedence. Otherwise a host is blocked if its distrust is at least ``min_distrust`` and
    exceeds its trust. Hosts with no reputation default to 0 for both scores and are allowed, as are null and
    malformed URLs, which have an empty host and path.
    """
    parsed_df = wrap_rows(
        pages_df,
        host=extract_host(text_or_empty(url)),
        path=extract_path(text_or_empty(url)),
    )
    scored_df = lookup(
        parsed_df, reputation_df.select("host", *SCORE_TYPES), "host"
    ).fillna(0.0, list(SCORE_TYPES))
    rule = longest_matching_rule(F.col("host"), F.col("path"), rules)
    is_distrusted = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce(rule["verdict"], F.when(is_distrusted, BLOCK).otherwise(ALLOW))
    return unwrap_rows(
        scored_df,
        "host",
        "path",
        rule=rule["name"],
        verdict=verdict,
        trust="trust",
        distrust="distrust",
    )


def _build_transition_weights(links_df: DataFrame) -> DataFrame:
    """Compute the fraction (``part``) of a host's score that propagates to each neighbour (``taker``).

    Trust follows the link direction; distrust follows the reversed links.
    """
    links_df = links_df.filter("source <> target AND weight > 0")
    edges_df = links_df.select(F.lit("trust"), "source", "target", "weight").union(
        links_df.select(F.lit("distrust"), "target", "source", "weight")
    )
    edges_df = edges_df.toDF("kind", "host", "taker", "weight")
    totals_df = edges_df.groupBy("kind", "host").agg(F.sum("weight").alias("total"))
    transition_weight = (F.col("weight") / F.col("total")).alias("part")
    return lookup(edges_df, totals_df, ["kind", "host"]).select(
        "kind", "host", "taker", transition_weight
    )
