"""Approximate distinct counts, quantiles and heavy hitters using fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 HyperLogLog registers give a standard error below 1%.
DISTINCT_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Number of top-k counters. Bounds the frequency error at 0.022% of the total row count.
FREQUENT_COUNTERS = 10_000
# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256


def monthly_account_summaries(transactions: DataFrame) -> DataFrame:
    """Count staged transactions and build a HyperLogLog sketch of their account IDs, per operation and month."""
    # The sketch ignores empty strings, so hash first to ensure an empty account ID is counted.
    account_sketch = F.hll_sketch_agg(F.xxhash64("account_id"), DISTINCT_PRECISION)
    return (
        transactions.dropna(subset=["account_id", "transaction_date"])
        .groupBy(
            "transaction_operation", F.trunc("transaction_date", "month").alias("month")
        )
        .agg(F.count("*").alias("transactions"), account_sketch.alias("accounts"))
    )


def active_accounts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct accounts per operation by month, year and all time by merging the monthly sketches."""
    periods = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        summaries.withColumn("period", F.explode(periods))
        .groupBy("transaction_operation", "period")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("active_accounts"),
        )
    )


def amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of staged transaction amounts per year and operation, without interpolation."""
    quantiles = F.percentile_approx(
        "transaction_amount",
        [percent / 100 for percent in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        transactions.dropna(subset=["transaction_amount", "transaction_date"])
        .groupBy(F.year("transaction_date").alias("year"), "transaction_operation")
        .agg(
            F.count("*").alias("transactions"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("amounts"),
        )
        .select("*", F.explode("amounts").alias("percentile", "amount"))
        .select("year", "transaction_operation", "percentile", "transactions", "amount")
    )


def frequent_partners(transactions: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find counterparties that appear in at least ``min_share`` of the transactions that have a counterparty.

    A top-k sketch avoids shuffling by counterparty. The threshold is 10% below ``min_share``, which covers
    the sketch error for shares of 0.25% or more.
    """
    threshold = 0.9 * min_share
    num_counters = F.lit(FREQUENT_COUNTERS)
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.to_json(F.struct("bank", "account")), num_counters
    )
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", num_counters)
    top_k = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(math.ceil(2 / threshold))
    )
    return (
        transactions.filter("has_partner")
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(F.count("*").alias("transfers"), partial_sketch.alias("sketch"))
        # Group by a constant: a global aggregation would fail in a task that has no sketch to merge.
        .groupBy(F.lit("all"))
        .agg(F.sum("transfers").alias("total_transfers"), merged_sketch.alias("sketch"))
        .select(
            "total_transfers", F.inline(top_k).alias("partner", "estimated_transfers")
        )
        .filter(F.col("estimated_transfers") >= threshold * F.col("total_transfers"))
        .select(
            "*", F.json_tuple("partner", "bank", "account").alias("bank", "account")
        )
        .select("bank", "account", "estimated_transfers", "total_transfers")
    )
