"""Score transactions by how far they deviate from their account's baseline.

A baseline describes the typical amount, time of month and partners for one account and operation. It is
stored as counts and sums, which can be aggregated across tasks. Each component score is a log-likelihood
ratio against the typical case, so 0 is normal and the three scores can be summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.codes import Operation, code_or_unknown
from ledgerhouse.functions.columns import alias_columns, sums
from ledgerhouse.operators.joins import lookup
from ledgerhouse.sources.scratch import materialize

MONTH_PARTS = 6
# Variance floor: even a fixed payment may vary by 10% without being anomalous.
MIN_VARIANCE = 0.1**2
# Amounts are scored with a Student's t-distribution, whose heavy tails keep one score from dominating the others.
DEGREES_OF_FREEDOM = 6

_OUTPUT_COLUMNS = ["trans_id", "account_id", "transaction_date", "amount"]
_BASELINE_KEYS = ["holder", "kind"]
_MONTH_PART_COLUMNS = [f"part_{part}" for part in range(MONTH_PARTS)]


def compute_anomaly_scores(
    transactions: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each transaction's amount, timing and partner scores, their sum, and the largest as the main reason.

    A missing value scores 0. A transaction without an account is compared with the bank-wide baseline.
    ``passthrough_cols`` are included in the output unchanged.
    """
    output_cols = [*_OUTPUT_COLUMNS, *passthrough_cols]
    features_df = _build_features(transactions, output_cols)
    magnitude = F.col("magnitude")
    uses = F.col("uses")
    partner_stats = materialize(
        features_df.groupBy(*_BASELINE_KEYS, "partner").agg(
            F.count(magnitude).alias("amounts"),
            F.sum(magnitude).alias("total"),
            F.sum(magnitude * magnitude).alias("squares"),
            *(
                F.count_if(F.col("month_part") == part).alias(name)
                for part, name in enumerate(_MONTH_PART_COLUMNS)
            ),
            F.count_if(F.col("partner") != "").alias("uses"),
        )
    )
    usual_uses = F.try_divide(F.sum(uses**2), F.sum(uses)).alias("usual_uses")
    account_stats = partner_stats.groupBy(_BASELINE_KEYS).agg(
        *sums("amounts", "total", "squares", *_MONTH_PART_COLUMNS), usual_uses
    )
    # Safe to broadcast: one row per operation code.
    bank_stats = partner_stats.groupBy("kind").agg(
        F.try_divide(F.sum("total"), F.sum("amounts")).alias("bank_mean"),
        F.try_divide(F.sum("squares"), F.sum("amounts")).alias("bank_squares"),
    )
    baselines = lookup(
        partner_stats.select(*_BASELINE_KEYS, "partner", "uses"),
        account_stats,
        _BASELINE_KEYS,
    ).join(F.broadcast(bank_stats), "kind")

    raw_scores = {
        "amount": _amount_score(),
        "timing": _timing_score(),
        "partner": _partner_score(),
    }
    scores = {
        f"{name}_score": _round_score(F.zeroifnull(score))
        for name, score in raw_scores.items()
    }
    reasons = (
        F.struct(F.col(f"{name}_score").alias("score"), F.lit(name).alias("name"))
        for name in raw_scores
    )
    return (
        features_df.join(baselines, [*_BASELINE_KEYS, "partner"])
        .select(*output_cols, *alias_columns(scores))
        .withColumn("anomaly_score", _round_score(sum(map(F.col, scores))))
        .withColumn(
            "main_reason",
            F.when(F.col("anomaly_score") > 0, F.greatest(*reasons)["name"]),
        )
    )


def _build_features(transactions: DataFrame, output_cols: Sequence[str]) -> DataFrame:
    partner = F.expr(
        "if(has_partner, concat(length(bank), ':', bank, account), '') AS partner"
    )
    base_df = materialize(
        transactions.select(
            *output_cols, code_or_unknown("operation", Operation).alias("kind"), partner
        )
    )
    days_in_month = F.day(F.last_day("transaction_date"))
    return base_df.withColumns(
        {
            "holder": F.expr(
                "coalesce(concat('account ', account_id), string(trans_id))"
            ),
            "magnitude": F.signum("amount") * F.log1p(F.abs("amount")),
            "month_part": (
                (F.day("transaction_date") - 1) * MONTH_PARTS / days_in_month
            ).cast("int"),
        }
    )


def _amount_score() -> Column:
    """Score the amount against a leave-one-out baseline, with the bank-wide statistics as one pseudo-observation."""
    magnitude = F.col("magnitude")
    mean = F.try_divide(F.col("total") - magnitude + F.col("bank_mean"), "amounts")
    mean_square = F.try_divide(
        F.col("squares") - magnitude * magnitude + F.col("bank_squares"), "amounts"
    )
    variance = F.greatest(mean_square - mean * mean, F.lit(MIN_VARIANCE))
    deviation = magnitude - mean
    return (
        (DEGREES_OF_FREEDOM + 1)
        / 2
        * F.log1p(deviation * deviation / variance / DEGREES_OF_FREEDOM)
    )


def _timing_score() -> Column:
    """Score how rare this part of the month is relative to the account's most frequent one."""
    return F.log(
        (F.greatest(*_MONTH_PART_COLUMNS) + 1)
        / (F.get(F.array(*_MONTH_PART_COLUMNS), "month_part") + 1)
    )


def _partner_score() -> Column:
    """Score how rare this partner is relative to the partner of a typical transaction."""
    return F.log(F.greatest(F.try_divide("usual_uses", "uses"), F.lit(1)))


def _round_score(score: Column) -> Column:
    """Round to six decimals to mask floating-point noise from nondeterministic summation order."""
    return F.rint(score * 1e6) / 1e6
