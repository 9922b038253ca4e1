"""Rank recent payments for fraud review with a model trained on account holders' fraud reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.codes import Operation
from ledgerhouse.learning.anomalies import compute_anomaly_scores
from ledgerhouse.learning.propensity import fit_and_score
from ledgerhouse.models.ledger import with_traits
from ledgerhouse.operators.joins import lookup
from ledgerhouse.operators.reshape import union_all

# Fraud is rare, so the stronger regularization used by the other models would suppress the signal.
REGULARIZATION = 0.001

FRAUD_FEATURES = {
    "amount_score": "amount_score",
    "timing_score": "timing_score",
    "partner_score": "partner_score",
    "paid_to_stranger": "if(is_remittance, partner_score, 0)",
    "remittance": "int(is_remittance)",
    "withdrawal": "int(is_withdrawal)",
    "by_card": f"int(operation <=> '{Operation.CARD_WITHDRAWAL}')",
    "log_amount": "log1p(abs(amount))",
    "in_a_run": "int(coalesce(withdrawals_that_day, 0) > 2)",
}


def compute_fraud_scores(
    screened: DataFrame, reports: DataFrame, history: DataFrame, num_folds: int = 4
) -> DataFrame:
    """Predict the probability that each screened payment is reported, based on its deviation from the account baseline.

    Baselines are computed from the ledger's ``history`` plus the screened payments. One in ``num_folds`` screened
    payments, selected by a hash of the id, is ``held_out`` from training. Reports are deduplicated, and those
    that match no screened payment are ignored.
    """
    recent = with_traits(screened)
    daily_keys = ["account_id", "transaction_date"]
    combined = union_all(
        [
            history.withColumn("screened", F.lit(False)),
            recent.withColumn("screened", F.lit(True)),
        ]
    )
    scored = compute_anomaly_scores(
        combined, ["screened", "operation", "is_remittance", "is_withdrawal"]
    ).filter("screened")
    daily_withdrawals = (
        recent.filter("is_withdrawal")
        .groupBy(daily_keys)
        .agg(F.count("*").alias("withdrawals_that_day"))
    )
    reported = reports.select("trans_id").distinct().withColumn("reported", F.lit(True))
    samples = (
        lookup(scored, daily_withdrawals, daily_keys)
        .join(reported, "trans_id", "left")
        .fillna(False, ["reported"])
    )
    samples = samples.withColumn(
        "held_out", F.pmod(F.xxhash64("trans_id"), num_folds) == 0
    )
    output_cols = ["trans_id", "held_out", "reported"]
    return fit_and_score(
        samples,
        output_cols,
        FRAUD_FEATURES,
        "reported",
        ~F.col("held_out"),
        REGULARIZATION,
    )
