"""Cluster accounts into behavioural segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.concurrency import run_concurrently
from ledgerhouse.functions.codes import Operation
from ledgerhouse.functions.columns import is_one_of, sums
from ledgerhouse.learning.scaling import standardize_features
from ledgerhouse.models.ledger import postings
from ledgerhouse.sources.scratch import materialize

SEGMENT_FEATURES = ("activity", "size", "cash_share", "overdrawn_share")


def segment_accounts(
    transactions: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each account's ``SEGMENT_FEATURES`` and its segment, assigned by k-means on the standardized features.

    k-means can converge to a poor local optimum, so it is run with several seeds and the lowest-cost model is used.
    """
    profiles = materialize(_build_account_profiles(transactions))
    feature_vector = standardize_features(profiles, SEGMENT_FEATURES)
    if feature_vector is None:
        return profiles.withColumn("segment", F.lit(0))
    features_df = profiles.withColumn("features", feature_vector)

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=0.003, predictionCol="segment"
        ).fit(features_df)

    best_model = min(
        run_concurrently(features_df.sparkSession, fit, range(num_runs)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).drop("features")


def _build_account_profiles(transactions: DataFrame) -> DataFrame:
    return (
        postings(transactions, "amount", "balance")
        .groupBy("account_id", "month")
        .agg(
            F.count("*").alias("postings"),
            F.sum(F.abs("amount")).alias("volume"),
            F.count_if(
                is_one_of(
                    "operation", (Operation.CASH_DEPOSIT, Operation.CASH_WITHDRAWAL)
                )
            ).alias("in_cash"),
            F.count_if(F.col("balance") < 0).alias("overdrawn"),
        )
        .groupBy("account_id")
        .agg(
            F.count("*").alias("months"),
            *sums("postings", "volume", "in_cash", "overdrawn"),
        )
        .selectExpr(
            "account_id",
            "ln(postings / months) AS activity",
            "log1p(volume / postings) AS size",
            "in_cash / postings AS cash_share",
            "overdrawn / postings AS overdrawn_share",
        )
    )
