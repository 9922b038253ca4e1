"""Machine learning jobs over a data directory or a warehouse. Each trains its model and returns the scored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.learning.anomalies import compute_anomaly_scores
from ledgerhouse.learning.fraud import compute_fraud_scores
from ledgerhouse.learning.outflow import forecast_outflow
from ledgerhouse.learning.propensity import predict_card_uptake, predict_loan_default
from ledgerhouse.learning.purposes import predict_purposes
from ledgerhouse.learning.segments import segment_accounts
from ledgerhouse.models.ledger import Ledger


def loan_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on older loans to predict which newer ones will default."""
    return predict_loan_default(Ledger.open(spark, data_dir))


def card_uptake_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts without a credit card by how likely they are to get one within a year."""
    return predict_card_uptake(Ledger.open(spark, data_dir))


def payment_purpose_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled remittances to predict the purpose of unlabelled ones."""
    return predict_purposes(Ledger.open(spark, data_dir).transactions)


def monthly_outflow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each account's withdrawals for the latest month from the preceding months."""
    return forecast_outflow(Ledger.open(spark, data_dir).transactions)


def account_behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five segments by activity, transaction size, cash use and overdraft."""
    return segment_accounts(Ledger.open(spark, data_dir).transactions)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction by how far it deviates from its account's baseline, for fraud review."""
    return compute_anomaly_scores(Ledger.open(spark, data_dir).transactions)


def fraud_screening_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recently screened payments by how likely account holders are to report them as fraud."""
    tables = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("screened_transactions", "fraud_reports")
    )
    return compute_fraud_scores(*tables, Ledger.open(spark, data_dir).transactions)
