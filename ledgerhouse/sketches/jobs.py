"""Approximate aggregation jobs that run on a data folder or a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.models.ledger import Ledger
from ledgerhouse.models.staging import staged
from ledgerhouse.sketches import estimates
from ledgerhouse.sources.warehouse import RawTables, Warehouse

MONTHLY_SUMMARIES = "monthly_account_summaries"


def approx_active_accounts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the monthly sketches and use them to estimate active accounts by month, year and all time."""
    summaries = estimates.monthly_account_summaries(
        staged(RawTables.open(spark, data_dir), "stg_transactions")
    )
    summary_table = (
        Warehouse(spark, warehouse_dir).table(MONTHLY_SUMMARIES).replace(summaries)
    )
    return estimates.active_accounts(summary_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transaction amount percentiles per operation and year, for use in setting limits."""
    return estimates.amount_quantiles(
        staged(RawTables.open(spark, data_dir), "stg_transactions")
    )


def approx_frequent_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the counterparty accounts that appear in at least 0.5% of transfers."""
    return estimates.frequent_partners(Ledger.open(spark, data_dir).transactions)
