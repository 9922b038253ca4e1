"""Data-quality jobs over a data folder or a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.models.ledger import Ledger
from ledgerhouse.quality import balances, decoding, deliveries, references
from ledgerhouse.sources.warehouse import RawTables


def orphan_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity across the raw tables."""
    return references.count_orphan_references(RawTables.open(spark, data_dir))


def account_owner_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with no owner or multiple owners, which cause gaps or duplicate rows in the fact tables."""
    ledger = Ledger.open(spark, data_dir)
    return references.find_ownership_violations(
        ledger.accounts, ledger.dispositions, ledger.transactions, ledger.loans
    )


def undecodable_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw codes, dates and birth numbers that staging silently fails to decode."""
    return decoding.find_undecodable_values(RawTables.open(spark, data_dir))


def best_effort_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every date string, also accepting lenient formats such as those with separators or no day."""
    return decoding.build_date_parse_lookup(RawTables.open(spark, data_dir))


def keyed_date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates entered manually from paper forms, accepting lenient formats."""
    return decoding.parse_entry_dates(
        spark.read.parquet(f"{data_dir}/keyed_dates.parquet")
    )


def load_redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed, unchanged and missing records in every load."""
    return deliveries.redelivery_audit(RawTables.open(spark, data_dir))


def late_transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the previously loaded months affected by each load's late-arriving transactions."""
    raw = RawTables.open(spark, data_dir)
    return deliveries.late_transactions(
        raw.loads("src_transactions"), raw.load_dates("src_transactions")
    )


def formulaic_closing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily closing balances from the amounts and compare them with the reported ones."""
    return balances.formulaic_closing_balances(
        Ledger.open(spark, data_dir).transactions
    )


def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balances inconsistent with the previous balance, a sign of missing or out-of-order postings."""
    ledger = Ledger.open(spark, data_dir)
    return balances.find_continuity_breaks(
        ledger.transactions, ledger.raw.loads("src_transactions")
    )


def chained_closing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each day's actual closing balance by chaining its transaction balances."""
    return balances.chained_closing_balances(Ledger.open(spark, data_dir).transactions)


def monetary_unit_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic audit sample of transactions, with probability proportional to amount."""
    return balances.monetary_unit_sample(Ledger.open(spark, data_dir).transactions)
