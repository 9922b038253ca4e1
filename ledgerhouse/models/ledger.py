"""Intermediate models shared by reports, checks and ML models.

They keep the raw columns and add all derived columns needed downstream. Spark prunes unused columns
down to the Parquet scan. Columns ending in ``cents`` hold exact monetary amounts.
"""

from __future__ import annotations

from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.functions.codes import (
    BAD_LOAN_STATUSES,
    RUNNING_LOAN_STATUSES,
    LoanStatus,
    Operation,
    TransactionType,
)
from ledgerhouse.functions.columns import (
    alias_columns,
    built_once,
    is_one_of,
    sum_or_zero,
)
from ledgerhouse.functions.dates import legacy_date
from ledgerhouse.functions.money import to_cents
from ledgerhouse.models.marts import filter_owner_dispositions
from ledgerhouse.models.staging import staged
from ledgerhouse.operators.joins import lookup
from ledgerhouse.sources.warehouse import RawTables


class Ledger:
    """The current state of the bank's raw tables, exposed as lazy DataFrames with one row per ID."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Ledger:
        """Create a ledger from an export directory or a warehouse."""
        return cls(RawTables.open(spark, data_dir))

    @cached_property
    def transactions(self) -> DataFrame:
        """Raw transactions with attributes and measures. Attributes are derived first to avoid shuffling raw codes."""
        return with_measures(self.raw.current("src_transactions", with_traits))

    @cached_property
    def loans(self) -> DataFrame:
        """Raw loans with the derived columns from ``enrich_loans``."""
        return enrich_loans(self.raw.current("src_loans"))

    @cached_property
    def orders(self) -> DataFrame:
        """Raw standing orders."""
        return self.raw.current("src_permanent_orders")

    @cached_property
    def districts(self) -> DataFrame:
        """Raw district demographics."""
        return self.raw.current("src_demographic_district")

    @cached_property
    def accounts(self) -> DataFrame:
        """Staged accounts."""
        return staged(self.raw, "stg_accounts")

    @cached_property
    def cards(self) -> DataFrame:
        """Staged credit cards."""
        return staged(self.raw, "stg_credit_cards")

    @cached_property
    def dispositions(self) -> DataFrame:
        """Staged dispositions."""
        return staged(self.raw, "stg_dispositions")

    @cached_property
    def owners(self) -> DataFrame:
        """The primary owner of each account, as returned by ``primary_owners``."""
        return primary_owners(self.dispositions, staged(self.raw, "stg_clients"))


def with_traits(transactions: DataFrame) -> DataFrame:
    """Add the parsed date and the type, operation and partner flags to raw transactions. Flags are never null."""
    return transactions.select("*", *_transaction_attributes())


def with_measures(transactions: DataFrame) -> DataFrame:
    """Add the month, year and exact amounts in cents to the output of ``with_traits``."""
    return transactions.select("*", *_transaction_measures())


def postings(transactions: DataFrame, *required_columns: str) -> DataFrame:
    """Filter to transactions with an account, a valid date and no nulls in ``required_columns``."""
    return transactions.dropna(
        subset=["account_id", "transaction_date", *required_columns]
    )


@built_once
def flow_totals() -> tuple[Column, ...]:
    """Return posting aggregates: a count of all ``transactions``, and ``credits`` and ``withdrawals`` in cents."""
    return (
        F.count("*").alias("transactions"),
        sum_or_zero("cents", where="is_credit").alias("credits"),
        sum_or_zero("cents", where="is_withdrawal").alias("withdrawals"),
    )


def last_known_balance() -> Column:
    """Return a posting aggregate for the latest non-null balance, ordered by date and transaction ID."""
    # A numeric sort key instead of a struct lets Spark use hash aggregation rather than sort aggregation.
    sort_key = F.unix_date("transaction_date").cast("decimal(7, 0)") * Decimal(
        10**19
    ) + F.col("trans_id")
    return F.max_by("balance", F.when(F.isnotnull("balance"), sort_key))


def closing_balances(transactions: DataFrame) -> DataFrame:
    """Return the last non-null ``balance`` by transaction ID for each account and ``balance_date``.

    Dates fall within one century, so the result has at most 36,524 rows per account. This keeps windows
    partitioned by account safe even when transactions are skewed.
    """
    return (
        postings(transactions, "balance")
        .groupBy("account_id", F.col("transaction_date").alias("balance_date"))
        .agg(F.max_by("balance", "trans_id").alias("balance"))
    )


def enrich_loans(loans: DataFrame) -> DataFrame:
    """Add the grant date, exact amount in cents and status flags to raw loans."""
    return loans.select("*", *_loan_attributes())


def accounts_with_district(accounts: DataFrame) -> DataFrame:
    """Return the account and district IDs of accounts with a non-null district."""
    return accounts.filter("district_id IS NOT NULL").select(
        "account_id", "district_id"
    )


def primary_owner_ids(dispositions: DataFrame) -> DataFrame:
    """Return one owner per account: the client on the staged OWNER disposition with the lowest ID."""
    primary_client_id = F.min_by("client_id", "disposition_id").alias(
        "primary_client_id"
    )
    return (
        filter_owner_dispositions(dispositions)
        .groupBy("account_id")
        .agg(primary_client_id)
    )


def primary_owners(dispositions: DataFrame, clients: DataFrame) -> DataFrame:
    """Return each account's primary owner with the staged client columns, which are null for unmatched clients."""
    client_lookup = clients.withColumnRenamed("client_id", "primary_client_id")
    return lookup(primary_owner_ids(dispositions), client_lookup, "primary_client_id")


@built_once
def _transaction_attributes() -> list[Column]:
    transaction_type = F.col("type")
    operation = F.col("operation")
    return alias_columns(
        {
            "transaction_date": legacy_date("date"),
            "is_credit": transaction_type.eqNullSafe(TransactionType.CREDIT),
            "is_withdrawal": transaction_type.eqNullSafe(TransactionType.WITHDRAWAL),
            "is_remittance": operation.eqNullSafe(Operation.REMITTANCE),
            "is_collection": operation.eqNullSafe(Operation.COLLECTION),
            "has_partner": F.expr("coalesce(bank <> '' AND account <> '', false)"),
        }
    )


@built_once
def _transaction_measures() -> list[Column]:
    """Return period and amount columns. Only withdrawals are negated, so unrecognised types count as inflows."""
    cents = to_cents("amount")
    return alias_columns(
        {
            "month": F.trunc("transaction_date", "month"),
            "year": F.year("transaction_date"),
            "cents": cents,
            "signed_cents": cents * F.when(F.col("is_withdrawal"), -1).otherwise(1),
            "balance_cents": to_cents("balance"),
        }
    )


@built_once
def _loan_attributes() -> list[Column]:
    return alias_columns(
        {
            "date_granted": legacy_date("date"),
            "cents": to_cents("amount"),
            "has_status": is_one_of("status", LoanStatus),
            "is_bad": is_one_of("status", BAD_LOAN_STATUSES),
            "is_running": is_one_of("status", RUNNING_LOAN_STATUSES),
        }
    )
