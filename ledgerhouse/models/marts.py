"""The star schema: five dimension tables and three fact tables, built from the staging models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.codes import OWNER, TransactionType
from ledgerhouse.functions.columns import built_once
from ledgerhouse.functions.money import exact_sum_and_net, round_sum
from ledgerhouse.models.staging import MUNICIPALITY_CLASSES
from ledgerhouse.operators.joins import lookup
from ledgerhouse.operators.reshape import wide_to_long
from ledgerhouse.sources.scratch import materialize

# The source has no expiry date, so every card gets this far-future sentinel.
NO_EXPIRY = date(9999, 12, 31)

STATISTIC_YEARS = (1995, 1996)
ACCOUNT_DAY_KEYS = ["account_id", "accounting_date"]
DAILY_MEASURES = [
    "number_of_transactions",
    "closing_balance",
    "absolute_transaction_value",
    "net_transaction_value",
]


def dim_account(accounts: DataFrame) -> DataFrame:
    """Build the account dimension. ``district_id`` is the branch's district, not the owner's."""
    return accounts.select(
        "account_id", "district_id", "statement_issue_frequency", "date_created"
    )


def dim_client(clients: DataFrame, districts: DataFrame) -> DataFrame:
    """Build the client dimension. Clients with no matching home district get a null district name."""
    joined = clients.join(districts, "district_id", "left")
    return joined.select(
        "client_id", "date_of_birth", "sex", "district_id", "district_name"
    )


def dim_credit_card(cards: DataFrame) -> DataFrame:
    """Build the credit card dimension, including cards with no matching disposition."""
    expiry = F.lit(NO_EXPIRY).alias("date_of_expiry")
    return cards.select(
        "credit_card_id", "credit_card_type", "date_of_issue", expiry, "disposition_id"
    )


def dim_demographic_district(districts: DataFrame) -> DataFrame:
    """Build the district dimension from static attributes. Yearly measures are in ``fact_district_statistic``."""
    return districts.select(
        "district_id",
        "district_name",
        "region",
        "number_of_inhabitants",
        *MUNICIPALITY_CLASSES,
        sum(map(F.col, MUNICIPALITY_CLASSES)).alias("total_number_of_municipalities"),
        "number_of_cities",
        "urban_ratio",
        "average_salary",
        "ratio_of_enterpreneurs",
    )


def dim_disposition(dispositions: DataFrame) -> DataFrame:
    """Build the bridge table between clients and accounts."""
    return dispositions.select("disposition_id", "client_id", "account_id", "type")


def fact_district_statistic(districts: DataFrame) -> DataFrame:
    """Unpivot unemployment and crime statistics to one row per district and year."""
    measures = {
        year: {
            measure: f"{measure}_in_{year % 100}"
            for measure in ("unemployment_rate", "number_of_committed_crimes")
        }
        for year in STATISTIC_YEARS
    }
    return wide_to_long(districts, "district_id", "year", measures)


def filter_owner_dispositions(dispositions: DataFrame) -> DataFrame:
    """Filter to OWNER dispositions with a non-null account ID."""
    return dispositions.filter((F.col("type") == OWNER) & F.isnotnull("account_id"))


def build_account_owners(dispositions: DataFrame, clients: DataFrame) -> DataFrame:
    """Return one row per OWNER disposition, with the account, the owner and their home district."""
    owners = lookup(
        filter_owner_dispositions(dispositions),
        clients.select("client_id", "district_id"),
        "client_id",
    )
    return owners.selectExpr(
        "account_id", "district_id", "client_id AS primary_client_id"
    )


def with_owners(transactions: DataFrame, owners: DataFrame) -> DataFrame:
    """Left join transactions to ``build_account_owners`` output: one row per owner, or a null owner if unmatched.

    Neither side is pre-partitioned by account, so adaptive query execution can split skewed partitions.
    """
    joined = transactions.join(owners, "account_id", "left")
    return joined.select(*transactions.columns, "district_id", "primary_client_id")


def fact_transaction(
    transactions: DataFrame, dispositions: DataFrame, clients: DataFrame
) -> DataFrame:
    """Build the transaction fact table with a single join to the account owners.

    Owners and their districts are materialized first, so Spark knows their size when planning the join.
    If they are small enough to broadcast, the transactions are not shuffled.
    """
    return with_owners(
        transactions, materialize(build_account_owners(dispositions, clients))
    )


def compute_daily_balances(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count, closing balance, turnover and net movement per account-day, ignoring owners."""
    return _aggregate_daily_totals(transactions).select(
        *ACCOUNT_DAY_KEYS, *_daily_measures(None)
    )


def fact_daily_account_closing_balance(fact: DataFrame) -> DataFrame:
    """Compute daily balances per account and owner district from the transaction fact in a single aggregation.

    Each owner district has all of the account's transactions, so every group contains the day's highest ID.
    """
    return _aggregate_daily_totals(fact, "district_id").select(
        *ACCOUNT_DAY_KEYS, "district_id", *_daily_measures(None)
    )


def build_daily_fact_from_staging(
    transactions: DataFrame, owners: DataFrame
) -> DataFrame:
    """Build ``fact_daily_account_closing_balance`` when no persisted transaction fact is available.

    Aggregating before the join to ``build_account_owners`` output limits skew to one row per account and day.
    """
    owner_counts = owners.groupBy("account_id", "district_id").agg(
        F.count("*").alias("owners")
    )
    daily_totals = (
        _aggregate_daily_totals(transactions)
        .join(owner_counts, "account_id", "left")
        .fillna({"owners": 1})
    )
    return daily_totals.select(
        *ACCOUNT_DAY_KEYS, "district_id", *_daily_measures("owners")
    )


def _aggregate_daily_totals(transactions: DataFrame, *group_columns: str) -> DataFrame:
    valid_df = transactions.filter(
        "account_id IS NOT NULL AND transaction_date IS NOT NULL"
    )
    return (
        valid_df.withColumnRenamed("transaction_date", "accounting_date")
        .groupBy(*ACCOUNT_DAY_KEYS, *group_columns)
        .agg(*_daily_aggregations())
    )


@built_once
def _daily_aggregations() -> list[Column]:
    """Return the daily aggregate expressions. Only withdrawals are negated.

    Postings have no timestamp, so the closing balance comes from the highest transaction ID.
    """
    is_withdrawal = F.col("transaction_type") == TransactionType.WITHDRAWAL.label
    turnover, net_movement = exact_sum_and_net("transaction_amount", is_withdrawal)
    return [
        F.count("*").alias("postings"),
        F.max_by("account_balance_after_transaction", "transaction_id").alias(
            "closing_balance"
        ),
        turnover.alias("turnover"),
        net_movement.alias("movement"),
    ]


@built_once
def _daily_measures(copies: str | None) -> list[Column]:
    """Return the daily output measures, multiplying the count and sums by the ``copies`` column if given."""
    multiplier = F.col(copies) if copies else None
    return [
        (F.col("postings") * (multiplier if copies else 1)).alias(
            "number_of_transactions"
        ),
        F.col("closing_balance"),
        round_sum("turnover", multiplier).alias("absolute_transaction_value"),
        round_sum("movement", multiplier).alias("net_transaction_value"),
    ]
