"""Reports on client holdings and spending."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.codes import DISPONENT, OWNER, UNKNOWN, Purpose
from ledgerhouse.functions.columns import alias_columns, is_one_of, sum_or_zero, sums
from ledgerhouse.functions.dates import age_in_years
from ledgerhouse.functions.money import to_cents, convert_cents_to_amounts
from ledgerhouse.models.ledger import Ledger, last_known_balance, postings
from ledgerhouse.operators.joins import lookup
from ledgerhouse.operators.reshape import union_all
from ledgerhouse.sources.scratch import materialize

# Purpose codes reported as separate columns.
SPENDING_PURPOSES = {
    "household": Purpose.HOUSEHOLD,
    "insurance": Purpose.INSURANCE,
    "loan_payment": Purpose.LOAN_PAYMENT,
}

_ACCOUNT_TOTAL_COLUMNS = ("loans", "bad_loans", "standing_order_total", "total_balance")


def client_overview(ledger: Ledger) -> DataFrame:
    """Return one summary row per client. Measures are aggregated per account first to avoid join fan-out."""
    role = F.col("type")
    account_roles = (
        ledger.dispositions.filter(
            F.isnotnull("account_id") & role.isin(OWNER, DISPONENT)
        )
        .groupBy("client_id", "account_id")
        .agg(
            F.max((role == OWNER).cast("int")).alias("owned_accounts"),
            F.max((role == DISPONENT).cast("int")).alias("signing_accounts"),
        )
    )
    owned_totals = _account_totals(ledger).withColumn("owned_accounts", F.lit(1))
    holdings = lookup(account_roles, owned_totals, ["account_id", "owned_accounts"])
    cards = ledger.cards.groupBy("disposition_id").agg(F.count("*").alias("cards"))
    clients = ledger.raw.loads("src_clients").select(
        "client_id", F.lit(True).alias("is_client")
    )
    overview = (
        union_all(
            [
                clients,
                holdings,
                cards.join(ledger.dispositions, "disposition_id").select(
                    "client_id", "cards"
                ),
            ]
        )
        .groupBy("client_id")
        .agg(
            *sums(
                "owned_accounts", "signing_accounts", "cards", *_ACCOUNT_TOTAL_COLUMNS
            ),
            F.max("last_transaction_date").alias("last_transaction_date"),
            F.max("is_client").alias("is_client"),
        )
    )
    return convert_cents_to_amounts(
        overview.filter("is_client").drop("is_client"),
        "standing_order_total",
        "total_balance",
    )


def segment_spending(transactions: DataFrame, owners: DataFrame) -> DataFrame:
    """Sum withdrawals per purpose by the owner's sex and age on the transaction date; ``all`` marks subtotals."""
    purpose_filters = {
        name: F.col("k_symbol") == code for name, code in SPENDING_PURPOSES.items()
    }
    purpose_filters["other"] = ~is_one_of("k_symbol", SPENDING_PURPOSES.values())
    spending_aggs = {
        name: sum_or_zero("cents", where=condition)
        for name, condition in purpose_filters.items()
    }
    segment_cols = ["sex", "age_band"]
    spending_cube = (
        postings(transactions, "amount")
        .filter("is_withdrawal")
        .join(
            materialize(owners.select("account_id", "sex", "date_of_birth")),
            "account_id",
            "left",
        )
        .withColumn("age", age_in_years("date_of_birth", "transaction_date"))
        .withColumn("age_band", _age_band(F.col("age")))
        .groupBy(segment_cols)
        .agg(F.count("*").alias("withdrawals"), *alias_columns(spending_aggs))
        .fillna(UNKNOWN, segment_cols)
        .cube(*segment_cols)
        .agg(*sums("withdrawals", *spending_aggs))
    )
    return convert_cents_to_amounts(
        spending_cube.fillna("all", segment_cols), *spending_aggs
    )


def _age_band(age: Column) -> Column:
    return (
        F.when(age < 25, "under 25")
        .when(age < 45, "25-44")
        .when(age < 65, "45-64")
        .when(age >= 65, "65+")
    )


def _account_totals(ledger: Ledger) -> DataFrame:
    date_col = "last_transaction_date"
    balances = (
        postings(ledger.transactions)
        .groupBy("account_id")
        .agg(
            last_known_balance().alias("balance"),
            F.max("transaction_date").alias(date_col),
        )
        .withColumn("total_balance", to_cents("balance"))
    )
    loans = ledger.loans.selectExpr(
        "account_id", "1 AS loans", "int(is_bad) AS bad_loans"
    )
    orders = ledger.orders.select(
        "account_id", to_cents("amount").alias("standing_order_total")
    )
    combined = union_all([balances, loans, orders])
    return combined.groupBy("account_id").agg(
        *sums(*_ACCOUNT_TOTAL_COLUMNS), F.max(date_col).alias(date_col)
    )
