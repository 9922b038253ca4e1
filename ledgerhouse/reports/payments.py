"""Reports on transfers to and from other banks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import sum_or_zero, sums
from ledgerhouse.functions.dates import calendar_months_between
from ledgerhouse.functions.money import from_cents, to_cents, convert_cents_to_amounts
from ledgerhouse.models.ledger import postings
from ledgerhouse.operators.joins import lookup
from ledgerhouse.sources.scratch import materialize

# Composite key of a payment route: the payer's account, and the payee's bank and account.
_ROUTE_KEY = ["account_id", "bank", "account"]


def reconcile_standing_orders(orders: DataFrame, transactions: DataFrame) -> DataFrame:
    """Reconcile each standing order against the remittances with the same route key.

    Remittances are pre-aggregated by route and by amount to avoid join fan-out on routes with many orders
    and payments.
    """
    remittances = postings(transactions, "bank", "account").filter("is_remittance")
    payments = materialize(remittances.select(*_ROUTE_KEY, "transaction_date", "cents"))
    first_paid = F.min("transaction_date")
    last_paid = F.max("transaction_date")
    paid_month_count = F.count_distinct(F.trunc("transaction_date", "month"))
    route_totals = payments.groupBy(_ROUTE_KEY).agg(
        F.count("*").alias("payments"),
        from_cents(F.sum("cents")).alias("paid_total"),
        first_paid.alias("first_paid"),
        last_paid.alias("last_paid"),
        (calendar_months_between(first_paid, last_paid) + 1 - paid_month_count)
        .cast("int")
        .alias("missed_months"),
    )
    counts_by_amount = payments.groupBy(*_ROUTE_KEY, "cents").agg(
        F.count("*").alias("exact_payments")
    )
    total_columns = ["payments", "exact_payments", "paid_total"]
    return (
        lookup(
            lookup(_to_order_routes(orders), route_totals, _ROUTE_KEY),
            counts_by_amount,
            [*_ROUTE_KEY, "cents"],
        )
        .select("order_id", *total_columns, "first_paid", "last_paid", "missed_months")
        .fillna(0, total_columns)
    )


def recurring_payments(
    transactions: DataFrame, orders: DataFrame, min_months: int = 3
) -> DataFrame:
    """Find streaks of consecutive months in which an account paid the same amount to the same counterparty.

    The amount is null if it has more than 16 digits before the decimal point.
    """
    series_key = [*_ROUTE_KEY, "cents"]
    # Gaps and islands: subtracting the row number from the month gives the same value throughout a streak.
    streak_id = F.add_months(
        "month", -F.row_number().over(Window.partitionBy(series_key).orderBy("month"))
    )
    streaks = (
        postings(transactions)
        .filter("is_remittance AND has_partner AND amount > 0")
        .groupBy(*series_key, "month")
        .agg(F.count("*").alias("payments"))
        .withColumn("run", streak_id)
        .groupBy(*series_key, "run")
        .agg(
            (F.col("cents") / 100).try_cast("decimal(18, 2)").alias("amount"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").cast("int").alias("months"),
            *sums("payments"),
        )
        .filter(F.col("months") >= min_months)
        .drop("cents", "run")
    )
    order_routes = (
        _to_order_routes(orders)
        .select(_ROUTE_KEY)
        .distinct()
        .withColumn("has_order", F.lit(True))
    )
    return lookup(streaks, order_routes, _ROUTE_KEY).fillna(False, ["has_order"])


def interbank_settlement(transactions: DataFrame) -> DataFrame:
    """Return the daily and month-to-date net settlement position for each counterparty bank."""
    month_window = Window.partitionBy(
        "bank", F.trunc("settlement_date", "month")
    ).orderBy("settlement_date")
    positions = (
        transactions.dropna(subset=["amount", "transaction_date"])
        .filter("(is_collection OR is_remittance) AND bank <> ''")
        .groupBy("bank", F.col("transaction_date").alias("settlement_date"))
        .agg(
            F.count("*").alias("transfers"),
            sum_or_zero("cents", where="is_collection").alias("incoming"),
            sum_or_zero("cents", where="is_remittance").alias("outgoing"),
        )
        .withColumn("net_position", F.col("incoming") - F.col("outgoing"))
        .withColumn("month_to_date", F.sum("net_position").over(month_window))
    )
    return convert_cents_to_amounts(
        positions, "incoming", "outgoing", "net_position", "month_to_date"
    )


def _to_order_routes(orders: DataFrame) -> DataFrame:
    routes = orders.withColumnsRenamed({"bank_to": "bank", "account_to": "account"})
    return routes.withColumn("cents", to_cents("amount"))
