"""Reconcile the balances reported by the source with its transaction amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import sum_or_zero
from ledgerhouse.functions.money import from_cents, integer_divide, to_cents
from ledgerhouse.models.ledger import postings, with_traits
from ledgerhouse.operators.ordered import (
    position_by_day,
    with_running_total,
    with_blocks,
    with_previous_value,
)
from ledgerhouse.sources.scratch import materialize


def formulaic_closing_balances(transactions: DataFrame) -> DataFrame:
    """Compute each daily balance as the running total of signed amounts, and compare it with the reported one."""
    return (
        postings(transactions)
        .groupBy("account_id", F.col("transaction_date").alias("accounting_date"))
        .agg(
            sum_or_zero("signed_cents").alias("net"),
            F.max_by("balance", "trans_id").alias("reported_balance"),
        )
        .withColumn(
            "computed",
            F.sum("net").over(
                Window.partitionBy("account_id").orderBy("accounting_date")
            ),
        )
        .select(
            "account_id",
            "accounting_date",
            from_cents("net").alias("net_value"),
            from_cents("computed").alias("computed_balance"),
            "reported_balance",
            from_cents(to_cents("reported_balance") - F.col("computed")).alias(
                "difference"
            ),
        )
    )


def find_continuity_breaks(
    transactions: DataFrame, loads: DataFrame | None = None
) -> DataFrame:
    """Return transactions whose balance differs from the previous balance plus their signed amount.

    Passing ``loads``, the raw rows before deduplication, makes it cheaper to detect skewed accounts.
    """
    order_by = ["transaction_date", "trans_id"]
    skew_source = None if loads is None else with_traits(loads)
    df = postings(transactions, "amount", "balance").select(
        "account_id", *order_by, "balance", "signed_cents"
    )
    blocked = with_blocks(df, position_by_day(*order_by), ["account_id"], skew_source)
    expected = to_cents("previous.balance") + F.col("signed_cents")
    gap = to_cents("balance") - expected
    breaks = with_previous_value(
        blocked,
        F.struct("trans_id", "balance"),
        ["account_id"],
        order_by,
        "previous",
        keep=gap != 0,
    )
    return breaks.select(
        "trans_id",
        "account_id",
        "transaction_date",
        F.col("previous.trans_id").alias("previous_trans_id"),
        "balance",
        from_cents(expected).alias("expected_balance"),
        from_cents(gap).alias("gap"),
    )


def chained_closing_balances(transactions: DataFrame) -> DataFrame:
    """Infer each daily closing balance as the only value that more postings end at than start from.

    If there is no unique such value, fall back to the balance of the highest transaction id. Only aggregations
    are used, so a day of any size is distributed across the cluster.
    """
    is_end = F.col("arrivals") > 0
    return (
        postings(transactions, "amount", "balance")
        .selectExpr(
            "account_id",
            "transaction_date AS accounting_date",
            "trans_id",
            "balance",
            "posexplode(array(balance_cents - signed_cents, balance_cents)) AS (side, value)",
        )
        .withColumn("arrivals", 2 * F.col("side") - 1)
        .groupBy("account_id", "accounting_date", "value")
        .agg(
            F.count_if(is_end).alias("transactions"),
            F.sum("arrivals").alias("arrivals"),
            F.max("trans_id").alias("highest_id"),
            F.max_by("balance", "trans_id").alias("balance"),
        )
        .filter("transactions > 0")
        .groupBy("account_id", "accounting_date")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.max_by("balance", "highest_id").alias("highest_id_balance"),
            F.when(
                F.count_if(is_end) == 1, from_cents(F.max_by("value", "arrivals"))
            ).alias("chain_end"),
        )
        .selectExpr(
            "* EXCEPT (chain_end)",
            "coalesce(chain_end, highest_id_balance) AS closing_balance",
            "if(chain_end IS NULL, 'highest_id', 'chain') AS method",
        )
    )


def monetary_unit_sample(
    transactions: DataFrame, first_point: int = 500_000, interval: int = 1_000_000
) -> DataFrame:
    """Select the transactions at which the running total of positive amounts, in id order, reaches a sampling point."""
    if not 0 < first_point <= interval:
        raise ValueError("The first sampling point must lie within the first interval")

    def count_points_up_to(cents: Column) -> Column:
        return integer_divide(
            cents + (interval - first_point) * 100, F.lit(interval * 100)
        )

    amounts = materialize(
        transactions.filter("amount > 0").select("trans_id", "account_id", "amount")
    )
    blocked = with_blocks(amounts, "trans_id")
    running_total = F.col("reached")
    hits = (
        count_points_up_to(running_total)
        - count_points_up_to(running_total - to_cents("amount"))
    ).cast("bigint")
    return (
        with_running_total(blocked, to_cents("amount"), [], ["trans_id"], "reached")
        .select(
            *amounts.columns,
            from_cents(running_total).alias("cumulative_amount"),
            hits.alias("hits"),
        )
        .filter("hits > 0")
    )
