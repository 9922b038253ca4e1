"""Reports on account balances over time.

Transactions are aggregated to one row per account and day or month before any window function is applied,
so window partition size is bounded by the date range regardless of an account's transaction volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import sum_or_zero
from ledgerhouse.functions.money import from_cents, to_cents
from ledgerhouse.models.ledger import (
    closing_balances,
    flow_totals,
    last_known_balance,
    postings,
)
from ledgerhouse.operators.periods import explode_months
from ledgerhouse.sources.scratch import materialize


def monthly_statements(transactions: DataFrame) -> DataFrame:
    """Compute monthly totals from each account's first to last active month, forward-filling balances over gaps."""
    by_month = Window.partitionBy("account_id").orderBy("active_month")
    last_reported = F.last("reported", ignorenulls=True)
    active_months = (
        postings(transactions)
        .groupBy("account_id", F.col("month").alias("active_month"))
        .agg(
            *flow_totals(),
            sum_or_zero("cents").alias("total"),
            last_known_balance().alias("reported"),
        )
        .withColumns(
            {
                "other_value": F.expr("total - credits - withdrawals"),
                "opening": last_reported.over(
                    by_month.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "closing_balance": last_reported.over(by_month),
                "idle_until": F.coalesce(
                    F.date_sub(F.lead("active_month").over(by_month), 1), "active_month"
                ),
            }
        )
    )
    is_active = F.col("month") == F.col("active_month")
    amount_cols = ("credits", "withdrawals", "other_value")
    return explode_months(active_months, "active_month", "idle_until", "month").select(
        "account_id",
        "month",
        F.when(is_active, F.col("transactions")).otherwise(0).alias("transactions"),
        F.when(is_active, F.col("opening"))
        .otherwise(F.col("closing_balance"))
        .alias("opening_balance"),
        *(
            F.when(is_active, from_cents(name)).otherwise(0).alias(name)
            for name in amount_cols
        ),
        "closing_balance",
    )


def average_daily_balances(transactions: DataFrame) -> DataFrame:
    """Compute each account's average daily balance per month, up to the latest balance date across all accounts.

    Each balance is weighted by the number of days it was in effect, which avoids exploding to one row per day.
    """
    balances = materialize(closing_balances(transactions))
    report_date = balances.select(F.max("balance_date")).scalar()
    intervals = (
        balances.withColumn("cents", to_cents("balance"))
        .withColumn(
            "replaced",
            F.lead("balance_date").over(
                Window.partitionBy("account_id").orderBy("balance_date")
            ),
        )
        .withColumn("held_until", F.coalesce(F.date_sub("replaced", 1), report_date))
    )
    cents, days_held = F.col("cents"), F.col("held")
    return (
        explode_months(intervals, "balance_date", "held_until", "month")
        .selectExpr(
            "*",
            "datediff(least(held_until, last_day(month)), greatest(balance_date, month)) + 1 AS held",
        )
        .groupBy("account_id", "month")
        .agg(
            F.sum(days_held).cast("int").alias("days"),
            (from_cents(F.sum(cents * days_held)) / F.sum(days_held)).alias(
                "average_balance"
            ),
            from_cents(F.min(cents)).alias("lowest_balance"),
            sum_or_zero(days_held, where=cents < 0).cast("int").alias("overdrawn_days"),
        )
    )


def overdraft_episodes(transactions: DataFrame) -> DataFrame:
    """Return each run of consecutive negative closing balances, with its end date (null if still overdrawn)."""
    by_day = Window.partitionBy("account_id").orderBy("balance_date")
    is_non_negative = F.col("balance") >= 0
    # Gaps and islands: an episode and the day that ends it share the same count of prior non-negative balances.
    episode_id = F.count_if(is_non_negative).over(
        by_day.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        closing_balances(transactions)
        .withColumns({"episode": episode_id, "previous": F.lag("balance").over(by_day)})
        .filter("balance < 0 OR previous < 0")
        .groupBy("account_id", "episode")
        .agg(
            F.min("balance_date").alias("start_date"),
            F.max(F.when(is_non_negative, F.col("balance_date"))).alias("end_date"),
            F.min(F.struct("balance", "balance_date")).alias("lowest"),
        )
        .selectExpr(
            "account_id",
            "start_date",
            "end_date",
            "datediff(end_date, start_date) AS days_overdrawn",
            "lowest.balance AS lowest_balance",
            "lowest.balance_date AS lowest_date",
        )
    )
