"""Account activity reports: turnover, dormancy, cohorts, outliers and the effect of issuing a card."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.codes import Operation, Purpose
from ledgerhouse.functions.columns import alias_columns, is_one_of, sum_or_zero
from ledgerhouse.functions.dates import calendar_months_between
from ledgerhouse.functions.money import from_cents, integer_divide, to_cents
from ledgerhouse.models.ledger import flow_totals, last_known_balance, postings
from ledgerhouse.operators.joins import aggregate_days_around_anchors, lookup
from ledgerhouse.operators.periods import trailing_sum
from ledgerhouse.sources.scratch import materialize

# Purpose codes of bank-initiated postings.
FEES = (Purpose.STATEMENT_FEE, Purpose.SANCTION)
BANK_INITIATED = (*FEES, Purpose.INTEREST)


def rolling_turnover(
    transactions: DataFrame, window_sizes: Sequence[int] = (30, 90)
) -> DataFrame:
    """Compute rolling N-day transaction counts, credits and withdrawals for each day an account had activity."""
    rolling_cols = {}
    for days in window_sizes:
        rolling_cols[f"transactions_{days}d"] = trailing_sum(
            "transactions", "account_id", "day", range(days)
        )
        for name in ("credits", "withdrawals"):
            rolling_cols[f"{name}_{days}d"] = from_cents(
                trailing_sum(name, "account_id", "day", range(days))
            )
    return (
        postings(transactions)
        .groupBy("account_id", F.unix_date("transaction_date").alias("day"))
        .agg(*flow_totals())
        .select(
            "account_id",
            F.date_from_unix_date("day").alias("accounting_date"),
            *alias_columns(rolling_cols),
        )
    )


def dormant_accounts(
    accounts: DataFrame, transactions: DataFrame, idle_days: int = 180
) -> DataFrame:
    """Return accounts with no client-initiated activity for at least ``idle_days`` as of the ledger's last date."""
    is_client_initiated = ~is_one_of("k_symbol", BANK_INITIATED)
    account_activity = materialize(
        postings(transactions)
        .groupBy("account_id")
        .agg(
            F.max("transaction_date").alias("last_posting"),
            F.max(F.when(is_client_initiated, F.col("transaction_date"))).alias(
                "last_activity"
            ),
            last_known_balance().alias("last_balance"),
        )
    )
    report_date = account_activity.select(F.max("last_posting")).scalar()
    return (
        accounts.join(account_activity, "account_id", "left")
        .withColumn(
            "idle_days",
            F.datediff(report_date, F.coalesce("last_activity", "date_created")),
        )
        .filter(F.col("idle_days") >= idle_days)
        .select(
            "account_id", "district_id", "last_activity", "idle_days", "last_balance"
        )
    )


def cohort_activity(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute the share of active accounts in each opening-month cohort, by months since opening."""
    cohorts = accounts.select(
        "account_id", F.trunc("date_created", "month").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_accounts")
    )
    return (
        postings(transactions)
        .select("account_id", "month")
        .distinct()
        .join(cohorts, "account_id")
        .filter("month >= cohort_month")
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(F.count("*").alias("active_accounts"))
        .join(cohort_sizes, "cohort_month")
        .select("cohort_month", "months_since", "cohort_accounts", "active_accounts")
        .withColumn("active_share", F.col("active_accounts") / F.col("cohort_accounts"))
    )


def unusual_withdrawals(
    transactions: DataFrame,
    factor: int = 10,
    min_history: int = 10,
    history_days: int = 365,
) -> DataFrame:
    """Return withdrawals above ``factor`` times the account's mean withdrawal over the preceding ``history_days``.

    The threshold is computed from daily aggregates. Only days whose largest withdrawal exceeds it are joined back
    to the individual withdrawals.
    """
    filtered = postings(transactions).filter("is_withdrawal AND amount > 0")
    withdrawals = materialize(
        filtered.select("trans_id", "account_id", "transaction_date", "amount")
    )
    with_cents = withdrawals.withColumns(
        {"day": F.unix_date("transaction_date"), "cents": to_cents("amount")}
    )
    window_args = ("account_id", "day", range(1, history_days + 1))
    count = F.col("prior_withdrawals")
    total = F.col("prior_total")
    outlier_days = materialize(
        with_cents.groupBy("account_id", "day")
        .agg(
            F.count("*").alias("count"),
            F.sum("cents").alias("total"),
            F.max("cents").alias("largest"),
        )
        .withColumn("prior_withdrawals", trailing_sum("count", *window_args))
        .withColumn("prior_total", trailing_sum("total", *window_args))
        .withColumn(
            "usual_limit",
            F.when(count >= max(min_history, 1), integer_divide(total * factor, count)),
        )
        .filter("largest > usual_limit")
    )
    return (
        with_cents.join(outlier_days, ["account_id", "day"])
        .filter("cents > usual_limit")
        .select(
            *withdrawals.columns, count, (from_cents(total) / count).alias("prior_mean")
        )
    )


def card_issue_effect(
    cards: DataFrame, dispositions: DataFrame, transactions: DataFrame, days: int = 90
) -> DataFrame:
    """Sum cash and card withdrawals on each card's account for the ``days`` before and starting on its issue date."""
    issue_key = ["account_id", "date_of_issue"]
    issued_cards = materialize(
        lookup(cards, dispositions, "disposition_id", "inner")
        .dropna(subset=issue_key)
        .selectExpr(
            "credit_card_id AS card_id",
            "account_id",
            "credit_card_type",
            "date_of_issue",
        )
    )
    is_card = F.col("operation") == Operation.CARD_WITHDRAWAL
    is_cash = (F.col("operation") == Operation.CASH_WITHDRAWAL) & ~is_one_of(
        "k_symbol", FEES
    )
    channel_aggs = {
        "cash": sum_or_zero("cents", where=~is_card),
        "card": sum_or_zero("cents", where=is_card),
    }
    daily_totals = aggregate_days_around_anchors(
        postings(transactions, "amount").filter(is_card | is_cash),
        "transaction_date",
        issued_cards,
        "date_of_issue",
        key="account_id",
        span=range(-days, days),
        totals=alias_columns(channel_aggs),
    )
    is_before = F.col("days_apart") < 0
    metrics = {
        f"{channel}_{period}": from_cents(sum_or_zero(channel, where=in_period))
        for channel in channel_aggs
        for period, in_period in (("before", is_before), ("after", ~is_before))
    }
    issue_totals = daily_totals.groupBy(issue_key).agg(*alias_columns(metrics))
    return (
        lookup(issued_cards, issue_totals, issue_key)
        .select(*issued_cards.columns, *metrics)
        .fillna(0.0, list(metrics))
    )
