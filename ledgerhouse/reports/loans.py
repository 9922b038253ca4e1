"""Loan portfolio reports: status history, credit risk, repayments and borrower affordability.

``snapshots`` holds the raw loans, one row per loan and load. ``load_dates`` lists the load dates in ascending order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.codes import LoanStatus, Purpose, code_or_unknown
from ledgerhouse.functions.columns import alias_columns, sum_or_zero, sums
from ledgerhouse.functions.dates import MIN_DATE, calendar_months_between
from ledgerhouse.functions.money import (
    from_cents,
    integer_divide,
    to_cents,
    convert_cents_to_amounts,
)
from ledgerhouse.models.ledger import enrich_loans, flow_totals, postings
from ledgerhouse.operators.history import find_version_starts
from ledgerhouse.operators.joins import aggregate_days_around_anchors, lookup
from ledgerhouse.operators.ordered import (
    position_by_day,
    with_running_total,
    with_blocks,
)
from ledgerhouse.operators.periods import explode_months
from ledgerhouse.sources.scratch import materialize


def month_end_book(snapshots: DataFrame, load_dates: Sequence[date]) -> DataFrame:
    """Return the loan count and amount granted by status, as of each month end.

    Each snapshot adds a positive delta on its load date and a negative delta on the loan's next load date.
    Taking a running total of the deltas avoids exploding individual loans into months.
    """
    status_window = Window.partitionBy("status").orderBy("moved")
    last_load_date = F.lit(max(load_dates, default=MIN_DATE))
    status_totals = (
        enrich_loans(snapshots)
        .withColumn("status", code_or_unknown("status", LoanStatus))
        .withColumn(
            "next_load",
            F.lead("load_date").over(
                Window.partitionBy("loan_id").orderBy("load_date")
            ),
        )
        .selectExpr(
            "status", "cents", "stack(2, load_date, 1, next_load, -1) AS (day, sign)"
        )
        .filter("day IS NOT NULL")
        .groupBy("status", F.trunc("day", "month").alias("moved"))
        .agg(
            F.sum("sign").alias("loans"),
            sum_or_zero(F.col("sign") * F.col("cents")).alias("cents"),
        )
        .select(
            "status",
            "moved",
            F.sum("loans").over(status_window).alias("loans"),
            from_cents(F.sum("cents").over(status_window)).alias("amount_granted"),
            F.coalesce(
                F.date_sub(F.lead("moved").over(status_window), 1), last_load_date
            ).alias("still_until"),
        )
        .filter("loans > 0")
    )
    monthly_totals = explode_months(status_totals, "moved", "still_until", "month")
    return monthly_totals.select(
        F.last_day("month").alias("month_end"), "status", "loans", "amount_granted"
    )


def status_transitions(snapshots: DataFrame) -> DataFrame:
    """Count transitions per year and status pair, with the mean number of days spent in the previous status."""
    loan_window = Window.partitionBy("loan_id").orderBy("valid_from")
    from_status_total = F.sum("transitions").over(
        Window.partitionBy("year", "from_status")
    )
    return (
        find_version_starts(
            snapshots.withColumn("status", code_or_unknown("status", LoanStatus)),
            "loan_id",
            ["status"],
        )
        .select(
            F.year("valid_from").alias("year"),
            F.lag("status").over(loan_window).alias("from_status"),
            F.col("status").alias("to_status"),
            F.datediff("valid_from", F.lag("valid_from").over(loan_window)).alias(
                "days_before"
            ),
        )
        .filter("from_status IS NOT NULL")
        .groupBy("year", "from_status", "to_status")
        .agg(
            F.count("*").alias("transitions"),
            F.avg("days_before").alias("mean_days_before"),
        )
        .withColumn("share", F.col("transitions") / from_status_total)
    )


def vintage_curves(
    snapshots: DataFrame,
    load_dates: Sequence[date],
    ages_in_months: Sequence[int] = (3, 6, 12, 24, 36),
) -> DataFrame:
    """Return the cumulative bad rate per quarterly vintage, at each loan age that falls within the load date range."""
    observation_date = F.last_day(F.add_months("granted", F.col("age_months")))
    return (
        enrich_loans(snapshots)
        .groupBy("loan_id")
        .agg(
            F.max_by("date_granted", "load_date").alias("granted"),
            F.min(F.when(F.col("is_bad"), F.col("load_date"))).alias("turned_bad"),
        )
        .withColumn("age_months", F.explode(F.lit(list(ages_in_months))))
        .filter(
            observation_date.between(
                min(load_dates, default=MIN_DATE), max(load_dates, default=MIN_DATE)
            )
        )
        .groupBy(F.trunc("granted", "quarter").alias("vintage"), "age_months")
        .agg(
            F.count("*").alias("loans"),
            F.count_if(F.col("turned_bad") <= observation_date).alias("bad_loans"),
        )
        .withColumn("bad_rate", F.col("bad_loans") / F.col("loans"))
    )


def risk_by_district(
    loans: DataFrame, owners: DataFrame, districts: DataFrame
) -> DataFrame:
    """Aggregate lending and bad debt by the borrower's home district, and add the district's unemployment rate."""
    measures = {
        "loans": F.count("*"),
        "amount_granted": from_cents(sum_or_zero("cents")),
        "bad_loans": F.count_if("is_bad"),
        "bad_amount": from_cents(sum_or_zero("cents", where="is_bad")),
        "bad_rate": F.count_if("is_bad") / F.count("*"),
    }
    return (
        loans.filter("has_status")
        .join(owners, "account_id", "left")
        .groupBy("district_id")
        .agg(*alias_columns(measures))
        .join(districts, "district_id", "left")
        .select("district_id", "district_name", "unemployment_rate_96", *measures)
    )


def repayment_schedule(
    loans: DataFrame, transactions: DataFrame, as_of_date: date
) -> DataFrame:
    """Return the instalments due by ``as_of_date``, allocating each account's loan payments oldest first (FIFO)."""
    elapsed_month_ends = (
        calendar_months_between("date_granted", F.lit(as_of_date + timedelta(days=1)))
        - 1
    )
    loan_terms = materialize(
        loans.filter(
            "account_id IS NOT NULL AND date_granted IS NOT NULL AND payments > 0 AND duration > 0"
        )
        .withColumn("due", F.least("duration", elapsed_month_ends).cast("int"))
        .select("loan_id", "account_id", "date_granted", "payments", "due")
    )
    instalments = (
        loan_terms.filter("due > 0")
        .selectExpr("*", "explode(sequence(1, due)) AS instalment")
        .withColumn(
            "due_date", F.last_day(F.add_months("date_granted", F.col("instalment")))
        )
    )
    order_by = ["due_date", "loan_id"]
    instalments_with_blocks = with_blocks(
        instalments, position_by_day(*order_by), ["account_id"]
    )
    cumulative_due = with_running_total(
        instalments_with_blocks, to_cents("payments"), ["account_id"], order_by, "owed"
    )
    daily_payments = (
        postings(transactions)
        .filter(F.col("k_symbol") == Purpose.LOAN_PAYMENT)
        .filter("is_withdrawal AND amount > 0")
        .groupBy("account_id", F.col("transaction_date").alias("paid_date"))
        .agg(F.sum("cents").alias("paid"))
    )
    return _with_paid_date(cumulative_due, daily_payments).selectExpr(
        "loan_id",
        "instalment",
        "due_date",
        "payments AS amount_due",
        "paid_date",
        "if(paid_date < due_date, 0, datediff(paid_date, due_date)) AS days_late",
    )


def affordability(
    loans: DataFrame, transactions: DataFrame, lookback_months: int = 6
) -> DataFrame:
    """Summarize each borrower's account activity over the ``lookback_months`` 30-day months before the grant date."""
    keys = ["account_id", "date_granted"]
    sum_columns = ["transactions", "sanctions", "credits", "withdrawals"]
    valid_loans = loans.dropna(subset=keys)
    daily_totals = aggregate_days_around_anchors(
        postings(transactions),
        "transaction_date",
        valid_loans,
        "date_granted",
        key="account_id",
        span=range(-30 * lookback_months, 0),
        totals=[
            *flow_totals(),
            F.count_if(F.col("k_symbol") == Purpose.SANCTION).alias("sanctions"),
            F.min("balance").alias("lowest"),
            F.max_by(
                "balance", F.when(F.isnotnull("balance"), F.col("trans_id"))
            ).alias("closing"),
        ],
    )
    totals = daily_totals.groupBy(keys).agg(
        *sums(*sum_columns),
        F.min("lowest").alias("lowest_balance"),
        F.max_by(
            "closing", F.when(F.isnotnull("closing"), F.col("transaction_date"))
        ).alias("last_balance"),
    )
    metrics = convert_cents_to_amounts(
        lookup(valid_loans, totals, keys).fillna(0, sum_columns),
        "credits",
        "withdrawals",
    )
    burden = F.when(
        F.col("credits") > 0, lookback_months * F.col("payments") / F.col("credits")
    ).alias("payment_burden")
    return metrics.select(
        "loan_id",
        "date_granted",
        *sum_columns,
        "lowest_balance",
        "last_balance",
        burden,
    )


def _with_paid_date(cumulative_due: DataFrame, daily_payments: DataFrame) -> DataFrame:
    """Add ``paid_date``, the first date on which the account's cumulative payments reach the ``owed`` column.

    This is a binned range join. Each payment date covers a range of the account's running total. The total is
    split into equal-width bins, about one per payment date, so an instalment is only compared with the ranges
    that overlap its bin.
    """
    account_window = Window.partitionBy("account_id")
    date_window = account_window.orderBy("paid_date")
    payment_ranges = materialize(
        daily_payments.select(
            "account_id",
            "paid_date",
            F.zeroifnull(
                F.sum("paid").over(
                    date_window.rowsBetween(Window.unboundedPreceding, -1)
                )
                + 1
            ).alias("low"),
            F.sum("paid").over(date_window).alias("high"),
            (F.floor(F.avg("paid").over(account_window)) + 1).alias("width"),
        )
    )
    exploded_bins = F.expr("explode(sequence(low DIV width, high DIV width)) AS slice")
    binned_ranges = payment_ranges.select(
        F.col("account_id").alias("payer"), "paid_date", "low", "high", exploded_bins
    )
    bin_widths = payment_ranges.filter("low = 0").select("account_id", "width")
    condition = F.expr("account_id = payer AND owed BETWEEN low AND high") & (
        integer_divide("owed", "width") == F.col("slice")
    )
    return cumulative_due.join(bin_widths, "account_id", "left").join(
        binned_ranges, condition, "left"
    )
