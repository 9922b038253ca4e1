"""Report jobs over a data folder or a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.functions.dates import MIN_DATE
from ledgerhouse.models.ledger import Ledger
from ledgerhouse.reports import activity, balances, clients, districts, loans, payments
from ledgerhouse.sources.warehouse import RawTables


def monthly_account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's monthly statement totals, forward-filling balances through inactive months."""
    return balances.monthly_statements(Ledger.open(spark, data_dir).transactions)


def average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's average daily balance per month, the basis for interest and fees."""
    return balances.average_daily_balances(Ledger.open(spark, data_dir).transactions)


def overdraft_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every continuous period in which an account's daily closing balance was negative."""
    return balances.overdraft_episodes(Ledger.open(spark, data_dir).transactions)


def rolling_account_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's turnover over rolling 30-day and 90-day windows."""
    return activity.rolling_turnover(Ledger.open(spark, data_dir).transactions)


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List accounts with no client-initiated activity for at least 180 days, with their last balance."""
    ledger = Ledger.open(spark, data_dir)
    return activity.dormant_accounts(ledger.accounts, ledger.transactions)


def account_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the share of active accounts in each opening-month cohort over time."""
    ledger = Ledger.open(spark, data_dir)
    return activity.cohort_activity(ledger.accounts, ledger.transactions)


def unusual_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag withdrawals far above the account's mean withdrawal over the preceding year."""
    return activity.unusual_withdrawals(Ledger.open(spark, data_dir).transactions)


def card_issue_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cash and card withdrawals in the 90 days before and after each card was issued."""
    ledger = Ledger.open(spark, data_dir)
    return activity.card_issue_effect(
        ledger.cards, ledger.dispositions, ledger.transactions
    )


def client_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each client's accounts, cards, loans, standing orders and balance without double counting."""
    return clients.client_overview(Ledger.open(spark, data_dir))


def client_segment_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate withdrawals by purpose against the owner's sex and age, with subtotals and a grand total."""
    ledger = Ledger.open(spark, data_dir)
    return clients.segment_spending(ledger.transactions, ledger.owners)


def district_daily_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total deposits per branch district and day, carrying forward the balances of inactive accounts."""
    ledger = Ledger.open(spark, data_dir)
    return districts.daily_deposits(ledger.transactions, ledger.accounts)


def regional_cash_flow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly inflows and outflows by the owner's district, with region and bank subtotals."""
    ledger = Ledger.open(spark, data_dir)
    return districts.cash_flow_rollup(
        ledger.transactions, ledger.owners, ledger.districts
    )


def top_accounts_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten accounts with the highest turnover in each branch district and year."""
    ledger = Ledger.open(spark, data_dir)
    return districts.top_accounts(ledger.transactions, ledger.accounts)


def district_balance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of daily closing balances per branch district and year."""
    ledger = Ledger.open(spark, data_dir)
    return districts.balance_percentiles(ledger.transactions, ledger.accounts)


def district_indicator_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the districts' shares of overdrawn accounts with their unemployment, crime and average salary."""
    ledger = Ledger.open(spark, data_dir)
    return districts.indicator_correlation(
        ledger.transactions, ledger.owners, ledger.districts
    )


def standing_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile standing orders against actual remittances, showing missed months and amount mismatches."""
    ledger = Ledger.open(spark, data_dir)
    return payments.reconcile_standing_orders(ledger.orders, ledger.transactions)


def recurring_payment_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect monthly recurring remittances and flag whether a standing order covers them."""
    ledger = Ledger.open(spark, data_dir)
    return payments.recurring_payments(ledger.transactions, ledger.orders)


def interbank_daily_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net daily transfers per partner bank, with the month-to-date position."""
    return payments.interbank_settlement(Ledger.open(spark, data_dir).transactions)


def loan_book_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the point-in-time loan book by status as of every month end."""
    raw = RawTables.open(spark, data_dir)
    return loans.month_end_book(raw.snapshots("src_loans"), raw.load_dates("src_loans"))


def loan_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loan repayment status transitions and measure the time spent in the previous status."""
    return loans.status_transitions(
        RawTables.open(spark, data_dir).snapshots("src_loans")
    )


def loan_vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how quickly loans become delinquent, by origination quarter."""
    raw = RawTables.open(spark, data_dir)
    return loans.vintage_curves(raw.snapshots("src_loans"), raw.load_dates("src_loans"))


def loan_risk_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lending and bad debt by the borrower's home district, alongside local unemployment."""
    ledger = Ledger.open(spark, data_dir)
    return loans.risk_by_district(ledger.loans, ledger.owners, ledger.districts)


def loan_repayment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand loans into the instalments due to date and allocate the account's loan payments to them."""
    ledger = Ledger.open(spark, data_dir)
    last_load_date = max(ledger.raw.load_dates("src_loans"), default=MIN_DATE)
    return loans.repayment_schedule(ledger.loans, ledger.transactions, last_load_date)


def loan_affordability_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each borrower's account over the six months before loan origination, without look-ahead bias."""
    ledger = Ledger.open(spark, data_dir)
    return loans.affordability(ledger.loans, ledger.transactions)
