"""Forecast each account's monthly withdrawals.

Monthly outflow is stable with rare large spikes, so the median of recent months, which minimises
absolute error, outperforms both the mean and the previous month's value. The lookback window is selected
by backtesting on the months before the forecast month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import sum_or_zero
from ledgerhouse.functions.dates import MIN_DATE, calendar_months_between
from ledgerhouse.functions.money import from_cents
from ledgerhouse.models.ledger import postings
from ledgerhouse.sources.scratch import materialize

# Candidate lookback windows, in months. Ties go to the one listed first.
WINDOWS = (12, 6, 24, 3)
BACKTEST_MONTHS = 3


def forecast_outflow(
    transactions: DataFrame,
    windows: Sequence[int] = WINDOWS,
    backtest_months: int = BACKTEST_MONTHS,
) -> DataFrame:
    """Return actual and forecast withdrawals in the ledger's latest month for accounts with earlier activity."""
    outflow = sum_or_zero("cents", where="is_withdrawal").alias("outflow")
    monthly = materialize(
        postings(transactions, "amount").groupBy("account_id", "month").agg(outflow)
    )
    latest_month = F.lit(monthly.select(F.max("month")).first()[0] or MIN_DATE)
    with_lag = monthly.withColumn(
        "back", calendar_months_between("month", latest_month)
    )
    series_df = materialize(
        _build_outflow_series(with_lag, max(windows) + backtest_months)
    )
    window = _select_best_window(series_df, windows, backtest_months)
    return series_df.select(
        "account_id",
        latest_month.alias("month"),
        from_cents(F.get("series", 0)).alias("actual"),
        from_cents(_median_forecast(F.lit(0), F.lit(window))).alias("forecast"),
    )


def _build_outflow_series(monthly: DataFrame, max_lag: int) -> DataFrame:
    """Build each account's ``series`` of outflows, indexed by lag in months, back to its first month or ``max_lag``."""
    lag = F.col("back")
    outflow_by_lag = F.map_from_entries(
        F.collect_list(F.when(lag <= max_lag, F.struct(lag, "outflow")))
    )
    offsets = F.sequence(F.lit(0), F.least("age", F.lit(max_lag)))
    series = F.transform(
        offsets, lambda offset: F.coalesce(F.try_element_at("recent", offset), F.lit(0))
    )
    return (
        monthly.groupBy("account_id")
        .agg(F.max(lag).alias("age"), outflow_by_lag.alias("recent"))
        .filter("age > 0")
        .select("account_id", series.alias("series"))
    )


def _select_best_window(
    series_df: DataFrame, windows: Sequence[int], backtest_months: int
) -> int:
    """Return the window with the lowest total absolute error over the backtest months."""
    lag = F.col("back")
    abs_error = F.abs(F.get("series", lag) - _median_forecast(lag, F.col("window")))
    error_by_window = dict(
        series_df.withColumn(
            "back", F.explode(F.sequence(F.lit(1), F.lit(backtest_months)))
        )
        .withColumn("window", F.explode(F.lit(list(windows))))
        .groupBy("window")
        .agg(sum_or_zero(abs_error))
        .collect()
    )
    return min(windows, key=lambda window: error_by_window.get(window, 0))


def _median_forecast(lag: Column, window: Column) -> Column:
    """Return the median of the ``window`` months before the one at ``lag``, or 0 if negative or there is no history."""
    sorted_outflows = F.sort_array(F.slice("series", lag + 2, window))
    lower, upper = (
        F.get(sorted_outflows, F.shiftright(F.size(sorted_outflows) - offset, 1))
        for offset in (1, 0)
    )
    return F.greatest((lower + upper) / 2, F.lit(0))
