"""Reconciliation of row counts and amounts between the raw transactions and the published fact tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import alias_columns, sum_or_zero
from ledgerhouse.functions.money import from_cents, to_cents
from ledgerhouse.models import staging
from ledgerhouse.models.marts import filter_owner_dispositions
from ledgerhouse.operators.joins import lookup
from ledgerhouse.operators.reshape import union_all
from ledgerhouse.sources.scratch import materialize
from ledgerhouse.sources.warehouse import RawTables

ITEMS = ("raw", "superseded", "owner_repeats", "fact", "left_out", "daily")


class ReconciliationError(ValueError):
    """Raised when the fact tables have extra or missing rows that the build does not account for."""


def reconcile_transactions(
    raw: RawTables, fact: DataFrame, daily_fact: DataFrame
) -> DataFrame:
    """Return the ``row_count`` and ``amount`` of six reconciliation items per month (null for invalid dates).

    Row counts must satisfy ``raw - superseded + owner_repeats = fact`` and ``fact - left_out = daily``.
    ``owner_repeats`` are the duplicates added for each owner of an account beyond the first, ``left_out`` rows have
    no account or no date, and ``daily`` is the number of transactions counted in the daily fact table. If either
    check fails, raises ``ReconciliationError`` listing the affected months.
    """
    loads = staging.decode(raw.loads("src_transactions"), "stg_transactions")
    owner_counts = (
        filter_owner_dispositions(staging.staged(raw, "stg_dispositions"))
        .groupBy("account_id")
        .count()
    )
    staged_transactions = lookup(
        staging.staged(raw, "stg_transactions"),
        owner_counts.filter("count > 1"),
        "account_id",
    )
    is_excluded = F.isnull("account_id") | F.isnull("transaction_date")
    daily_by_month = daily_fact.groupBy(
        F.trunc("accounting_date", "month").alias("month"), F.lit("daily").alias("item")
    )
    daily_aggs = {
        "rows": F.sum("number_of_transactions"),
        "cents": F.sum(to_cents("absolute_transaction_value")),
    }
    entries = [
        _entries(loads, raw=F.lit(1), superseded=F.lit(1)),
        _entries(
            staged_transactions, superseded=F.lit(-1), owner_repeats=F.col("count") - 1
        ),
        _entries(fact, fact=F.lit(1), left_out=is_excluded.cast("int")),
        daily_by_month.agg(*alias_columns(daily_aggs)),
    ]
    totals = materialize(
        union_all(entries).groupBy("month").agg(*map(_item_totals, ITEMS))
    )

    row_counts = {item: F.col(item)["row_count"] for item in ITEMS}
    fact_mismatch = (
        row_counts["raw"] - row_counts["superseded"] + row_counts["owner_repeats"]
        != row_counts["fact"]
    )
    daily_mismatch = row_counts["fact"] - row_counts["left_out"] != row_counts["daily"]
    label = F.coalesce(
        F.date_format("month", "yyyy-MM"), F.lit("the month of invalid dates")
    )
    if unreconciled := sorted(
        month
        for (month,) in totals.filter(fact_mismatch | daily_mismatch)
        .select(label)
        .collect()
    ):
        raise ReconciliationError(
            f"The transaction facts do not reconcile in {', '.join(unreconciled)}"
        )
    return totals.select("month", F.inline(F.array(*ITEMS)))


def _entries(transactions: DataFrame, **weights: Column) -> DataFrame:
    """Aggregate monthly ``rows`` and ``cents`` per item in one pass, applying the item's weight to each transaction."""
    cents = to_cents("transaction_amount")
    totals = (
        alias_columns(
            {"item": F.lit(item), "rows": F.sum(w), "cents": F.sum(cents * w)}
        )
        for item, w in weights.items()
    )
    by_month = transactions.groupBy(F.trunc("transaction_date", "month").alias("month"))
    return by_month.agg(F.array(*map(F.struct, totals)).alias("entries")).select(
        "month", F.inline("entries")
    )


def _item_totals(item: str) -> Column:
    matches_item = F.col("item") == item
    count = sum_or_zero("rows", matches_item)
    cents = sum_or_zero("cents", matches_item)
    return F.struct(
        *alias_columns(
            {"item": F.lit(item), "row_count": count, "amount": from_cents(cents)}
        )
    ).alias(item)
