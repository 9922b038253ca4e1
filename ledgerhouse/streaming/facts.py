"""Fact tables maintained from an out-of-order transaction feed with duplicates, late rows and corrections.

A row is applied only if it is newer than the stored one, so replaying a batch is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerhouse.ingest.replacing import get_newer_records
from ledgerhouse.models import marts, staging
from ledgerhouse.models.postings import CurrentPostings, to_postings
from ledgerhouse.sources.partitioning import by_id_range, by_month
from ledgerhouse.sources.schemas import LOAD_ORDER
from ledgerhouse.sources.tables import get_nullable_schema
from ledgerhouse.sources.warehouse import RawTables, Warehouse
from ledgerhouse.streaming.feed import create_warehouse_writer

LIVE_FACT = "live_fact_transaction"
LIVE_OWNERS = "live_owners"
LIVE_BALANCES = "live_daily_closing_balance"
LIVE_POSTINGS = "live_postings"

_ID = "transaction_id"


def snapshot_owners(warehouse: Warehouse, raw: RawTables) -> None:
    """Snapshot account owners for ``transaction_fact`` unless already stored. The snapshot survives restarts."""
    owners_table = warehouse.table(LIVE_OWNERS)
    if not owners_table.exists:
        owners_table.replace(
            marts.build_account_owners(
                staging.staged(raw, "stg_dispositions"), raw.current("src_clients")
            )
        )


def transaction_fact(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a writer that maintains ``LIVE_FACT``, using account owners as of the stream's first start."""
    snapshot_owners(warehouse, warehouse.raw())
    return create_warehouse_writer(
        staging.decode(feed, "stg_transactions", *LOAD_ORDER),
        _update_fact,
        warehouse,
        LIVE_FACT,
    )


def daily_balances(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a writer that maintains ``LIVE_BALANCES``, storing its state in ``LIVE_POSTINGS``."""
    return create_warehouse_writer(
        to_postings(feed), _update_balances, warehouse, LIVE_BALANCES
    )


def _update_fact(warehouse: Warehouse, batch: DataFrame, number: int) -> None:
    """Upsert all fact rows for each new or corrected transaction in the batch."""
    owners_df = warehouse.read(LIVE_OWNERS)
    schema = get_nullable_schema(marts.with_owners(batch, owners_df))
    fact_table = warehouse.table(LIVE_FACT).create(
        schema, by_id_range(warehouse.spark, _ID)
    )
    fact_table.upsert(
        marts.with_owners(get_newer_records(batch, fact_table, _ID), owners_df), [_ID]
    )


def _update_balances(warehouse: Warehouse, batch: DataFrame, number: int) -> None:
    """Recompute the old and new account-days of the batch's transactions, deleting any left without transactions."""
    postings = CurrentPostings(warehouse, LIVE_POSTINGS)
    balances_table = warehouse.table(LIVE_BALANCES)
    balances_table.create(
        get_nullable_schema(marts.compute_daily_balances(batch)),
        by_month("accounting_date"),
    )
    if postings.by_id.is_written:
        with postings.apply(batch) as affected:
            balances_table.upsert(
                marts.compute_daily_balances(affected.transactions),
                marts.ACCOUNT_DAY_KEYS,
                clear=affected.days,
            )
    else:
        with postings.restart(batch) as transactions_df:
            balances_table.upsert(
                marts.compute_daily_balances(transactions_df), marts.ACCOUNT_DAY_KEYS
            )
