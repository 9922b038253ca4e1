"""Registry of streams, keyed by target table name."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from ledgerhouse.session import small_tasks
from ledgerhouse.sources.warehouse import Warehouse
from ledgerhouse.streaming import facts, landed, monitors
from ledgerhouse.streaming.feed import read_feed

# Maps each target table to its raw source table and the function that creates its stream writer.
_FEEDS = {
    facts.LIVE_FACT: ("src_transactions", facts.transaction_fact),
    facts.LIVE_BALANCES: ("src_transactions", facts.daily_balances),
    monitors.LOAN_EVENTS: ("src_loans", monitors.loan_status_changes),
    monitors.WEEKLY_VOLUME: ("src_transactions", monitors.weekly_volume),
    monitors.ALERTS: ("src_transactions", monitors.pass_through_alerts),
}

STREAMS = (landed.LIVE_TRANSACTIONS, *_FEEDS)


def start_stream(
    name: str,
    source_dir: str,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a stream. ``source_dir`` is a landing folder for ``live_transactions``, otherwise a feed.

    The query stops after processing all available data, unless a ``trigger_interval`` such as ``5 minutes`` is given.
    """
    if name == landed.LIVE_TRANSACTIONS:
        writer = landed.create_transactions_writer(source_dir, warehouse)
    else:
        source_table, create_writer = _FEEDS[name]
        writer = create_writer(
            read_feed(warehouse.spark, source_dir, source_table), warehouse
        )
    # A streaming query retains the session configuration it was started with.
    with small_tasks(warehouse.spark):
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()
