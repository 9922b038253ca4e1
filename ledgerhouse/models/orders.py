"""Standing order history. Orders arrive as full extracts, so an order missing from one is closed as deleted."""

from __future__ import annotations

from datetime import date

from ledgerhouse.models.catalog import get_pending_runs
from ledgerhouse.operators.history import (
    extend_history_from_full_extracts,
    build_history_from_full_extracts,
)
from ledgerhouse.sources.tables import Table
from ledgerhouse.sources.warehouse import RawTables

ORDER_TRACKED_COLUMNS = ("account_id", "bank_to", "account_to", "amount", "k_symbol")

_RAW_TABLE = "src_permanent_orders"
_KEY = "order_id"


def update_order_history(history: Table, raw: RawTables) -> Table:
    """Bring the history up to the latest extract. An existing table is updated incrementally, never overwritten."""
    extracts = raw.snapshots(_RAW_TABLE)
    if not history.exists:
        run_dates = raw.load_dates(_RAW_TABLE)
        metadata = {"run_date": str(max(run_dates, default=date.min))}
        return history.replace(
            build_history_from_full_extracts(
                extracts, _KEY, ORDER_TRACKED_COLUMNS, run_dates
            ),
            metadata,
        )
    run_dates = sorted(
        {
            date.fromisoformat(history.notes["run_date"]),
            *get_pending_runs(history, raw, _RAW_TABLE),
        }
    )
    if len(run_dates) > 1:
        changes = extend_history_from_full_extracts(
            history.read(), extracts, _KEY, ORDER_TRACKED_COLUMNS, run_dates
        )
        history.upsert(changes, [_KEY, "valid_from"], {"run_date": str(run_dates[-1])})
    return history
