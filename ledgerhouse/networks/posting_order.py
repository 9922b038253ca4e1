"""Infer the intraday order of postings, which the source does not record."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerhouse.models.ledger import postings
from ledgerhouse.operators.trails import order_trails


def infer_intraday_order(transactions: DataFrame) -> DataFrame:
    """Order the postings of each account and day so that the running balances reconcile, if such an order exists.

    Each posting is an edge from the balance before it to the balance after it, so a valid order is an Eulerian trail.
    """
    group_cols = ["account_id", "transaction_date"]
    edges = postings(transactions, "amount", "balance").selectExpr(
        *group_cols,
        "trans_id AS id",
        "balance_cents - signed_cents AS origin",
        "balance_cents AS destination",
    )
    return order_trails(edges, group_cols).selectExpr(
        "id AS trans_id", *group_cols, "chained", "position"
    )
