"""Persist the latest version of each transaction so that daily balances can be updated without a full scan."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerhouse.ingest.replacing import get_newer_records
from ledgerhouse.models import staging
from ledgerhouse.models.marts import ACCOUNT_DAY_KEYS
from ledgerhouse.operators.latest import latest_per_id
from ledgerhouse.sources.partitioning import by_id_range, by_month
from ledgerhouse.sources.schemas import LOAD_ORDER
from ledgerhouse.sources.scratch import IntermediateResults
from ledgerhouse.sources.tables import CommitMetadata
from ledgerhouse.sources.warehouse import Warehouse

_ID_COLUMN = "transaction_id"
_ACCOUNT_DAY_KEY = ["account_id", "transaction_date"]
_VALUE_COLUMNS = [
    "transaction_type",
    "transaction_amount",
    "account_balance_after_transaction",
]


class AffectedAccountDays(NamedTuple):
    """The account-days to recompute and all of their current transactions."""

    days: DataFrame
    transactions: DataFrame


def to_postings(raw_transactions: DataFrame) -> DataFrame:
    """Decode raw transactions (batch or streaming) and select the columns needed for daily balances."""
    return staging.decode(raw_transactions, "stg_transactions", *LOAD_ORDER).select(
        _ID_COLUMN, *_ACCOUNT_DAY_KEY, *_VALUE_COLUMNS, *LOAD_ORDER
    )


class CurrentPostings:
    """Current postings stored in two tables: one partitioned by ID range to find a corrected transaction's previous
    version, and one by month to find the other transactions on its day. Updates read only the affected partitions.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.by_id = warehouse.table(f"{name}_by_id")
        self.by_month = warehouse.table(f"{name}_by_month")

    @contextmanager
    def restart(
        self, postings: DataFrame, metadata: CommitMetadata = None
    ) -> Iterator[DataFrame]:
        """Rebuild both tables and yield the latest posting per ID. ``by_id`` commits on exit, as in ``apply``."""
        empty_df = postings.limit(0)
        self.by_id.replace(
            empty_df, partitioning=by_id_range(postings.sparkSession, _ID_COLUMN)
        )
        with IntermediateResults(postings.sparkSession) as scratch:
            draft = self.by_id.draft_append(
                latest_per_id(
                    postings, _ID_COLUMN, LOAD_ORDER, partial(scratch.write, "repeats")
                )
            )
        self.by_month.replace(
            _select_dated_postings(empty_df), partitioning=by_month("transaction_date")
        )
        self.by_month.append(_select_dated_postings(draft.rows), metadata)
        yield draft.rows
        draft.publish(metadata)

    @contextmanager
    def apply(
        self,
        postings: DataFrame,
        metadata: CommitMetadata = None,
        accounts: DataFrame | None = None,
    ) -> Iterator[AffectedAccountDays]:
        """Upsert postings that are newer than the stored versions and yield their old and new account-days.

        All days for ``accounts`` are also included, which scans every month partition. ``by_id`` commits only when
        the ``with`` block succeeds, so a retry after a failure reprocesses the same postings and account-days.
        """
        draft = self.by_id.draft_upsert(
            get_newer_records(postings, self.by_id, _ID_COLUMN), [_ID_COLUMN]
        )
        with IntermediateResults(postings.sparkSession) as scratch:
            replaced = scratch.write(
                "replaced",
                _select_dated_postings(
                    self.by_id.read(matching=draft.rows.select(_ID_COLUMN))
                ),
            )
            self.by_month.upsert(
                _select_dated_postings(draft.rows),
                [_ID_COLUMN, "transaction_date"],
                metadata,
                clear=replaced,
            )
            affected_days = scratch.write(
                "days",
                _select_dated_postings(draft.rows)
                .union(replaced)
                .select(_ACCOUNT_DAY_KEY)
                .distinct(),
            )
            transactions = self.by_month.read(matching=affected_days)
            if accounts is not None:
                account_postings = scratch.write(
                    "accounts", self.by_month.read(matching=accounts)
                )
                transactions = account_postings.unionByName(
                    transactions.join(accounts, "account_id", "left_anti")
                )
                affected_days = affected_days.union(
                    account_postings.select(_ACCOUNT_DAY_KEY)
                ).distinct()
            yield AffectedAccountDays(
                affected_days.toDF(*ACCOUNT_DAY_KEYS), transactions
            )
        draft.publish(metadata)


def _select_dated_postings(postings: DataFrame) -> DataFrame:
    return postings.dropna(subset=_ACCOUNT_DAY_KEY).drop(*LOAD_ORDER)
