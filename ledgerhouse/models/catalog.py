"""Registry of persisted models, defining each model's inputs and how its table is refreshed."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame

from ledgerhouse.models import histories, marts
from ledgerhouse.models.staging import VIEWS, provide_view, staged
from ledgerhouse.operators.history import merge_snapshot, version_id
from ledgerhouse.sources.partitioning import Partitioning, by_year
from ledgerhouse.sources.schemas import BY_TABLE
from ledgerhouse.sources.tables import CommitMetadata, Table
from ledgerhouse.sources.warehouse import RawTables


def validate_run_order(history: Table, run_date: date) -> None:
    """Raise ``ValueError`` if ``run_date`` precedes the history's last run, since closed versions are immutable."""
    if history.exists and str(run_date) < history.notes["run_date"]:
        raise ValueError(
            f"The history is at {history.notes['run_date']} and cannot take a run of {run_date}"
        )


def get_pending_runs(history: Table, raw: RawTables, raw_table: str) -> list[date]:
    """Return the raw table's load dates on or after the history's last run. Raise if all raw tables predate it."""
    run_dates = [
        load_date
        for load_date in raw.load_dates(raw_table)
        if str(load_date) >= history.notes["run_date"]
    ]
    if not run_dates:
        validate_run_order(history, max(raw.load_dates(*BY_TABLE), default=date.min))
    return run_dates


@dataclass(frozen=True)
class Mart:
    """A full-refresh table. ``build`` receives the ``inputs`` (staging views or marts) in order."""

    build: Callable[..., DataFrame]
    inputs: Sequence[str]
    partitioning: Partitioning | None = None

    def store(
        self, table: Table, df: DataFrame, metadata: CommitMetadata = None
    ) -> Table:
        """Overwrite the table with ``df``."""
        return table.replace(df, metadata, self.partitioning)


@dataclass(frozen=True)
class HistoryModel:
    """An SCD Type 2 table. Each run merges in the snapshot that ``build`` creates from the ``inputs``.

    ``replay`` rebuilds the full history from the raw loads, with one run per load date of ``raw_table``.
    ``stored_as`` maps the version columns to their names in the stored table.
    """

    build: Callable[..., DataFrame]
    inputs: Sequence[str]
    key: str
    tracked: Sequence[str]
    replay: Callable[[RawTables], DataFrame]
    raw_table: str
    stored_as: Mapping[str, str] = field(default_factory=dict)

    def catch_up(
        self, table: Table, raw: RawTables, metadata: CommitMetadata = None
    ) -> Table:
        """Bring the history up to the latest load. An existing table is updated incrementally, never overwritten."""
        if not table.exists:
            last_run = max(raw.load_dates(self.raw_table), default=date.min)
            return table.replace(
                self._stored_form(self.replay(raw)),
                {**(metadata or {}), "run_date": str(last_run)},
            )
        run_dates = get_pending_runs(table, raw, self.raw_table)
        for run_date in run_dates:
            snapshot = self.build(
                *(
                    build_model(raw.as_of(run_date), name, staged)
                    for name in self.inputs
                )
            )
            self.merge(
                table,
                snapshot,
                run_date,
                metadata if run_date == run_dates[-1] else None,
            )
        return table

    def merge(
        self,
        table: Table,
        snapshot: DataFrame,
        run_date: date,
        metadata: CommitMetadata = None,
    ) -> DataFrame:
        """Merge one snapshot into the history and return the upserted versions with their ``change`` column.

        Closed and newly opened versions are committed atomically. ``run_date`` must not precede the last run.
        """
        validate_run_order(table, run_date)
        existing = table.read().withColumnsRenamed(
            {name: column for column, name in self.stored_as.items()}
        )
        changes = self._stored_form(
            merge_snapshot(existing, snapshot, self.key, self.tracked, run_date)
        )
        merge_keys = [self.key, self.stored_as.get("valid_from", "valid_from")]
        draft = table.draft_upsert(changes, merge_keys)
        draft.publish({**(metadata or {}), "run_date": str(run_date)})
        return draft.rows

    def _stored_form(self, df: DataFrame) -> DataFrame:
        return df.select(
            version_id(self.key).alias("version_id"), "*"
        ).withColumnsRenamed(dict(self.stored_as))


MARTS = {
    "dim_account": Mart(marts.dim_account, ["stg_accounts"]),
    "dim_client": Mart(marts.dim_client, ["stg_clients", "stg_demographic_districts"]),
    "dim_credit_card": Mart(marts.dim_credit_card, ["stg_credit_cards"]),
    "dim_demographic_district": Mart(
        marts.dim_demographic_district, ["stg_demographic_districts"]
    ),
    "dim_disposition": Mart(marts.dim_disposition, ["stg_dispositions"]),
    "fact_district_statistic": Mart(
        marts.fact_district_statistic, ["stg_demographic_districts"]
    ),
    "fact_transaction": Mart(
        marts.fact_transaction,
        ["stg_transactions", "dim_disposition", "dim_client"],
        by_year("transaction_date"),
    ),
    "fact_daily_account_closing_balance": Mart(
        marts.fact_daily_account_closing_balance,
        ["fact_transaction"],
        by_year("accounting_date"),
    ),
}

HISTORIES = {
    "dim_client_district_historical": HistoryModel(
        histories.client_snapshot,
        ["dim_client"],
        key="client_id",
        tracked=["district_id"],
        replay=histories.replay_client_districts,
        raw_table="src_clients",
    ),
    "fact_loan_event": HistoryModel(
        histories.loan_snapshot,
        ["stg_loans", "dim_disposition", "dim_client"],
        key="loan_id",
        tracked=["loan_status_update"],
        replay=histories.replay_loan_events,
        raw_table="src_loans",
        stored_as={
            "version_id": "loan_event_id",
            "valid_from": "loan_status_effective_from",
            "valid_to": "loan_status_effective_to",
        },
    ),
}

# Topologically ordered: each model comes after its dependencies.
MODELS = {**MARTS, **HISTORIES}


def build_model(
    raw: RawTables,
    name: str,
    load_view: Callable[[RawTables, str], DataFrame] = provide_view,
) -> DataFrame:
    """Build a view, mart or history snapshot as one lazy plan over the raw tables, without storing upstream models."""
    if name in VIEWS:
        return load_view(raw, name)
    return MODELS[name].build(
        *(build_model(raw, source, load_view) for source in MODELS[name].inputs)
    )


def with_dependants(names: Collection[str]) -> set[str]:
    """Return the given model names plus all their direct and transitive dependants."""
    selected = set(names)
    for name, model in MODELS.items():
        if selected.intersection(model.inputs):
            selected.add(name)
    return selected
