"""The daily run: load the landed files, rebuild the star schema and update the history tables.

Every step commits its progress together with its data, so a run can resume after an interruption at any point,
and rerunning a completed run is a no-op. Scheduling, retries and alerts are left to the caller.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta
from enum import StrEnum
from fractions import Fraction

from pyspark.sql import SparkSession

from ledgerhouse.functions.dates import MIN_DATE
from ledgerhouse.ingest.loader import (
    MAX_MALFORMED_RATIO,
    FileValidationResult,
    load_files,
)
from ledgerhouse.models.catalog import (
    HISTORIES,
    MODELS,
    validate_run_order,
    with_dependants,
)
from ledgerhouse.models.staging import VIEWS
from ledgerhouse.plans.lease import STALE_AFTER, Lease
from ledgerhouse.plans.refresh import refresh_models
from ledgerhouse.sources.landing import list_files
from ledgerhouse.sources.schemas import BY_NAME, BY_TABLE
from ledgerhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RunStatus(StrEnum):
    """The final status of a run."""

    PUBLISHED = "published"
    FAILED = "failed"
    BLOCKED = "blocked"


@dataclass(frozen=True)
class RunOutcome:
    """A run's status, the reason if it published nothing, and its file validation results."""

    status: RunStatus
    reason: str = ""
    files: Sequence[FileValidationResult] = ()


class SimulatedInterruption(Exception):
    """Raised to interrupt a run deliberately and test its recovery."""


def stop_after(table: str) -> Callable[[str], None]:
    """Return an ``on_step`` listener that interrupts the run once ``table`` is written."""

    def listener(written_table: str) -> None:
        if written_table == table:
            raise SimulatedInterruption(table)

    return listener


class RunLog:
    """Tracks which run dates were requested, started, published or skipped."""

    def __init__(self, warehouse: Warehouse):
        self._folder = warehouse.location / "runs"
        self._entries = set(self._folder.names())

    def record(self, run_date: date, event: str) -> None:
        """Record an event unless it is already recorded."""
        entry = f"{run_date}.{event}"
        if entry not in self._entries:
            (self._folder / entry).create()
            self._entries.add(entry)

    def dates(self, event: str) -> set[date]:
        """Return the run dates for which ``event`` was recorded."""
        return {
            date.fromisoformat(entry.partition(".")[0])
            for entry in self._entries
            if entry.endswith(f".{event}")
        }

    def unfinished(self) -> set[date]:
        """Return the requested run dates that are neither published nor skipped. These block later runs."""
        return self.dates("requested") - self.dates("published") - self.dates("skipped")


def run_daily(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    run_date: date,
    *,
    budget: Fraction = MAX_MALFORMED_RATIO,
    stale_after: timedelta = STALE_AFTER,
    on_step: Callable[[str], None] = lambda table: None,
) -> RunOutcome:
    """Run the daily pipeline for one date.

    The run fails if a source has no accepted file: accepted files stay loaded and no model changes.
    It is blocked while an earlier run is unfinished, because history tables must be updated in date order.
    ``on_step`` is called with each table's name once it is committed. Models are built from the current rows
    stored by an earlier run plus the files loaded since, so run time does not grow with the number of loads.
    """
    with _held(Warehouse(spark, warehouse_dir), stale_after) as warehouse:

        def report_step(table: str) -> None:
            log.info("Run of %s: %s is done", run_date, table)
            on_step(table)

        run_log = RunLog(warehouse)
        if run_date in run_log.dates("published"):
            return RunOutcome(RunStatus.PUBLISHED, "The run was already published")
        if later_dates := [day for day in run_log.dates("started") if day > run_date]:
            raise ValueError(
                f"The warehouse is at {max(later_dates)} and cannot take a run of {run_date}"
            )
        run_log.record(run_date, "requested")
        if blocking_dates := [day for day in run_log.unfinished() if day < run_date]:
            return RunOutcome(
                RunStatus.BLOCKED, f"The run of {min(blocking_dates)} is unfinished"
            )

        run_log.record(run_date, "started")
        warehouse.create_raw_tables()
        results = load_files(
            warehouse, list_files(spark, landing_dir, run_date), budget, report_step
        )
        if missing_sources := set(BY_NAME) - {
            result.file.source.name for result in results if result.accepted
        }:
            return RunOutcome(
                RunStatus.FAILED,
                f"No accepted file for {', '.join(sorted(missing_sources))}",
                results,
            )

        raw = warehouse.raw(reducing=True)
        refresh_models(
            raw,
            warehouse,
            run_date=run_date,
            raw_version=_raw_version(warehouse),
            on_step=report_step,
        )
        run_log.record(run_date, "published")
        return RunOutcome(RunStatus.PUBLISHED, files=results)


def rebuild_models(
    warehouse: Warehouse,
    names: Collection[str],
    dependants: bool = False,
    run_date: date | None = None,
) -> set[str]:
    """Rebuild models in an existing warehouse, optionally with their dependants, and return the rebuilt names.

    The selected models read the current raw rows and the stored versions of all other models. Marts are overwritten.
    History tables get one more run, dated ``run_date`` or, by default, the latest load date. An unknown model, a
    missing input or a date before a history table's last run raises before anything is written.
    """
    if unknown := set(names) - MODELS.keys():
        raise ValueError(f"Unknown models: {', '.join(sorted(unknown))}")
    selected = with_dependants(names) if dependants else set(names)
    raw_tables = [table for table, _ in VIEWS.values()]
    inputs = {
        source
        for name in selected
        for source in MODELS[name].inputs
        if source in MODELS
    } - selected
    if missing := [
        name
        for name in sorted(inputs.union(raw_tables))
        if not warehouse.table(name).exists
    ]:
        raise FileNotFoundError(f"The warehouse lacks {', '.join(missing)}")
    with _held(warehouse) as warehouse:
        raw = warehouse.raw()
        for name in selected & HISTORIES.keys():
            run_date = run_date or max(raw.load_dates(*raw_tables), default=MIN_DATE)
            validate_run_order(warehouse.table(name), run_date)
        refresh_models(raw, warehouse, selected, run_date)
    return selected


def skip_run(warehouse: Warehouse, run_date: date) -> None:
    """Mark a run that will never complete as skipped, so that it no longer blocks later runs."""
    with _held(warehouse) as warehouse:
        RunLog(warehouse).record(run_date, "skipped")


def bootstrap_from_exports(warehouse: Warehouse, export_dir: str) -> None:
    """Bootstrap a warehouse from ``<table>.parquet`` exports of earlier loads, and build all models from them.

    The exports are attached in place as the raw tables' first folders, not copied, so they must not be moved.
    Their current rows are stored, so that neither the first run nor its restarts deduplicate them again.
    Once runs have started, bootstrapping from the same exports is a no-op and from different ones raises.
    """
    with _held(warehouse) as warehouse:
        if RunLog(warehouse).dates("started"):
            if any(
                warehouse.table(name).notes.get("adopted") != export_dir
                for name in BY_TABLE
            ):
                raise ValueError("Exports can be adopted only before the first run")
            return
        for name in BY_TABLE:
            table = warehouse.raw_table(name)
            if "adopted" not in table.notes:
                table.attach([f"{export_dir}/{name}.parquet"], {"adopted": export_dir})
        refresh_models(
            warehouse.raw(reducing=True), warehouse, raw_version=_raw_version(warehouse)
        )


@contextmanager
def _held(
    warehouse: Warehouse, stale_after: timedelta = STALE_AFTER
) -> Iterator[Warehouse]:
    """Acquire the lease and yield a warehouse whose tables verify it just before each commit."""
    with Lease(warehouse.location / "leases", stale_after) as lease:
        yield Warehouse(warehouse.spark, warehouse.location.path, lease.confirm)


def _raw_version(warehouse: Warehouse) -> str:
    return ".".join(str(warehouse.table(name).manifest.version) for name in BY_TABLE)
