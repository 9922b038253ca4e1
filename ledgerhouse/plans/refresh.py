"""Refresh the stored models in dependency order."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from concurrent.futures import Future
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.concurrency import JobPool, run_concurrently
from ledgerhouse.functions.columns import built_once
from ledgerhouse.functions.money import exact_sum, round_sum
from ledgerhouse.models.catalog import MODELS, Mart
from ledgerhouse.models.staging import VIEWS, provide_view
from ledgerhouse.operators.reshape import union_all
from ledgerhouse.session import small_tasks
from ledgerhouse.sources.warehouse import RawTables, Warehouse

log = logging.getLogger(__name__)


def refresh_models(
    raw: RawTables,
    warehouse: Warehouse,
    names: Collection[str] = tuple(MODELS),
    run_date: date | None = None,
    raw_version: str | None = None,
    on_step: Callable[[str], None] = lambda model: None,
) -> None:
    """Create the staging views and refresh the named models, each as soon as its dependencies finish.

    Marts are overwritten. An existing history table is merged as of ``run_date``; without a date it is backfilled
    from the loads. Models already built from ``raw_version`` are skipped, which lets an interrupted run
    resume. A failed model and its dependants keep their previous tables; its error is raised once the
    other models finish.
    """
    metadata = {"raw_version": raw_version}
    futures: dict[str, Future[DataFrame]] = {}

    def read_input(name: str) -> DataFrame:
        return futures[name].result() if name in futures else warehouse.read(name)

    def refresh_model(name: str) -> DataFrame:
        model, table = MODELS[name], warehouse.table(name)
        if raw_version is not None and table.notes.get("raw_version") == raw_version:
            log.info("%s is up to date", name)
        elif isinstance(model, Mart):
            model.store(table, model.build(*map(read_input, model.inputs)), metadata)
        elif table.exists and run_date is not None:
            model.merge(
                table, model.build(*map(read_input, model.inputs)), run_date, metadata
            )
        else:
            model.catch_up(table, raw, metadata)
        on_step(name)
        return table.read()

    # Jobs start in submission order, so a model only waits on dependencies that have started and cannot deadlock.
    with small_tasks(warehouse.spark), JobPool(warehouse.spark) as pool:
        for name in reversed(VIEWS):
            futures[name] = pool.submit(provide_view, raw, name)
        for name in MODELS:
            if name in names:
                futures[name] = pool.submit(refresh_model, name)

    errors = {
        name: error for name, future in futures.items() if (error := future.exception())
    }
    for name, error in errors.items():
        log.info("%s did not finish: %r", name, error)
    if errors:
        first_error = next(iter(errors.values()))
        first_error.add_note(f"Unfinished models: {', '.join(errors)}")
        raise first_error


def control_totals(
    warehouse: Warehouse, names: Iterable[str], summed: Mapping[str, str]
) -> DataFrame:
    """Return each table's row count, the distinct count of its first column and the sum of its ``summed`` column."""

    def compute_totals(name: str) -> DataFrame:
        df = warehouse.read(name)
        return df.agg(
            F.lit(name).alias("name"),
            *_control_aggregations(df.columns[0], summed.get(name)),
        )

    return union_all(run_concurrently(warehouse.spark, compute_totals, names))


@built_once
def _control_aggregations(key: str, summed: str | None) -> list[Column]:
    total = (
        F.zeroifnull(round_sum(exact_sum(F.col(summed).cast("double"))))
        if summed
        else F.lit(None).cast("double")
    )
    return [
        F.count("*").alias("row_count"),
        F.count_distinct(key).alias("distinct_ids"),
        total.alias("control_total"),
    ]
