"""Compaction and upserts for tables that keep only the most recently loaded row per id."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerhouse.concurrency import run_concurrently
from ledgerhouse.operators.latest import filter_newer_rows
from ledgerhouse.sources.schemas import LOAD_ORDER, SOURCES, Source
from ledgerhouse.sources.tables import Table
from ledgerhouse.sources.warehouse import RawTables, Warehouse


def compact_raw_tables(raw: RawTables, warehouse: Warehouse) -> None:
    """Write the latest row per id for each raw table. The original loads are retained because histories need them.

    If the raw tables belong to this warehouse, later jobs read the compacted copies instead of the loads they cover.
    """

    def compact_table(source: Source) -> None:
        metadata = {"through_folder": raw.newest_folder(source.table)}
        warehouse.table(source.reduced_table).replace(
            raw.current(source.table), metadata
        )

    run_concurrently(warehouse.spark, compact_table, SOURCES)


def get_newer_records(updates: DataFrame, table: Table, key: str) -> DataFrame:
    """Return the latest record per key, unless the table already has one with the same or a later load order."""
    return filter_newer_rows(
        updates,
        table.read(matching=updates.select(key).distinct(), near=updates),
        key,
        LOAD_ORDER,
    )


def upsert_newer(table: Table, updates: DataFrame, source: Source) -> None:
    """Upsert raw rows into a table by id, ignoring duplicates and stale rows that arrive out of order."""
    table.upsert(
        get_newer_records(updates, table.create(source.schema), source.key),
        [source.key],
    )
