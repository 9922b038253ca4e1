"""Ingestion jobs. Each copies a data folder's captured files to a landing folder, loads them and returns the result."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.concurrency import JobPool
from ledgerhouse.ingest.loader import (
    QUARANTINE,
    read_accepted_rows,
    validate_files,
    load_files,
    build_load_report,
    quarantine,
)
from ledgerhouse.ingest.profile import profile_columns
from ledgerhouse.ingest.replacing import compact_raw_tables, upsert_newer
from ledgerhouse.operators.compare import label_changes
from ledgerhouse.sources.landing import Inbox, LandedFile
from ledgerhouse.sources.schemas import BY_NAME
from ledgerhouse.sources.scratch import temporary_folder, create_scratch_folder
from ledgerhouse.sources.warehouse import RawTables, Warehouse

MERGED_ORDERS = "merged_permanent_orders"


def ingest_all_sources(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all eight sources, enforcing the malformed-record threshold, and report each file's counts and status."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.create_raw_tables()
    return build_load_report(
        spark, load_files(warehouse, _land_files(spark, data_dir, BY_NAME))
    )


def ingest_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the transaction files, resolving columns by header name, and return the typed rows."""
    return _ingest_source(Warehouse(spark, warehouse_dir), data_dir, "trans")


def ingest_districts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the district files, mapping columns A1 to A16 to the names in the declared schema."""
    return _ingest_source(Warehouse(spark, warehouse_dir), data_dir, "district")


def ingest_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine every malformed record with its rejection reason, so that it can be fixed and resubmitted."""
    warehouse = Warehouse(spark, warehouse_dir)
    with temporary_folder(spark, "load") as load_dir:
        quarantine(
            warehouse,
            validate_files(
                load_dir, _land_files(spark, data_dir, BY_NAME), keep_values=False
            ),
        )
    return warehouse.read(QUARANTINE).drop("load_date")


def landed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and reordered columns in landed files, with each column's completeness and max length."""
    return profile_columns(spark, _land_files(spark, data_dir, BY_NAME))


def raw_replace_by_key(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compact all raw tables to the latest row per id, and return the deduplicated transactions."""
    warehouse = Warehouse(spark, warehouse_dir)
    compact_raw_tables(RawTables.open(spark, data_dir), warehouse)
    return warehouse.read(BY_NAME["trans"].reduced_table)


def permanent_orders_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the accepted standing-order files into the orders table, and label each order with its merge action."""
    source = BY_NAME["order"]
    warehouse = Warehouse(spark, warehouse_dir)
    orders_table = warehouse.table(MERGED_ORDERS)
    with temporary_folder(spark, "load") as load_dir, JobPool(spark) as pool:
        validation_future = pool.submit(
            lambda: validate_files(
                load_dir, _land_files(spark, data_dir, [source.name])
            )
        )
        if not orders_table.exists:
            orders_table.replace(RawTables.open(spark, data_dir).current(source.table))
        previous_df = orders_table.read()
        upsert_newer(
            orders_table,
            read_accepted_rows(spark, validation_future.result(), source),
            source,
        )
    return label_changes(
        orders_table.read().drop("line_no"),
        previous_df,
        [source.key],
        list(source.columns),
        "action",
    )


def _land_files(
    spark: SparkSession, data_dir: str, source_names: Collection[str]
) -> list[LandedFile]:
    return Inbox(spark, data_dir).land(
        create_scratch_folder(spark, "landing"), source_names
    )


def _ingest_source(warehouse: Warehouse, data_dir: str, source_name: str) -> DataFrame:
    source = BY_NAME[source_name]
    load_files(warehouse, _land_files(warehouse.spark, data_dir, [source_name]))
    ingested_df = warehouse.raw_table(source.table).read().filter("file_id IS NOT NULL")
    return ingested_df.select("file_id", "line_no", "load_date", *source.columns)
