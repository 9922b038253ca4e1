"""Streaming ingestion of transaction files from the landing folder."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerhouse.ingest.loader import read_accepted_rows, validate_files, quarantine
from ledgerhouse.ingest.replacing import get_newer_records
from ledgerhouse.sources.filesystem import Location
from ledgerhouse.sources.landing import LandedFile, header_glob
from ledgerhouse.sources.partitioning import by_id_range
from ledgerhouse.sources.schemas import BY_NAME
from ledgerhouse.sources.scratch import temporary_folder
from ledgerhouse.sources.warehouse import Warehouse
from ledgerhouse.streaming.feed import (
    create_warehouse_writer,
    create_file_stream_reader,
)

log = logging.getLogger(__name__)

SOURCE = BY_NAME["trans"]
LIVE_TRANSACTIONS = "live_transactions"

FILES_PER_BATCH = 64


def create_transactions_writer(
    landing_dir: str, warehouse: Warehouse
) -> DataStreamWriter:
    """Create a writer that keeps each transaction's latest record in ``LIVE_TRANSACTIONS``, regardless of file order.

    The error budget applies per file, so the stream carries file paths and each batch reads their contents. It accepts
    the same formats as the daily run. A file in the landing folder's root uses its UTC modification date as its load
    date. These undated files and rejected files are reprocessed whenever they change. Spark emits each path only once,
    so a rate source acts as a heartbeat, ensuring that every trigger runs a batch to check them.
    """
    spark = warehouse.spark
    warehouse.table(LIVE_TRANSACTIONS).create(
        SOURCE.schema, by_id_range(spark, SOURCE.key)
    )
    files_df = (
        create_file_stream_reader(
            spark,
            "path string, modificationTime timestamp, length bigint, content binary",
        )
        .options(pathGlobFilter=header_glob(SOURCE), maxFilesPerTrigger=FILES_PER_BATCH)
        .load(landing_dir, format="binaryFile")
    )
    heartbeat_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    landing_root = Location(spark, landing_dir).absolute()

    def load_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
        _load_changed_files(
            warehouse, landing_root, {row.path for row in batch.dropna().collect()}
        )

    return create_warehouse_writer(
        files_df.select("path").union(heartbeat_df.selectExpr("NULL")),
        load_batch,
        warehouse,
        LIVE_TRANSACTIONS,
    )


def _load_changed_files(
    warehouse: Warehouse, landing_root: str, new_paths: set[str]
) -> None:
    """Load new and modified files. The ``watched`` metadata maps paths to their last processed modification times."""
    watched_mtimes = warehouse.table(LIVE_TRANSACTIONS).notes.get("watched", {})
    locations = (
        Location(warehouse.spark, path)
        for path in sorted(new_paths | watched_mtimes.keys())
    )
    changed_locations = (
        location
        for location in locations
        if location.exists()
        and location.modified_at() != watched_mtimes.get(location.path)
    )
    files = list(
        filter(
            None,
            (
                _resolve_landed_file(location, landing_root)
                for location in changed_locations
            ),
        )
    )
    # An undated file may share its name and load date with a dated one, so load the two groups separately.
    for is_undated in (False, True):
        if file_group := [
            file
            for file in files
            if (file.location.parent.path == landing_root) == is_undated
        ]:
            _load_files(warehouse, file_group, keep_watching=is_undated)


def _load_files(
    warehouse: Warehouse, files: list[LandedFile], keep_watching: bool
) -> None:
    spark = warehouse.spark
    table = warehouse.table(LIVE_TRANSACTIONS)
    watched_mtimes = table.notes.get("watched", {}) | {
        file.location.path: file.sent_at for file in files
    }
    with temporary_folder(spark, "load") as staging_dir:
        validation_results = validate_files(staging_dir, files)
        quarantine(warehouse, validation_results)
        for result in validation_results:
            if not result.accepted:
                log.warning(
                    "Refused %s: %d malformed records",
                    result.file.location.path,
                    result.malformed,
                )
            elif not keep_watching:
                del watched_mtimes[result.file.location.path]
        updates_df = get_newer_records(
            read_accepted_rows(spark, validation_results, SOURCE), table, SOURCE.key
        )
        table.upsert(updates_df, [SOURCE.key], {"watched": watched_mtimes})


def _resolve_landed_file(location: Location, landing_root: str) -> LandedFile | None:
    modified_date = datetime.fromtimestamp(location.modified_at(), UTC).date()
    file = LandedFile.at(
        location, modified_date if location.parent.path == landing_root else None
    )
    if file is None:
        log.warning(
            "Passed over %s, which is not named or placed like a delivery",
            location.path,
        )
    return file if file and file.source is SOURCE else None
