"""Load landed files using the write-audit-publish pattern.

Each file is parsed once and written as Parquet, with valid and malformed records in separate partitions. The output
is then checked against the malformed-record threshold, and the valid records of accepted files are attached to their
raw table without being copied. No row is visible until its whole file has passed validation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.concurrency import run_concurrently
from ledgerhouse.ingest.records import parse_records
from ledgerhouse.operators.reshape import union_all
from ledgerhouse.sources.filesystem import Location
from ledgerhouse.sources.landing import LandedFile
from ledgerhouse.sources.partitioning import by_month
from ledgerhouse.sources.schemas import BY_NAME, Source
from ledgerhouse.sources.scratch import create_small_dataframe
from ledgerhouse.sources.tables import Table, read_folders
from ledgerhouse.sources.warehouse import Warehouse

# Files with a higher ratio of malformed records are rejected. A file exactly at the threshold is accepted.
MAX_MALFORMED_RATIO = Fraction(5, 100)

QUARANTINE = "quarantine"

_MALFORMED_SCHEMA = (
    "file_id bigint, line_no bigint, source_name string, line_text string, reason string, bad_column string, "
    "load_date date"
)
_REPORT_SCHEMA = (
    "file_id bigint, source_name string, load_date date, records bigint, malformed bigint, accepted boolean, "
    "rows_loaded bigint"
)


@dataclass(frozen=True)
class FileValidationResult:
    """The verdict on a file, and the folder that holds its parsed records. ``checksum`` covers the malformed ones."""

    file: LandedFile
    folder: str
    records: int
    malformed: int
    checksum: int
    accepted: bool

    @property
    def rows_loaded(self) -> int:
        """The number of rows the file adds to its raw table."""
        return self.records - self.malformed if self.accepted else 0

    @property
    def loaded_folders(self) -> list[str]:
        """A list with the partition folder of the loaded rows, empty if no rows are loaded."""
        return [f"{self.folder}/malformed=false"] if self.rows_loaded else []

    @property
    def malformed_folder(self) -> str:
        """The partition folder of the malformed records, which exists only if there are any."""
        return f"{self.folder}/malformed=true"


def load_files(
    warehouse: Warehouse,
    files: Sequence[LandedFile],
    budget: Fraction = MAX_MALFORMED_RATIO,
    on_step: Callable[[str], None] = lambda table: None,
) -> list[FileValidationResult]:
    """Append the accepted files to their raw tables and quarantine every malformed record.

    Rejected files add no rows and do not block other files. Accepted files are never reloaded; rejected files
    are retried once they have been replaced. ``on_step`` is called with each raw table's name after it is written.
    """
    tables = {
        name: warehouse.raw_table(name)
        for name in {file.source.table for file in files}
    }
    cached_results = [
        _get_cached_validation(tables[file.source.table], file, budget)
        for file in files
    ]
    pending_files = [
        file for file, cached in zip(files, cached_results, strict=True) if not cached
    ]
    new_results = validate_files(
        (warehouse.location / "loads").unique_child("load"), pending_files, budget
    )
    quarantine(warehouse, new_results)
    for name in sorted({result.file.source.table for result in new_results}):
        table_results = [
            result for result in new_results if result.file.source.table == name
        ]
        folders = [
            folder for result in table_results for folder in result.loaded_folders
        ]
        tables[name].attach(
            folders,
            {
                r.file.label: _build_validation_metadata(r, budget)
                for r in table_results
            },
        )
        on_step(name)
    return [*filter(None, cached_results), *new_results]


def validate_files(
    load_dir: Location,
    files: Sequence[LandedFile],
    budget: Fraction = MAX_MALFORMED_RATIO,
    keep_values: bool = True,
) -> list[FileValidationResult]:
    """Parse the files into an empty ``load_dir`` and check each file's malformed-record ratio against ``budget``.

    If ``keep_values`` is false, the declared columns are not written; validation and quarantine do not need them.
    """
    by_source = {
        name: matches
        for name in BY_NAME
        if (matches := [file for file in files if file.source.name == name])
    }

    def write_source(name: str) -> None:
        records_df = parse_records(load_dir.spark, by_source[name], BY_NAME[name])
        records_df = records_df.withColumns(
            {"source_name": F.lit(name), "malformed": F.isnotnull("reason")}
        )
        if not keep_values:
            records_df = records_df.drop(*BY_NAME[name].columns)
        records_df.write.parquet(
            (load_dir / f"source={name}").path, partitionBy=["file_number", "malformed"]
        )

    # Submit in reverse order so that transactions, which are listed last and take longest, start first.
    run_concurrently(load_dir.spark, write_source, reversed(by_source))
    record_stats = _collect_record_stats(load_dir) if files else {}
    results = []
    for name, source_files in by_source.items():
        for file_number, file in enumerate(source_files):
            malformed, checksum = record_stats.get((name, file_number, True), (0, 0))
            valid, _ = record_stats.get((name, file_number, False), (0, 0))
            total = valid + malformed
            folder = load_dir / f"source={name}" / f"file_number={file_number}"
            results.append(
                FileValidationResult(
                    file,
                    folder.path,
                    total,
                    malformed,
                    checksum,
                    malformed <= budget * total,
                )
            )
    return results


def read_accepted_rows(
    spark: SparkSession, results: Sequence[FileValidationResult], source: Source
) -> DataFrame:
    """Read the valid rows from one source's validated files, skipping rejected files."""
    return read_folders(
        spark,
        [folder for result in results for folder in result.loaded_folders],
        source.schema,
    )


def quarantine(warehouse: Warehouse, results: Sequence[FileValidationResult]) -> None:
    """Quarantine malformed records from accepted and rejected files. Redelivering an unchanged file adds no rows."""
    table = warehouse.table(QUARANTINE).create(
        f"{_MALFORMED_SCHEMA}, file_accepted boolean", by_month("load_date")
    )
    results_by_key = {
        f"{result.file.label} {result.checksum}": result
        for result in results
        if result.malformed
    }
    pending = {
        key: result for key, result in results_by_key.items() if key not in table.notes
    }

    def read_malformed(accepted: bool) -> DataFrame:
        folders = [
            result.malformed_folder
            for result in pending.values()
            if result.accepted == accepted
        ]
        return read_folders(warehouse.spark, folders, _MALFORMED_SCHEMA).withColumn(
            "file_accepted", F.lit(accepted)
        )

    if pending:
        table.append(
            union_all(map(read_malformed, (True, False))),
            {key: r.malformed for key, r in pending.items()},
        )


def build_load_report(
    spark: SparkSession, results: Sequence[FileValidationResult]
) -> DataFrame:
    """Return one row per file with its record counts and validation status."""

    def to_report_row(result: FileValidationResult) -> tuple:
        file_metadata = (
            result.file.file_id,
            result.file.source.name,
            result.file.load_date,
        )
        return (
            *file_metadata,
            result.records,
            result.malformed,
            result.accepted,
            result.rows_loaded,
        )

    return create_small_dataframe(spark, map(to_report_row, results), _REPORT_SCHEMA)


def _collect_record_stats(
    load_dir: Location,
) -> dict[tuple[str, int, bool], tuple[int, int]]:
    """Return the count and checksum of the written records, keyed by source, file number and malformed flag."""
    reader = load_dir.spark.read.schema(
        "line_text string, source string, file_number int, malformed boolean"
    )
    grouped = reader.parquet(load_dir.path).groupBy(
        "source", "file_number", "malformed"
    )
    return {
        row[:3]: row[3:]
        for row in grouped.agg(F.count("*"), F.try_sum(F.hash("line_text"))).collect()
    }


def _build_validation_metadata(result: FileValidationResult, budget: Fraction) -> dict:
    fields = {
        name: getattr(result, name)
        for name in ("folder", "records", "malformed", "checksum", "accepted")
    }
    return {"verdict": fields, "sent_at": result.file.sent_at, "budget": str(budget)}


def _get_cached_validation(
    table: Table, file: LandedFile, budget: Fraction
) -> FileValidationResult | None:
    """Return the cached result, if any. Acceptance is final; rejection expires when the file or threshold changes."""
    entry = table.notes.get(file.label)
    if entry and (
        entry["verdict"]["accepted"]
        or (entry["sent_at"], entry["budget"]) == (file.sent_at, str(budget))
    ):
        return FileValidationResult(file, **entry["verdict"])
    return None
