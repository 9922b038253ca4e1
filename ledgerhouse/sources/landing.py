"""Read and write the landing folder, which holds delimited files awaiting ingestion.

Each run date has its own folder, and files use either a single-file or a multipart layout::

    load_date=1998-11-01/trans.csv                   single file with a header, optionally .gz or .bz2
    load_date=1998-11-01/file=trans.8/part-*.txt     multipart file, optionally .gz, each line as "line_no;text"
    load_date=1998-11-01/file=trans.8/header.csv     multipart header, written last as a completion marker

The number after the source name is the optional file ID, which defaults to 0. A source that overwrites its
files daily can write them directly to the landing folder root, with or without ``.csv``. These files are
used for any run date that has no folder of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhouse.concurrency import run_concurrently
from ledgerhouse.functions.columns import alias_columns, built_once
from ledgerhouse.functions.delimited import parse_header
from ledgerhouse.operators.reshape import union_all
from ledgerhouse.sources.filesystem import Location
from ledgerhouse.sources.schemas import BY_NAME, Source
from ledgerhouse.sources.scratch import create_small_dataframe

HEADER_FILE = "header.csv"
FILES_SCHEMA = "file_id bigint, source_name string, load_date date, header_line string"
LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"

_FILE_PATH_PATTERN = re.compile(
    rf"""/(?:load_date=(?P<day>\d{{4}}-\d\d-\d\d)/(?P<parts>file=)?)?
         (?P<source>{"|".join(BY_NAME)})(?:\.(?P<id>-?\d+))?
         (?(parts)/{re.escape(HEADER_FILE)}|(?:\.csv(?:\.gz|\.bz2)?)?)$""",
    re.VERBOSE,
)

# Appended to the line number in a part file when the text contains a line feed and is therefore URL-encoded.
_URL_ENCODED_MARKER = "%"

# The lower 33 bits of monotonically_increasing_id() hold the row index within a task.
_IDS_PER_TASK = 2**33

# Limit the size of part files, since each compressed part is read by a single task.
_LINES_PER_PART = 100_000


@dataclass(frozen=True)
class LandedFile:
    """A fully written file from a known source. ``location`` points to the file that contains its header."""

    source: Source
    load_date: date
    file_id: int
    in_parts: bool
    location: Location

    @classmethod
    def at(cls, location: Location, run_date: date | None = None) -> LandedFile | None:
        """Parse a header path. Return ``None`` if it matches no source, or is undated and no ``run_date`` is given."""
        match = _FILE_PATH_PATTERN.search(location.path)
        if match is None or not (match["day"] or run_date):
            return None
        load_date = date.fromisoformat(match["day"]) if match["day"] else run_date
        return cls(
            BY_NAME[match["source"]],
            load_date,
            int(match["id"] or 0),
            bool(match["parts"]),
            location,
        )

    @property
    def name(self) -> str:
        """The file name, unique within its load date."""
        folder_name, file_name = self.location.path.split("/")[-2:]
        return folder_name.removeprefix("file=") if self.in_parts else file_name

    @property
    def label(self) -> str:
        """The delivery identifier, independent of file layout and compression."""
        return f"{self.source.name}.{self.load_date}.{self.file_id}"

    @cached_property
    def header(self) -> list[str] | None:
        """The column names, or ``None`` if the header is malformed or contains duplicate names."""
        line = (
            self.location.read_text().removesuffix("\n")
            if self.in_parts
            else self.location.first_line()
        )
        return parse_header(line)

    @cached_property
    def sent_at(self) -> float:
        """The modification time, used to distinguish a redelivered file from the one it replaces."""
        return self.location.modified_at()


def header_glob(source: Source) -> str:
    """Return a glob for all candidate header files of a source. Validate the matches with ``LandedFile.at``."""
    return f"{{{source.name}*,{HEADER_FILE}}}"


def read_lines(spark: SparkSession, files: Sequence[LandedFile]) -> DataFrame:
    """Read the lines of files from a single landing folder, skipping headers and empty lines.

    The output columns are ``load_date``, ``file`` (the file name), ``line_no`` and ``line_text``.
    """
    scans = [_read_single_file(file) for file in files if not file.in_parts]
    if multipart_folders := [file.location.parent for file in files if file.in_parts]:
        scans.append(_read_multipart_files(spark, multipart_folders))
    if not scans:
        return create_small_dataframe(
            spark, [], "load_date date, file string, line_no bigint, line_text string"
        )
    return union_all(scans).filter("line_text <> ''")


def list_files(
    spark: SparkSession, landing_dir: str, run_date: date
) -> list[LandedFile]:
    """List the fully written files in the landing folder for a run date."""
    landing = Location(spark, landing_dir)
    date_folder = landing / f"load_date={run_date}"
    folder = date_folder if date_folder.exists() else landing
    headers = (
        folder / name / HEADER_FILE if name.startswith("file=") else folder / name
        for name in folder.names()
    )
    files = [
        file
        for header in headers
        if (file := LandedFile.at(header, run_date)) and header.exists()
    ]
    if duplicate_labels := [
        label
        for label, count in Counter(file.label for file in files).items()
        if count > 1
    ]:
        raise ValueError(
            f"Landed more than once, in different forms: {duplicate_labels}"
        )
    return files


class Inbox:
    """Source files captured in two Parquet tables, ``landed_files`` and ``landed_lines``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def files(self) -> list[Row]:
        """The file metadata rows. Safe to collect, since there is at most one file per source and day."""
        return (
            self.spark.read.schema(FILES_SCHEMA)
            .parquet(f"{self.folder}/landed_files.parquet")
            .collect()
        )

    def load_dates(self) -> list[date]:
        """Return the distinct load dates across all sources, in ascending order."""
        return sorted({file.load_date for file in self.files})

    def land(
        self,
        landing_dir: str,
        sources: Collection[str] = tuple(BY_NAME),
        days: Collection[date] | None = None,
    ) -> list[LandedFile]:
        """Write the files for the given sources and days (default: all) to a landing folder, failing if any exist."""
        landing = Location(self.spark, landing_dir)
        files = [
            row
            for row in self.files
            if row.source_name in sources and (days is None or row.load_date in days)
        ]
        headers = {
            row: landing
            / f"load_date={row.load_date}"
            / f"file={_file_name(row)}"
            / HEADER_FILE
            for row in files
        }
        if existing_paths := [
            header.parent.path for header in headers.values() if header.parent.exists()
        ]:
            raise FileExistsError(f"Already landed: {existing_paths}")
        self._write_parts(files, landing)
        run_concurrently(
            self.spark, lambda row: headers[row].create(row.header_line + "\n"), files
        )
        return [LandedFile.at(header) for header in headers.values()]

    def _write_parts(self, files: Sequence[Row], landing: Location) -> None:
        """Write lines to part files without a shuffle, so a large file is written by many tasks in parallel."""
        partition_rows = (
            (row.file_id, row.load_date, _file_name(row)) for row in files
        )
        partitions = create_small_dataframe(
            self.spark, partition_rows, "file_id bigint, load_date date, file string"
        )
        (
            self.spark.read.schema(LINES_SCHEMA)
            .parquet(f"{self.folder}/landed_lines.parquet")
            .filter(
                F.col("file_id").isin([row.file_id for row in files])
                & (F.col("line_text") != "")
            )
            .join(F.broadcast(partitions), "file_id")
            .select(
                "load_date", "file", _encode_line(F.col("line_no"), F.col("line_text"))
            )
            .write.mode("append")
            .partitionBy("load_date", "file")
            .option("maxRecordsPerFile", _LINES_PER_PART)
            .text(landing.path, compression="gzip", lineSep="\n")
        )


def _read_single_file(file: LandedFile) -> DataFrame:
    """Read data lines with their original line numbers. Gzip is not splittable, so it needs no per-split offsets."""
    columns = {
        "file": "_metadata.file_name",
        "split": "_metadata.file_block_start",
        "line_text": "value",
    }
    lines = file.location.spark.read.text(file.location.path).select(
        alias_columns(columns)
    )
    lines = lines.withColumn("counter", F.monotonically_increasing_id() % _IDS_PER_TASK)
    with_offsets = (
        lines.withColumn("shift", F.lit(1))
        if file.name.endswith(".gz")
        else _with_split_offsets(lines)
    )
    line_no = (F.col("counter") + F.col("shift")).alias("line_no")
    return with_offsets.select(
        F.lit(file.load_date).alias("load_date"), "file", line_no, "line_text"
    ).filter("line_no > 1")


def _with_split_offsets(lines: DataFrame) -> DataFrame:
    """Add ``shift``, the offset from ``counter`` to the line number, using an extra scan to count lines per split."""
    split_counts = lines.groupBy("file", "split").agg(
        F.count("*").alias("lines"), F.max("counter").alias("last")
    )
    offset = F.sum("lines").over(Window.partitionBy("file").orderBy("split")) - F.col(
        "last"
    )
    # Safe to broadcast: there is only one row per split.
    return lines.join(
        F.broadcast(split_counts.select("split", offset.alias("shift"))), "split"
    )


def _read_multipart_files(
    spark: SparkSession, folders: Sequence[Location]
) -> DataFrame:
    """Read all multipart files in a single scan, using partition discovery to identify each line's file."""
    return (
        spark.read.schema("value string, load_date date, file string")
        .options(
            basePath=folders[0].parent.parent.path,
            pathGlobFilter="part-*",
            lineSep="\n",
        )
        .text([folder.path for folder in folders])
        .select("load_date", "file", *_decode_line())
    )


def _file_name(file: Row) -> str:
    return f"{file.source_name}.{file.file_id}"


def _encode_line(line_no: Column, text: Column) -> Column:
    prefix = line_no.cast("string")
    encoded_line = F.concat(
        prefix, F.lit(f"{_URL_ENCODED_MARKER};"), F.url_encode(text)
    )
    return F.when(text.contains("\n"), encoded_line).otherwise(
        F.concat(prefix, F.lit(";"), text)
    )


@built_once
def _decode_line() -> list[Column]:
    encoded_line = F.col("value")
    prefix = F.substring_index(encoded_line, ";", 1)
    # Slice as binary to avoid iterating over every character in the line.
    text = F.substr(encoded_line.cast("binary"), F.octet_length(prefix) + 2).cast(
        "string"
    )
    return [
        F.btrim(prefix, F.lit(_URL_ENCODED_MARKER)).cast("bigint").alias("line_no"),
        F.when(prefix.endswith(_URL_ENCODED_MARKER), F.url_decode(text))
        .otherwise(text)
        .alias("line_text"),
    ]
