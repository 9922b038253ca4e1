"""A folder-based warehouse of tables, and the interface jobs use to read raw tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.concurrency import run_concurrently
from ledgerhouse.operators.latest import latest_per_id, latest_per_key
from ledgerhouse.operators.reshape import union_all
from ledgerhouse.sources.filesystem import Location
from ledgerhouse.sources.schemas import BY_TABLE, LOAD_ORDER
from ledgerhouse.sources.scratch import create_scratch_folder
from ledgerhouse.sources.tables import MAX_FOLDERS, Table, read_folders

# A row-level transformation of raw data. It must keep the id as the first column and preserve the load order columns.
Transform = Callable[[DataFrame], DataFrame]

# The deduplicated copy of an insert-mostly table is rewritten once new loads reach this fraction of its row count.
REWRITE_FRACTION = 0.25


class Warehouse:
    """A catalog of named tables. Without a folder, they live in scratch space until the application exits.

    ``guard`` runs just before each commit and can raise to abort it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        guard: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self._guard = guard
        self.location = Location(
            spark, folder or create_scratch_folder(spark, "warehouse")
        )

    def table(self, name: str) -> Table:
        """Return a handle to a table, which need not exist yet."""
        return Table(self.location / name, guard=self._guard)

    def table_names(self) -> list[str]:
        """List the names of existing tables."""
        return [name for name in self.location.names() if self.table(name).exists]

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table. Later writes do not affect the returned DataFrame."""
        return self.table(name).read()

    def raw_table(self, name: str) -> Table:
        """Get or create a typed raw table. Rows loaded from a landed file also carry its ``file_id``."""
        return self.table(name).create(f"{BY_TABLE[name].schema}, file_id bigint")

    def create_raw_tables(self) -> None:
        """Create any missing raw tables, leaving existing ones unchanged."""
        run_concurrently(self.spark, self.raw_table, BY_TABLE)

    def raw(self, reducing: bool = False) -> RawTables:
        """Return the raw tables, each pinned to its version at first access.

        With ``reducing``, reading a table's current rows first materializes a deduplicated copy, so earlier loads need
        not be rescanned. For tables with few duplicates, this is deferred until enough new data justifies a rewrite.
        """
        return _StoredRawTables(self, reducing)


class RawTables:
    """The eight append-only raw tables, which hold the full load history. ``read_table`` reads one by name."""

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read = cache(read_table)

    @staticmethod
    def open(spark: SparkSession, folder: str) -> RawTables:
        """Open a warehouse maintained by the daily run, or a folder of ``<table>.parquet`` exports."""
        warehouse = Warehouse(spark, folder)
        if warehouse.table("src_transactions").exists:
            return warehouse.raw()
        return _ExportedRawTables(spark, folder)

    def loads(self, table: str) -> DataFrame:
        """Return the full load history, including redelivered and corrected rows."""
        return self._read(table)

    def newest_folder(self, table: str) -> str | None:
        """Return the folder most recently added to a stored table, which serves as its high-water mark."""
        return None

    def parts(self, table: str) -> dict[str, float]:
        """Map each of a table's files or folders to a numeric marker that changes when its content does."""
        raise ValueError("Only exports and warehouses are made of parts")

    def loads_in(self, table: str, paths: Sequence[str]) -> DataFrame:
        """Read a subset of the files or folders listed by ``parts``."""
        return read_folders(
            self.loads(table).sparkSession, paths, BY_TABLE[table].schema
        )

    def current(
        self,
        table: str,
        transform: Transform = lambda df: df,
        few_repeats: bool = False,
    ) -> DataFrame:
        """Return the latest row per id. ``transform`` runs before the shuffle, so later filters do not re-evaluate it.

        With ``few_repeats``, ids are scanned eagerly so that only rows with duplicate ids need to be shuffled.
        """
        return _last_rows(transform(self.loads(table)), few_repeats)

    def snapshots(self, table: str) -> DataFrame:
        """Return the latest row per id within each load."""
        return latest_per_key(
            self.loads(table), [BY_TABLE[table].key, "load_date"], ["line_no"]
        )

    def before(self, load_date: date) -> RawTables:
        """Return the tables filtered to rows loaded before ``load_date``."""
        return RawTables(
            lambda table: self.loads(table).filter(F.col("load_date") < load_date)
        )

    def as_of(self, load_date: date) -> RawTables:
        """Return the tables filtered to rows loaded on or before ``load_date``."""
        return RawTables(
            lambda table: self.loads(table).filter(F.col("load_date") <= load_date)
        )

    def load_dates(self, *tables: str) -> list[date]:
        """Return the tables' distinct load dates, ascending. With at most one row per day, they are safe to collect."""
        dates_df = union_all(self.loads(table).select("load_date") for table in tables)
        return sorted(row.load_date for row in dates_df.distinct().collect())


class _ExportedRawTables(RawTables):
    """Raw tables backed by one ``<table>.parquet`` file or folder each."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Location(spark, folder)
        super().__init__(
            lambda table: spark.read.schema(BY_TABLE[table].schema).parquet(
                f"{folder}/{table}.parquet"
            )
        )

    def parts(self, table: str) -> dict[str, float]:
        paths = map(unquote, self.loads(table).inputFiles())
        return {
            path: Location(self._folder.spark, path).modified_at() for path in paths
        }

    def loads_in(self, table: str, paths: Sequence[str]) -> DataFrame:
        export = self._folder / f"{table}.parquet"
        if not paths or not export.is_folder():
            return super().loads_in(table, paths)
        # The export may be partitioned, and Spark only discovers partition columns below a base path.
        return (
            export.spark.read.schema(BY_TABLE[table].schema)
            .options(basePath=export.path)
            .parquet(*paths)
        )


class _StoredRawTables(RawTables):
    """Warehouse-backed raw tables. Current rows combine a table's deduplicated copy, if any, with subsequent loads."""

    def __init__(self, warehouse: Warehouse, reducing: bool):
        self._table = cache(warehouse.table)
        self._reducing = reducing
        super().__init__(lambda table: self._table(table).read().drop("file_id"))

    def newest_folder(self, table: str) -> str | None:
        return next(reversed(self._table(table).manifest.folders), None)

    def parts(self, table: str) -> dict[str, float]:
        return dict.fromkeys(self._table(table).manifest.folders, 0.0)

    def current(
        self,
        table: str,
        transform: Transform = lambda df: df,
        few_repeats: bool = False,
    ) -> DataFrame:
        source = BY_TABLE[table]
        folders = self._table(table).manifest.folders
        deduplicated_table = self._table(source.reduced_table)
        high_water_mark = deduplicated_table.notes.get("through_folder")
        should_rewrite = self._reducing
        if high_water_mark not in folders:
            df = self.loads(table)
        elif new_folders := folders[folders.index(high_water_mark) + 1 :]:
            existing_df = deduplicated_table.read()
            new_df = read_folders(deduplicated_table.spark, new_folders, source.schema)
            df = existing_df.union(new_df)
            if should_rewrite and few_repeats and len(new_folders) < MAX_FOLDERS:
                should_rewrite = (
                    new_df.count() >= REWRITE_FRACTION * existing_df.count()
                )
        else:
            return transform(deduplicated_table.read())
        if not should_rewrite:
            return _last_rows(transform(df), few_repeats)
        deduplicated_table.replace(
            _last_rows(df, few_repeats), {"through_folder": self.newest_folder(table)}
        )
        return transform(deduplicated_table.read())


def _last_rows(df: DataFrame, few_repeats: bool) -> DataFrame:
    if few_repeats:
        return latest_per_id(df, df.columns[0], LOAD_ORDER)
    return latest_per_key(df, df.columns[:1], LOAD_ORDER)
