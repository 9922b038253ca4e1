"""Parquet tables with atomic commits.

Plain Parquet has no MERGE, and overwriting a folder removes the old rows before the new ones exist.
Each write therefore goes to a new folder and becomes visible only when a versioned manifest references it.
A job that fails before the commit leaves the table unchanged, and files are never overwritten or deleted.
"""

from __future__ import annotations

import dataclasses
import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import count, groupby
from posixpath import basename, dirname
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhouse.operators.masks import prefilter_by_key_hash
from ledgerhouse.session import PARQUET_OPTIONS
from ledgerhouse.sources.filesystem import Location
from ledgerhouse.sources.partitioning import Partitioning
from ledgerhouse.sources.scratch import create_small_dataframe

# A partition is compacted once appends and upserts have fragmented it into this many folders.
MAX_FOLDERS = 32

CommitMetadata = Mapping[str, Any] | None


def read_folders(spark: SparkSession, folders: Sequence[str], schema: str) -> DataFrame:
    """Read Parquet folders. If there are none, return an empty relation so Spark can optimize away joins with it."""
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else create_small_dataframe(spark, [], schema)
    )


def get_nullable_schema(rows: DataFrame) -> str:
    """Return the DDL schema for reading ``rows`` back from Parquet, where every column is nullable."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in rows.dtypes)


@dataclass(frozen=True)
class Manifest:
    """One table version: its base data folders, the upserts applied on top of them, and its commit metadata.

    Each folder of a partitioned table belongs to one partition. An unpartitioned table counts as a single partition.
    """

    version: int = 0
    schema: str = ""
    folders: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    partitioning: Sequence[str] | None = None
    notes: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write whose ``rows`` are already readable. ``publish`` commits it with optional metadata."""

    rows: DataFrame
    publish: Callable[..., Table]


class Table:
    """A table handle pinned to the version current when it was opened, advancing only with its own commits.

    Every write accepts ``notes``, metadata committed atomically with the rows. Jobs use it to record the
    file, run or batch they applied so they can detect replays. A write that conflicts with a concurrent commit
    raises ``FileExistsError`` and changes nothing. ``guard`` runs just before each commit and can raise to abort it.
    """

    def __init__(
        self,
        location: Location,
        max_folders: int = MAX_FOLDERS,
        guard: Callable[[], None] = lambda: None,
    ):
        self.spark = location.spark
        self.location = location
        self.max_folders = max_folders
        self._guard = guard
        self.manifest = self._read_manifest(self._last_version())

    @property
    def exists(self) -> bool:
        """Whether the table has at least one committed version."""
        return self.manifest.version > 0

    @property
    def is_written(self) -> bool:
        """Whether the table has any base or upsert folders."""
        return bool(self.manifest.folders or self.manifest.upserts)

    @property
    def notes(self) -> Mapping[str, Any]:
        """The commit metadata accumulated since the table was last replaced."""
        return self.manifest.notes

    @property
    def partitioning(self) -> Partitioning | None:
        """The partitioning scheme, or ``None`` if the table is unpartitioned."""
        return self.manifest.partitioning and Partitioning(*self.manifest.partitioning)

    def create(self, schema: str, partitioning: Partitioning | None = None) -> Table:
        """Create an empty table if it does not exist."""
        return (
            self
            if self.exists
            else self._publish(schema=schema, partitioning=partitioning)
        )

    def read(
        self, matching: DataFrame | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally filtering rows and pruning partitions.

        ``matching`` filters with a semi join on all its columns, and also prunes partitions if the table is
        partitioned by one of them. ``near`` only prunes, limiting the scan to the partitions its rows fall into.
        """
        near = matching if near is None else near
        can_prune = (
            near is not None
            and self.partitioning
            and self.partitioning.column in near.columns
        )
        return self._rows(
            self.partitioning.folders_of(near) if can_prune else None, matching
        )

    def read_partitioned(self) -> DataFrame:
        """Read the table with its partition column, if any, so that filters on that column prune partitions."""
        return self._rows(None, labelled=bool(self.partitioning))

    def replace(
        self,
        rows: DataFrame,
        notes: CommitMetadata = None,
        partitioning: Partitioning | None = None,
    ) -> Table:
        """Replace all of the table's data and commit metadata."""
        manifest_fields = {
            "schema": get_nullable_schema(rows),
            "folders": self._write(rows, partitioning),
            "partitioning": partitioning,
        }
        return self._advance(Manifest(**manifest_fields, notes=dict(notes or {})))

    def attach(self, paths: Sequence[str], notes: CommitMetadata = None) -> Table:
        """Register existing Parquet files or folders with an unpartitioned table, without copying them."""
        if paths and self.manifest.upserts:
            self.compact()
        absolute_paths = [Location(self.spark, path).absolute() for path in paths]
        return self._publish(notes, folders=[*self.manifest.folders, *absolute_paths])

    def append(self, rows: DataFrame, notes: CommitMetadata = None) -> Table:
        """Append rows, creating the table if it does not exist."""
        return self.draft_append(rows).publish(notes)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        notes: CommitMetadata = None,
        clear: DataFrame | None = None,
    ) -> Table:
        """Replace all stored rows for each key in ``rows``, and delete keys that appear only in ``clear``.

        Write volume scales with the change, not the table. Keys must be non-null, have few rows each, and
        include the column the table is partitioned by.
        """
        return self.draft_upsert(rows, key, clear).publish(notes)

    def draft_append(self, rows: DataFrame) -> StagedWrite:
        """Stage an ``append`` without committing it."""
        self._compact_if_due(key=[])
        folders = self._write_change(rows)
        schema = get_nullable_schema(rows)
        manifest_updates = {
            "schema": self.manifest.schema or schema,
            "folders": [*self.manifest.folders, *folders],
        }
        return StagedWrite(
            read_folders(self.spark, folders, schema),
            partial(self._publish, **manifest_updates),
        )

    def draft_upsert(
        self, rows: DataFrame, key: Sequence[str], clear: DataFrame | None = None
    ) -> StagedWrite:
        """Stage an ``upsert`` without committing it."""
        if self.partitioning and self.partitioning.column not in key:
            raise ValueError(
                f"The key of {self.location.path} must include {self.partitioning.column}"
            )
        if not self.is_written:
            return self.draft_append(rows)
        self._compact_if_due(key)
        changes_df = rows.withColumn("_cleared", F.lit(False))
        if clear is not None:
            changes_df = changes_df.unionByName(
                clear.select(*key, F.lit(True).alias("_cleared")),
                allowMissingColumns=True,
            )
        folders = self._write_change(
            changes_df.withColumn(
                "_version", F.lit(self.manifest.version + 1).cast("bigint")
            )
        )
        staged_df = (
            read_folders(self.spark, folders, get_nullable_schema(changes_df))
            .filter("NOT _cleared")
            .drop("_cleared")
        )
        return StagedWrite(
            staged_df,
            partial(
                self._publish, upserts=[*self.manifest.upserts, *folders], key=list(key)
            ),
        )

    def compact(self, partitions: Collection[str] | None = None) -> Table:
        """Rewrite each given partition (all by default) into a single folder with its upserts merged in."""
        folders, upserts = self.manifest.folders, self.manifest.upserts
        compacted_paths = set(self._within([*folders, *upserts], partitions))
        folders, upserts = (
            [path for path in paths if path not in compacted_paths]
            for paths in (folders, upserts)
        )
        return self._publish(
            folders=[*folders, *self._write_change(self._rows(partitions))],
            upserts=upserts,
        )

    def superseded_folders(self, kept_versions: int = 2) -> list[str]:
        """List folders under the table's location that no retained version references, for a retention job to delete.

        Folders that a running job may still commit are excluded.
        """
        oldest_version = max(self.manifest.version - max(kept_versions, 1) + 1, 0)
        retained_manifests = map(
            self._read_manifest, range(oldest_version, self.manifest.version + 1)
        )
        referenced_paths = {
            path
            for manifest in retained_manifests
            for path in (*manifest.folders, *manifest.upserts)
        }
        version_prefixes = tuple(
            f"v{version}-" for version in range(1, oldest_version + 1)
        )
        write_dirs = [
            self.location / name
            for name in self.location.names()
            if name.startswith(version_prefixes)
        ]
        referenced_parents, candidates = set(map(dirname, referenced_paths)), []
        for write_dir in write_dirs:
            candidates += (
                [write_dir / name for name in write_dir.names()]
                if write_dir.absolute() in referenced_parents
                else [write_dir]
            )
        return [
            folder.path
            for folder in candidates
            if folder.absolute() not in referenced_paths and folder.is_folder()
        ]

    def _rows(
        self,
        partitions: Collection[str] | None,
        matching: DataFrame | None = None,
        labelled: bool = False,
    ) -> DataFrame:
        """Read the given partitions, filtering base rows by ``matching`` before merging in upserts.

        A key hash prefilter runs first to avoid shuffling the table even when ``matching`` is too large to broadcast.
        """
        if not self.exists:
            raise FileNotFoundError(f"No table at {self.location.path}")
        base_df = self._scan(
            self._within(self.manifest.folders, partitions),
            self.manifest.schema,
            labelled,
        )
        columns, key = base_df.columns, self.manifest.key
        if matching is not None:
            base_df = prefilter_by_key_hash(base_df, matching)

        def filter_matching(df: DataFrame) -> DataFrame:
            return (
                df
                if matching is None
                else df.join(matching, matching.columns, "left_semi")
            )

        if not (upsert_folders := self._within(self.manifest.upserts, partitions)):
            return filter_matching(base_df).select(columns)
        upserts_df = self._scan(
            upsert_folders,
            f"{self.manifest.schema}, _version bigint, _cleared boolean",
            labelled,
        )
        version_rank = F.rank().over(
            Window.partitionBy(key).orderBy(F.desc("_version"))
        )
        latest_upserts_df = upserts_df.withColumn("_age", version_rank).filter(
            "_age = 1 AND NOT _cleared"
        )
        unchanged_df = filter_matching(base_df).join(
            upserts_df.select(key), key, "left_anti"
        )
        return (
            filter_matching(latest_upserts_df).select(columns).unionByName(unchanged_df)
        )

    def _scan(self, folders: Sequence[str], schema: str, labelled: bool) -> DataFrame:
        if not labelled:
            return read_folders(self.spark, folders, schema)
        schema = f"{schema}, {self.partitioning.name} int"
        folders_by_write = groupby(folders, dirname)
        scans = [
            self.spark.read.schema(schema).options(basePath=base_path).parquet(*paths)
            for base_path, paths in folders_by_write
        ]
        return reduce(
            DataFrame.union, scans, create_small_dataframe(self.spark, [], schema)
        )

    def _partition_of(self, folder: str) -> str:
        return basename(folder) if self.manifest.partitioning else ""

    def _within(
        self, folders: Sequence[str], partitions: Collection[str] | None
    ) -> list[str]:
        return [
            folder
            for folder in folders
            if partitions is None or self._partition_of(folder) in partitions
        ]

    def _compact_if_due(self, key: Sequence[str]) -> None:
        """Compact the whole table if existing upserts use a different key, otherwise only fragmented partitions.

        Upserts can only be followed by upserts on the same key, as they would mask any other rows with their keys.
        """
        folder_counts = Counter(
            map(self._partition_of, [*self.manifest.folders, *self.manifest.upserts])
        )
        if self.manifest.upserts and self.manifest.key != list(key):
            self.compact()
        elif fragmented_partitions := {
            partition
            for partition, folder_count in folder_counts.items()
            if folder_count >= self.max_folders
        }:
            self.compact(fragmented_partitions)

    def _last_version(self) -> int:
        """Find the latest version by exponential search, since versions are contiguous and streams create many."""

        def is_missing(version: int) -> bool:
            return not self._manifest_file(version).exists()

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _manifest_file(self, version: int) -> Location:
        return self.location / "manifests" / f"{version:010d}.json"

    def _read_manifest(self, version: int) -> Manifest:
        return (
            Manifest(**json.loads(self._manifest_file(version).read_text()))
            if version
            else Manifest()
        )

    def _write_change(self, rows: DataFrame) -> list[str]:
        """Write changed rows, rebalancing first so that each task does not leave a small file in every partition."""
        if self.partitioning:
            rows = rows.select("*", self.partitioning.value).hint(
                "rebalance", self.partitioning.name
            )
        return self._write(rows, self.partitioning)

    def _write(self, rows: DataFrame, partitioning: Partitioning | None) -> list[str]:
        folder = self.location.unique_child(f"v{self.manifest.version + 1}")
        path = folder.absolute()
        if partitioning is None:
            rows.write.options(**PARQUET_OPTIONS).parquet(path)
            return [path]
        output_df = rows.withColumn(partitioning.name, partitioning.value)
        output_df.write.options(**PARQUET_OPTIONS).parquet(
            path, partitionBy=partitioning.name
        )
        return [
            f"{path}/{name}"
            for name in folder.names()
            if name.startswith(partitioning.name)
        ]

    def _publish(self, notes: CommitMetadata = None, **manifest_updates: Any) -> Table:
        return self._advance(
            dataclasses.replace(
                self.manifest, notes={**self.notes, **(notes or {})}, **manifest_updates
            )
        )

    def _advance(self, manifest: Manifest) -> Table:
        manifest = dataclasses.replace(manifest, version=self.manifest.version + 1)
        self._guard()
        self._manifest_file(manifest.version).create(
            json.dumps(dataclasses.asdict(manifest))
        )
        self.manifest = manifest
        return self
