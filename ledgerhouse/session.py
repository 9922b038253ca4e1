"""SparkSession setup and configuration tuned for the warehouse."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Write a fact table's year partitions and a load's parts concurrently to avoid sorting the rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # A daily run compiles more distinct stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs several JVM round trips per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A transaction takes about 16 bytes in Parquet but over 200 in a sort, so Spark's default partition sizes would spill.
BYTES_PER_TASK = 16 << 20
_PARTITION_SIZE_CONFIG_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

# Table write options. A row group is read by a single task, so its size is capped at BYTES_PER_TASK.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": BYTES_PER_TASK,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned SparkSession. This is optional: the library returns the same results on any session."""
    builder = SparkSession.builder.appName("ledgerhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark config value within a ``with`` block. Use only for settings that do not affect results."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if original_value != value:
            spark.conf.set(name, original_value)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap the scan and advisory shuffle partition sizes at ``BYTES_PER_TASK`` within a ``with`` block."""
    sizes = {name: spark.conf.get(name, None) for name in _PARTITION_SIZE_CONFIG_KEYS}
    to_override = {
        name: size
        for name, size in sizes.items()
        if size is None or _parse_byte_size(size) > BYTES_PER_TASK
    }
    for name in to_override:
        spark.conf.set(name, str(BYTES_PER_TASK))
    try:
        yield
    finally:
        for name, size in to_override.items():
            if size is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, size)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)
