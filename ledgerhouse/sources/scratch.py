"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager, ExitStack
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerhouse.session import setting
from ledgerhouse.sources.filesystem import Location

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", spark_context.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerhouse-"))
        folder = spark_context.getCheckpointDir()
    return Location(spark, folder)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty subfolder of the checkpoint folder, to be deleted when the application exits."""
    return get_shared_folder(spark).temporary_child(prefix).path


def temporary_folder(
    spark: SparkSession, prefix: str
) -> AbstractContextManager[Location]:
    """Create an empty checkpoint subfolder scoped to a ``with`` block, so that streaming jobs do not leak folders."""
    return get_shared_folder(spark).passing_child(prefix)


def materialize(rows: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. ``folder`` must be empty and defaults to a new scratch folder.

    This truncates the lineage, avoids recomputation across consumers, and gives the planner accurate size
    statistics, so that it broadcasts the result exactly when it is small enough.
    """
    spark = rows.sparkSession
    path = folder.path if folder else create_scratch_folder(spark, "step")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class IntermediateResults:
    """Context manager that materializes and cleans up the intermediate results of a multi-step job.

    Writing to an existing name replaces that result, so a loop keeps only its latest iteration on disk. All
    results are deleted when the ``with`` block exits, so call ``materialize`` on anything the job returns.
    Within the block, Spark also deletes each step's shuffle files as soon as the step completes.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._held: dict[str, ExitStack] = {}
        self._all = ExitStack()

    def __enter__(self) -> IntermediateResults:
        self._all.enter_context(
            setting(self._spark, _SHUFFLE_CLEANUP_CONFIG_KEY, "true")
        )
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._all.close()

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` under ``name``. They may safely be derived from the result that they replace."""
        cleanup_stack = self._all.enter_context(ExitStack())
        materialized = materialize(
            rows, cleanup_stack.enter_context(temporary_folder(self._spark, name))
        )
        self._held.get(name, ExitStack()).close()
        self._held[name] = cleanup_stack
        return materialized


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow so that no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
