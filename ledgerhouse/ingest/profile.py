"""Detect schema drift in landed files before they are loaded."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.concurrency import run_concurrently
from ledgerhouse.functions.columns import alias_columns, sum_or_zero
from ledgerhouse.functions.delimited import field_text
from ledgerhouse.ingest.records import split_records
from ledgerhouse.sources.landing import LandedFile
from ledgerhouse.sources.scratch import create_small_dataframe

_COLUMNS_SCHEMA = (
    "file_number int, file_id bigint, column_name string, status string, position int"
)


def profile_columns(spark: SparkSession, files: Sequence[LandedFile]) -> DataFrame:
    """Profile each file's actual and expected columns: status, position, empty count, distinct count and max length.

    Files with an invalid header are skipped. Metrics cover only structurally valid records.
    """
    headers = run_concurrently(spark, lambda file: file.header, files)
    parseable_files = [
        file for file, header in zip(files, headers, strict=True) if header is not None
    ]
    metrics = {
        "empty_values": sum_or_zero("count", where=F.col("field") == ""),
        "distinct_values": F.count_if(F.col("field") != ""),
        "max_length": F.max(F.length(field_text(F.col("field")))),
    }
    metrics_df = (
        split_records(spark, parseable_files)
        # A non-outer explode would add a filter that splits every line a second time.
        .select("file_number", F.posexplode_outer("fields").alias("place", "field"))
        .groupBy("file_number", "place", "field")
        .count()
        .groupBy("file_number", (F.col("place") + 1).alias("position"))
        .agg(*alias_columns(metrics))
    )
    metrics_if_present = {
        name: F.when(F.isnotnull("position"), F.zeroifnull(name)) for name in metrics
    }
    return (
        create_small_dataframe(
            spark, _iter_column_statuses(parseable_files), _COLUMNS_SCHEMA
        )
        .join(metrics_df, ["file_number", "position"], "left")
        .select(
            "file_id",
            "column_name",
            "status",
            "position",
            *alias_columns(metrics_if_present),
        )
    )


def _iter_column_statuses(files: Sequence[LandedFile]) -> Iterator[tuple]:
    for file_number, file in enumerate(files):
        expected_headers = file.source.headers
        for position, name in enumerate(file.header, start=1):
            if name:
                yield file_number, file.file_id, name, (
                    "present" if name in expected_headers else "undeclared"
                ), position
        for name in expected_headers:
            if name not in file.header:
                yield file_number, file.file_id, name, "missing", None
