"""Parse text lines into typed records and tag malformed records with a rejection reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import alias_columns, built_once
from ledgerhouse.functions.delimited import NUMBER_PATTERNS, parse_field, split_fields
from ledgerhouse.sources.landing import LandedFile, read_lines
from ledgerhouse.sources.schemas import BY_NAME, Source
from ledgerhouse.sources.scratch import create_small_dataframe

SHAPE = "shape"
MISSING_ID = "missing_id"
BAD_NUMBER = "bad_number"

_LAYOUT_SCHEMA = "load_date date, file string, file_id bigint, file_number int, width int, places array<int>"


def split_records(spark: SparkSession, files: Sequence[LandedFile]) -> DataFrame:
    """Read the files and split each line into ``fields``, which is null if the quoting or field count is invalid.

    ``file_number`` is the file's index in ``files``. ``places`` holds the field index of each declared
    column, or -1 if the column is missing from the file.
    """
    layouts = create_small_dataframe(
        spark,
        (_get_file_layout(file, index) for index, file in enumerate(files)),
        _LAYOUT_SCHEMA,
    )
    return (
        read_lines(spark, files)
        # Safe to broadcast: one row per file, and the file list is already in driver memory.
        .join(F.broadcast(layouts), ["load_date", "file"])
        .withColumn("fields", _split_line())
        .withColumn("fields", F.expr("if(array_size(fields) = width, fields, NULL)"))
    )


def parse_records(
    spark: SparkSession, files: Sequence[LandedFile], source: Source
) -> DataFrame:
    """Parse one source's files into its declared columns. Runs entirely in the JVM, without a shuffle.

    Malformed records also carry their ``line_text``, the first applicable ``reason``, and its ``bad_column``.
    """
    raw_fields, parsed_values, parse_error = _build_parse_expressions(source.name)
    return (
        split_records(spark, files)
        .select("*", *raw_fields)
        .select("*", *parsed_values)
        .withColumn("fault", parse_error)
        .selectExpr(
            *source.columns,
            "load_date",
            "line_no",
            "file_id",
            "file_number",
            "if(fault IS NULL, NULL, line_text) AS line_text",
            "fault[0] AS reason",
            "fault[1] AS bad_column",
        )
    )


def _get_file_layout(file: LandedFile, file_number: int) -> tuple:
    """Return the file's layout row. An unusable header gives a null width, so every line fails the field count check."""
    header = file.header or []
    field_indices = [
        header.index(name) if name in header else -1 for name in file.source.headers
    ]
    return (
        file.load_date,
        file.name,
        file.file_id,
        file_number,
        len(header) or None,
        field_indices,
    )


@built_once
def _split_line() -> Column:
    return split_fields(F.col("line_text"))


@built_once
def _build_parse_expressions(
    source_name: str,
) -> tuple[list[Column], list[Column], Column]:
    """Build expressions for the raw fields, their parsed values, and the record's first error as [reason, column]."""
    source = BY_NAME[source_name]
    field_exprs = {
        f"{name}_field": F.expr(f"get(fields, places[{index}])")
        for index, name in enumerate(source.columns)
    }
    fields = {name: F.col(f"{name}_field") for name in source.columns}
    value_exprs = {
        name: parse_field(fields[name], data_type)
        for name, data_type in source.columns.items()
    }

    error = F.when(F.isnull("fields"), F.lit([SHAPE, None]))
    error = error.when(
        fields[source.key].isNull() | (fields[source.key] == ""),
        F.lit([MISSING_ID, source.key]),
    )
    for name, data_type in source.columns.items():
        if data_type in NUMBER_PATTERNS:
            error = error.when(
                F.isnull(name) & (fields[name] != ""), F.lit([BAD_NUMBER, name])
            )
    return alias_columns(field_exprs), alias_columns(value_exprs), error
