"""Copies of tables with nulls replaced by type defaults, for consumers that cannot handle nulls."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerhouse.operators.reshape import TYPE_DEFAULTS, fill_type_defaults
from ledgerhouse.sources.warehouse import Warehouse

# Null is meaningful in these columns: it marks an unmapped status and an open version, respectively.
MEANINGFUL_NULLS = ("loan_status_update", "loan_status_effective_to")

FILL_REPORT_SCHEMA = (
    "table_name string, column_name string, row_count bigint, filled_values bigint, default_values bigint, "
    "null_values bigint"
)


def publish_with_defaults(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    excluded_columns: Collection[str] = MEANINGFUL_NULLS,
) -> list[tuple]:
    """Fill nulls with type defaults, overwrite ``<name>_filled`` and return fill statistics for each column.

    The result matches ``FILL_REPORT_SCHEMA``. Input nulls are counted during the write, so ``df`` is evaluated
    only once; the other counts are computed from the written table.
    """
    observation = Observation()
    observed_df = df.observe(
        observation,
        *(F.count_if(F.isnull(column)).alias(column) for column in df.columns),
    )
    stored_df = (
        warehouse.table(f"{name}_filled")
        .replace(fill_type_defaults(observed_df, excluded_columns))
        .read()
    )
    count_exprs = (
        F.array(
            F.count_if(F.col(column) == TYPE_DEFAULTS[dtype]),
            F.count_if(F.isnull(column)),
        )
        for column, dtype in stored_df.dtypes
    )
    row_count, *column_counts = stored_df.agg(F.count("*"), *count_exprs).first()
    input_null_counts = observation.get if row_count else {}
    return [
        (
            name,
            column,
            row_count,
            0 if column in excluded_columns else input_null_counts.get(column, 0),
            *counts,
        )
        for column, counts in zip(stored_df.columns, column_counts, strict=True)
    ]
