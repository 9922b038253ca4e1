"""DataFrame reshaping operations that need no shuffle."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import ColumnOrName, alias_columns

# Per-type replacements for nulls, for sinks with non-nullable columns.
TYPE_DEFAULTS = {
    "string": "",
    "int": 0,
    "bigint": 0,
    "double": 0.0,
    "date": date(1970, 1, 1),
}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def wide_to_long(
    df: DataFrame,
    key: str,
    period_col: str,
    measures: Mapping[int, Mapping[str, ColumnOrName]],
) -> DataFrame:
    """Unpivot to one row per key and period in one scan. ``measures`` maps each period to its measure columns."""
    periods = [
        F.struct(F.lit(value).alias(period_col), *alias_columns(columns))
        for value, columns in measures.items()
    ]
    return df.select(key, F.inline(F.array(*periods)))


def fill_type_defaults(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Fill nulls with the default for each column's type, skipping the columns in ``exclude``."""
    dtypes = {name: dtype for name, dtype in df.dtypes if name not in exclude}
    return df.withColumns(
        {
            name: F.coalesce(name, F.lit(TYPE_DEFAULTS[dtype]))
            for name, dtype in dtypes.items()
        }
    )
