"""Helpers for passing input columns through an operator without column name collisions."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import ColumnOrName, alias_columns

ROW_COLUMN = "row"


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(named(name), F.lit(""))


def wrap_rows(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add working columns alongside it, avoiding name collisions."""
    return df.select(F.struct("*").alias(ROW_COLUMN), *alias_columns(working_columns))


def unwrap_rows(df: DataFrame, *kept: str, **results: ColumnOrName) -> DataFrame:
    """Flatten the ``row`` struct and append the result columns, which replace input columns of the same name."""
    results = {name: name for name in kept} | results
    replaced = {name.lower() for name in results}
    input_cols = [
        name
        for name in df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in replaced
    ]
    return df.select(
        *(F.col(ROW_COLUMN).getField(name).alias(name) for name in input_cols),
        *alias_columns(results),
    )


def row_hash(df: DataFrame, seed: int) -> Column:
    """Return a seeded 64-bit hash of all columns, to distinguish rows with duplicate or null ids."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        value = (
            named(name).cast("string")
            if re.search(r"map<|variant", dtype)
            else named(name)
        )
        hash_inputs += [value.isNull(), value]
    return F.xxhash64(F.lit(seed), *hash_inputs)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
