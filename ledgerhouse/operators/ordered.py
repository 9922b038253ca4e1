"""Exact running totals, lagged values and percentiles over groups of any size.

A window function processes a whole group in one task, so large groups are range-partitioned into blocks of
similar size. Windows run within blocks, and only one or two rows per block are needed to combine the results.
Block boundaries come from a sample, which affects task balance but never the result.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import ColumnOrName, alias_columns, as_column

BLOCK_COLUMN = "_block"

MIN_BLOCKS = 32
MAX_BLOCKS = 10_000
SAMPLED_ROWS_PER_BLOCK = 100


def position_by_day(date_col: str, id_col: str) -> Column:
    """Return a numeric position that is non-decreasing in (date, id) order, so one day can span several blocks."""
    return F.unix_date(date_col) + F.log1p(F.greatest(id_col, F.lit(0))) / 64


def with_blocks(
    df: DataFrame,
    position: ColumnOrName,
    group_cols: Sequence[str] = (),
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add a block id that is non-decreasing in ``position``, which must be numeric and non-null.

    With ``group_cols``, only groups larger than the average block size are split; the others get a single block.
    If given, ``sample_from`` is sampled instead of ``df``. It should be cheaper to read and similarly distributed.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = min(max(num_partitions, MIN_BLOCKS), MAX_BLOCKS)
    group_hash = F.xxhash64(F.lit(0), *group_cols)
    # Adding 0 normalizes -0.0 to 0.0: SQL treats them as equal, but Bucketizer does not.
    position = as_column(position).cast("double") + 0.0

    source = df if sample_from is None else sample_from
    fraction = min(1.0, num_blocks * SAMPLED_ROWS_PER_BLOCK / max(source.count(), 1))
    sample = (
        source.sample(fraction, seed=0)
        .select(group_hash.alias("group"), position.alias("position"))
        .dropna()
    )
    groups, positions = (column.to_numpy() for column in sample.toArrow().columns)
    unique_groups, group_sizes = np.unique(groups, return_counts=True)
    large_groups = unique_groups[group_sizes * num_blocks >= len(groups)]
    if group_cols and not large_groups.size:
        return df.withColumn(BLOCK_COLUMN, F.lit(0))

    large_group_positions = (
        positions[np.isin(groups, large_groups)] if large_groups.size else [0.0]
    )
    boundaries = np.unique(
        np.quantile(
            large_group_positions, np.arange(1, num_blocks) / num_blocks, method="lower"
        )
    )
    bucketizer = Bucketizer(
        splits=[-np.inf, *boundaries.tolist(), np.inf],
        inputCol="_position",
        outputCol=BLOCK_COLUMN,
    )
    block = F.col(BLOCK_COLUMN).cast("int")
    if group_cols:
        block = F.when(group_hash.isin(large_groups.tolist()), block).otherwise(0)
    return (
        bucketizer.transform(df.withColumn("_position", position))
        .withColumn(BLOCK_COLUMN, block)
        .drop("_position")
    )


def with_running_total(
    blocked_df: DataFrame,
    value: ColumnOrName,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the running total of ``value``, including the current row. Materialize ``blocked_df``: it is read twice."""
    running_window = (
        Window.partitionBy(*group_cols, BLOCK_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = _block_totals(blocked_df, value, group_cols).select(
        *group_cols, BLOCK_COLUMN, "_before"
    )
    return (
        blocked_df.join(offsets, [*group_cols, BLOCK_COLUMN])
        .withColumn(output_col, F.col("_before") + F.sum(value).over(running_window))
        .drop(BLOCK_COLUMN, "_before")
    )


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], position_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, ordered by a numeric column without ties. Materialize ``df`` first."""
    return with_running_total(
        with_blocks(df, position_col, group_cols),
        F.lit(1),
        group_cols,
        [position_col],
        output_col,
    )


def with_previous_value(
    blocked_df: DataFrame,
    value: ColumnOrName,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    keep: Column | None = None,
) -> DataFrame:
    """Add the previous row's ``value``, or null for the first row of a group. ``order_by`` must have no ties.

    A second window over the first and last row of each block carries values across block boundaries. ``keep``
    filters the result and is also applied early, so fewer rows go through that second shuffle.
    """
    keep = F.lit(True) if keep is None else keep
    marker = F.lit(True)
    block_window = Window.partitionBy(*group_cols, BLOCK_COLUMN).orderBy(*order_by)
    is_first = F.col("_first")
    is_boundary = F.col("_first") | F.col("_last")
    boundary_window = Window.partitionBy(
        *group_cols, F.when(~is_boundary, F.col(BLOCK_COLUMN))
    ).orderBy(*order_by)
    boundary_flags = {
        "_first": F.lag(marker).over(block_window).isNull(),
        "_last": F.lead(marker).over(block_window).isNull(),
    }
    return (
        blocked_df.withColumns(
            {output_col: F.lag(value).over(block_window), **boundary_flags}
        )
        .filter(is_boundary | keep)
        .withColumn(
            output_col,
            F.when(is_first, F.lag(value).over(boundary_window)).otherwise(
                F.col(output_col)
            ),
        )
        .filter(keep)
        .drop(BLOCK_COLUMN, *boundary_flags)
    )


def exact_percentiles(
    df: DataFrame, value_col: str, group_cols: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute each group's ``count`` and exact nearest-rank percentiles, as ``p<percent>`` columns.

    Per-block counts identify the blocks that contain a target rank, and only their distinct values are sorted.
    Materialize ``df`` first, as it is read several times.
    """
    blocked_df = with_blocks(df.select(*group_cols, value_col), value_col)
    block_offset = F.col("_before")
    cumulative_count = F.col("_reached")
    ranks = {
        f"p{percent}": F.expr(f"(_group_total * {percent} + 99) DIV 100")
        for percent in percents
    }
    contains_rank = (
        rank.between(block_offset + 1, block_offset + F.col("_block_total"))
        for rank in ranks.values()
    )
    target_blocks = _block_totals(blocked_df, F.lit(1), group_cols).filter(
        reduce(operator.or_, contains_rank)
    )
    percentiles = {
        name: F.min(F.when(cumulative_count >= rank, F.col(value_col)))
        for name, rank in ranks.items()
    }
    return (
        blocked_df.join(target_blocks, [*group_cols, BLOCK_COLUMN], "left_semi")
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_copies"), F.max(BLOCK_COLUMN).alias(BLOCK_COLUMN))
        .join(target_blocks, [*group_cols, BLOCK_COLUMN])
        .withColumn(
            "_reached",
            block_offset
            + F.sum("_copies").over(
                Window.partitionBy(*group_cols, BLOCK_COLUMN).orderBy(value_col)
            ),
        )
        .groupBy(*group_cols)
        .agg(F.max("_group_total").alias("count"), *alias_columns(percentiles))
    )


def _block_totals(
    blocked_df: DataFrame, value: ColumnOrName, group_cols: Sequence[str]
) -> DataFrame:
    """Compute totals and offsets with one row per block, so each group's window has at most ``MAX_BLOCKS`` rows."""
    group_window = Window.partitionBy(*group_cols)
    return (
        blocked_df.groupBy(*group_cols, BLOCK_COLUMN)
        .agg(F.sum(value).alias("_block_total"))
        .withColumn(
            "_before",
            F.sum("_block_total").over(group_window.orderBy(BLOCK_COLUMN))
            - F.col("_block_total"),
        )
        .withColumn("_group_total", F.sum("_block_total").over(group_window))
    )
