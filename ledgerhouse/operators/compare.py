"""Row-level change detection between a table's states before and after a merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import sum_or_zero, sums
from ledgerhouse.operators.masks import prefilter_by_key_hash

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

# Ids that differ only in this many low-order bits belong to the same block.
_BLOCK_BITS = 5


def label_changes(
    after: DataFrame,
    before: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Label each row of ``after`` as inserted, updated or unchanged, using null-safe comparisons."""
    values = F.struct(*compare_cols)
    previous_values = F.col("_values")
    previous = before.select(
        *(F.col(column).alias(f"_{column}") for column in key), values.alias("_values")
    )
    join_condition = [F.col(column).eqNullSafe(F.col(f"_{column}")) for column in key]
    change_type = (
        F.when(previous_values.isNull(), INSERTED)
        .when(previous_values == values, UNCHANGED)
        .otherwise(UPDATED)
    )
    return after.join(previous, join_condition, "left").select(
        *after.columns, change_type.alias(output_col)
    )


def count_changes(
    after: DataFrame, before: DataFrame, clustered_by: str | None = None
) -> DataFrame:
    """Return one row with the ``row_count`` of ``after``, ``rows_added`` and ``rows_removed``, counting duplicates.

    Rows are shuffled as 64-bit hashes of all columns, so an added and a removed row collide and cancel out with
    probability 1 in 2**64. ``clustered_by`` names an id column by which the stored data is mostly sorted. If given,
    hashes are first summed per block of adjacent ids, and only blocks whose checksums differ are compared row by row.
    """
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = F.xxhash64(*after.columns, *map(F.isnull, after.columns))
    block = F.shiftright(clustered_by, _BLOCK_BITS) if clustered_by else F.lit(0)
    hashes = after.select(block, row_hash, F.lit(1)).union(
        before.select(block, row_hash, F.lit(-1))
    )
    hashes = hashes.toDF("block", "digest", "gained")
    delta = F.col("gained")
    if clustered_by:
        hash_halves = {
            "high": F.shiftright("digest", 32) * delta,
            "low": F.col("digest") % 2**32 * delta,
        }
        checksums = (
            hashes.withColumns(hash_halves)
            .groupBy("block")
            .agg(*sums("gained", *hash_halves))
        )
        hashes = prefilter_by_key_hash(
            hashes,
            checksums.filter("gained <> 0 OR high <> 0 OR low <> 0").select("block"),
        )
    counts = (
        F.lit(0),
        sum_or_zero(delta, where=delta > 0),
        sum_or_zero(-delta, where=delta < 0),
    )
    changes = hashes.groupBy("digest").agg(*sums("gained")).agg(*counts)
    row_count_df = after.selectExpr(
        "count(*) AS row_count", "0L AS rows_added", "0L AS rows_removed"
    )
    return row_count_df.union(changes).agg(*sums(*row_count_df.columns))
