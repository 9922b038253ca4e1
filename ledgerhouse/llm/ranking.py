"""Ranks and running totals within groups of any size, in built-in functions only.

A group is cut into ordered blocks. Windows run within a block, and one row per block carries the total across.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.llm.frames import get_shuffle_partitions

BLOCKS_PER_PARTITION = 8


def get_block_count(rows: DataFrame) -> int:
    """A power of two that is large enough to spread one group evenly over all tasks."""
    return 1 << (BLOCKS_PER_PARTITION * get_shuffle_partitions(rows) - 1).bit_length()


def hash_block(rows: DataFrame, hashed: str) -> Column:
    """The leading bits of a 64-bit hash: blocks of equal size that follow the order of the hash."""
    return F.shiftright(hashed, 65 - get_block_count(rows).bit_length())


def with_running_totals(rows: DataFrame, value: Column) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the group as ``before``, and over all of them as ``total``.

    The rows bring a ``group`` and a ``block``, neither null, and their ``order`` within the block. Tied rows get
    distinct places. The result does not depend on where the blocks are cut. The rows are read twice.
    """
    whole_group = Window.partitionBy("group")
    earlier_blocks = F.sum("in_block").over(whole_group.orderBy("block")) - F.col(
        "in_block"
    )
    blocks = (
        rows.groupBy("group", "block")
        .agg(F.sum(value).alias("in_block"))
        .select(
            "group",
            "block",
            earlier_blocks.alias("before"),
            F.sum("in_block").over(whole_group).alias("total"),
        )
    )
    so_far = (
        Window.partitionBy("group", "block")
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    before = F.col("before") + F.sum(value).over(so_far) - value
    return rows.join(blocks, ["group", "block"]).withColumn("before", before)


def with_ranks(rows: DataFrame) -> DataFrame:
    """As ``with_totals``, counting rows: ``before`` is the rank from 0 and ``total`` the size of the group."""
    return with_running_totals(rows, F.lit(1))
