"""Sharding by proportional stratified interleaving, so each shard preserves the corpus's source distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.frames import ROW_COLUMN, named, row_hash, unwrap_rows, wrap_rows
from ledgerhouse.llm.ranking import get_block_count, hash_block, with_ranks
from ledgerhouse.sources.scratch import materialize


def interleave_into_shards(
    df: DataFrame, num_shards: int, *, source: str = "source", seed: int = 0
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a ``slot``, its consecutive position within that shard.

    Rows are shuffled using the seed and ranked within each source. Rank ``r`` of ``n`` becomes the fractional rank
    ``(r + phase) / n``, where the phase is a seeded offset between 0 and 1 that prevents small sources from
    clustering at the same position. All rows are sorted by fractional rank and split into contiguous ranges whose
    row counts differ by at most one. Any contiguous range, including a shard or part of one, contains each source
    in proportion to its size.

    Null is treated as a separate source. Duplicate rows get distinct slots. If there are fewer rows than shards,
    some shards are empty. The result is deterministic for the same rows and seed, regardless of input partitioning.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    hashed_df = wrap_rows(df, group=F.struct(named(source)), order=row_hash(df, seed))
    source_ranks_df = with_ranks(hashed_df.withColumn("block", hash_block(df, "order")))
    phase = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "group"), 11) / 2.0**53
    fraction = (F.col("before") + phase) / F.col("total")
    ranked_df = materialize(
        source_ranks_df.select(
            ROW_COLUMN, F.struct(fraction.alias("fraction"), "order").alias("order")
        )
    )

    block = F.floor(F.col("order.fraction") * get_block_count(df))
    global_ranks_df = with_ranks(
        ranked_df.withColumns({"group": F.lit(0), "block": block})
    )
    sharded_df = global_ranks_df.withColumn(
        "shard", F.expr(f"before * {num_shards} DIV total")
    )
    shard_offset = F.expr(f"(shard * total + {num_shards - 1}) DIV {num_shards}")
    return unwrap_rows(
        sharded_df,
        shard=F.col("shard").cast("int"),
        slot=F.col("before") - shard_offset,
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Rows are in slot order when files are read by name."""
    sharded_df.sort("shard", "slot").write.partitionBy("shard").parquet(output_dir)
