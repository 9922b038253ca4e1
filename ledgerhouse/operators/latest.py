"""Deduplicate versioned data to one row per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import ColumnOrName
from ledgerhouse.operators.masks import bit_mask, filter_by_masks, word_index
from ledgerhouse.sources.scratch import materialize

# Maximum number of duplicate-id bitmasks to broadcast (two bigints each). Affects performance only, never results.
MAX_MASKS = 4_000_000


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key according to ``order_by``.

    Spark plans the filter as a group limit that also runs before the shuffle, so each task shuffles one row
    per key regardless of the number of duplicates. Columns not used downstream are pruned.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def latest_per_key(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key, keeping only one row on ties."""
    return first_per_key(df, key, [F.desc(column) for column in version_cols])


def latest_per_id(
    df: DataFrame,
    key: str,
    version_cols: Sequence[str],
    keep: Callable[[DataFrame], DataFrame] = materialize,
    max_masks: int = MAX_MASKS,
) -> DataFrame:
    """Deduplicate like ``latest_per_key``, optimized for materialized data with a mostly unique bigint id.

    A scan of the id column encodes duplicate ids as bitmasks, which ``keep`` materializes. Only matching rows are sorted
    and shuffled; the rest keep their partitioning and order. Falls back to a full shuffle above ``max_masks`` masks.
    """
    row_id = F.zeroifnull(key)
    masks = keep(_build_duplicate_id_masks(df, row_id))
    if masks.count() > max_masks:
        return latest_per_key(df, [key], version_cols)
    unique_rows, duplicate_candidates = (
        filter_by_masks(df, row_id, masks, how) for how in ("left_anti", "left_semi")
    )
    return unique_rows.union(latest_per_key(duplicate_candidates, [key], version_cols))


def filter_newer_rows(
    df: DataFrame, existing_df: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, unless ``existing_df`` already has the same or a newer version."""
    existing_versions = existing_df.groupBy(key).agg(
        F.max(F.struct(*version_cols)).alias("_stored")
    )
    return (
        latest_per_key(df, [key], version_cols)
        .join(existing_versions, key, "left")
        .filter(
            F.col("_stored").isNull() | (F.struct(*version_cols) > F.col("_stored"))
        )
        .select(df.columns)
    )


def _build_duplicate_id_masks(df: DataFrame, row_id: Column) -> DataFrame:
    """Build bitmasks that cover every duplicate id, possibly with false positives.

    An id that occurs twice is set in the OR of its word's bits but not in their XOR. If those duplicates do not
    explain the word's row count, some id occurs three or more times, and every id present in the word is included.
    """
    bit = bit_mask(row_id)
    present_bits = F.col("present")
    aggregates = (
        F.count("*").alias("rows"),
        F.bit_or(bit).alias("present"),
        F.bit_xor(bit).alias("odd"),
    )
    even_count_bits = present_bits.bitwiseXOR(F.col("odd"))
    mask = F.when(
        F.col("rows") == F.bit_count(present_bits) + F.bit_count(even_count_bits),
        even_count_bits,
    ).otherwise(present_bits)
    words = df.groupBy(word_index(row_id).alias("_word")).agg(*aggregates)
    return words.select("_word", mask.alias("_mask")).filter("_mask <> 0")
