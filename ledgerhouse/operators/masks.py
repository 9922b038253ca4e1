"""Bitmaps for broadcasting integer sets that would otherwise be too large.

A bitmap is a DataFrame with one row per non-empty range of 64 integers: its index in ``_word``, its bits in ``_mask``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size of the hash filter in bits, which caps it at about a million masks regardless of the number of keys.
_HASH_FILTER_BITS = 1 << 26


def word_index(value: Column) -> Column:
    """Return the index of the 64-bit word that contains ``value``."""
    return F.shiftright(value, 6)


def bit_mask(value: Column) -> Column:
    """Return a mask with only the bit for ``value`` set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )


def filter_by_masks(
    df: DataFrame, value: Column, masks: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose ``value`` is in the bitmap, or drop them with ``left_anti``. ``masks`` must fit in a broadcast."""
    is_member = (word_index(value) == F.col("_word")) & (
        bit_mask(value).bitwiseAND(F.col("_mask")) != 0
    )
    return df.join(F.broadcast(masks), is_member, how)


def prefilter_by_key_hash(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows that match ``keys`` without shuffling ``df``. Hash collisions may cause false positives.

    Rows with the same values in the key columns are either all kept or all dropped.
    """
    bit_index = F.pmod(F.xxhash64(*keys.columns), F.lit(_HASH_FILTER_BITS))
    cast_keys = keys.select(
        *(
            F.col(name).try_cast(df.schema[name].dataType).alias(name)
            for name in keys.columns
        )
    )
    return filter_by_masks(
        df,
        bit_index,
        cast_keys.groupBy(word_index(bit_index).alias("_word")).agg(
            F.bit_or(bit_mask(bit_index)).alias("_mask")
        ),
    )
