"""Joins whose cost stays bounded when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.sources.scratch import materialize


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str] | Column, how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    Adaptive query execution broadcasts the lookup table if it is small, and otherwise splits skewed partitions
    of ``df``. Splitting requires both sides to come directly from a shuffle, which is not the case for a table
    that was just grouped or deduplicated on the join key. The rebalance hint adds that shuffle.
    """
    return df.join(lookup_df.hint("rebalance"), on, how)


def join_as_of(
    df: DataFrame, versions: DataFrame, key: str, date_col: str, how: str = "left"
) -> DataFrame:
    """Join each row to the versions valid on its date, from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    A null bound means unbounded. Each row is compared only with versions that have the same key.
    """
    versions = versions.withColumnsRenamed(
        {key: "_key", "valid_from": "_from", "valid_to": "_to"}
    )
    has_started = F.col("_from").isNull() | (F.col("_from") <= F.col(date_col))
    has_not_ended = F.col("_to").isNull() | (F.col(date_col) < F.col("_to"))
    join_condition = (F.col(key) == F.col("_key")) & has_started & has_not_ended
    return lookup(df, versions, join_condition, how).drop("_key", "_from", "_to")


def aggregate_days_around_anchors(
    df: DataFrame,
    date_col: str,
    anchors: DataFrame,
    anchor_col: str,
    *,
    key: str,
    span: range,
    totals: Sequence[Column],
) -> DataFrame:
    """Compute daily ``totals`` for rows whose offset in days from an anchor date of the same key is in ``span``.

    Returns one row per key, anchor date and day, with the offset as ``days_apart``. Dates are bucketed by the
    span length, and rows in buckets outside every anchor's span are filtered out first. Daily aggregates are
    then joined to distinct anchors, which avoids a row explosion for keys with many rows and many anchors.
    """

    def date_bucket(column: str, offset: int = 0) -> Column:
        return F.floor((F.unix_date(column) + offset) / len(span))

    overlapping_buckets = F.explode(
        F.sequence(date_bucket(anchor_col, span[0]), date_bucket(anchor_col, span[-1]))
    )
    anchor_buckets = materialize(
        anchors.select(key, anchor_col)
        .distinct()
        .withColumn("_bucket", overlapping_buckets)
    )
    return (
        df.withColumn("_bucket", date_bucket(date_col))
        .join(anchor_buckets, [key, "_bucket"], "left_semi")
        .groupBy(key, date_col)
        .agg(*totals)
        .withColumn("_bucket", date_bucket(date_col))
        .join(anchor_buckets, [key, "_bucket"])
        .withColumn("days_apart", F.datediff(date_col, anchor_col))
        .filter(F.col("days_apart").between(span[0], span[-1]))
        .drop("_bucket")
    )
