"""Partitioning schemes for stored Parquet tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Session config key for the number of consecutive IDs per partition. A table keeps the value it was created with.
IDS_PER_PARTITION = "spark.ledgerhouse.idsPerPartition"
DEFAULT_IDS_PER_PARTITION = 65_536

# ID ranges wrap around at this limit, which bounds the partition count even for sparse IDs.
MAX_ID_PARTITIONS = 4096


class Partitioning(NamedTuple):
    """A partition spec: the partition column ``name``, derived from a source ``column`` by a SQL ``expression``."""

    name: str
    column: str
    expression: str

    @property
    def value(self) -> Column:
        """The integer partition value of a row, or -1 if the expression is null."""
        return F.coalesce(F.expr(self.expression).cast("int"), F.lit(-1)).alias(
            self.name
        )

    def folders_of(self, df: DataFrame) -> set[str]:
        """Collect the partition folder names for ``df``. The date range or ``MAX_ID_PARTITIONS`` bounds their count."""
        return {
            f"{self.name}={value}"
            for (value,) in df.select(self.value).distinct().collect()
        }


def by_year(date_column: str) -> Partitioning:
    """Partition by the year of a date column."""
    return Partitioning("partition_year", date_column, f"year({date_column})")


def by_month(date_column: str) -> Partitioning:
    """Partition by the year and month of a date column."""
    return Partitioning(
        "partition_month",
        date_column,
        f"year({date_column}) * 100 + month({date_column})",
    )


def by_id_range(spark: SparkSession, key: str) -> Partitioning:
    """Partition by ID range. IDs are assigned in booking order, so each load touches few partitions."""
    range_size = int(spark.conf.get(IDS_PER_PARTITION, str(DEFAULT_IDS_PER_PARTITION)))
    return Partitioning(
        "partition_ids", key, f"pmod({key} DIV {range_size}, {MAX_ID_PARTITIONS})"
    )
