"""Calendar operators for data already aggregated to one row per key and day or month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.dates import calendar_months_between


def explode_months(
    df: DataFrame, start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Explode each row into one per month from ``start_col`` through ``end_col``, dated the first of the month."""
    return (
        df.withColumn(
            "_step",
            F.explode(
                F.sequence(F.lit(0), calendar_months_between(start_col, end_col))
            ),
        )
        .withColumn(
            output_col, F.add_months(F.trunc(start_col, "month"), F.col("_step"))
        )
        .drop("_step")
    )


def trailing_sum(value_col: str, key: str, day_col: str, days_back: range) -> Column:
    """Sum ``value_col`` per key over the trailing day offsets in ``days_back``, returning 0 for an empty window.

    ``day_col`` must hold day numbers. The result is the difference of two running sums, so the cost per
    row does not depend on the window length.
    """
    window = Window.partitionBy(key).orderBy(day_col)

    def running_sum(lag_days: int) -> Column:
        return F.coalesce(
            F.sum(value_col).over(
                window.rangeBetween(Window.unboundedPreceding, -lag_days)
            ),
            F.lit(0),
        )

    return running_sum(days_back.start) - running_sum(days_back.stop)
