"""Per-load audits of new, changed, redelivered and late-arriving rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import sum_or_zero, sums
from ledgerhouse.functions.dates import MIN_DATE, MAX_DATE
from ledgerhouse.functions.money import from_cents
from ledgerhouse.models.ledger import with_measures, with_traits
from ledgerhouse.operators.reshape import union_all
from ledgerhouse.sources.schemas import LOAD_ORDER, SOURCES, Source
from ledgerhouse.sources.scratch import create_small_dataframe
from ledgerhouse.sources.warehouse import RawTables


def redelivery_audit(raw: RawTables) -> DataFrame:
    """Count the rows and the new, changed, unchanged and absent ids for every load of every raw table.

    ``absent_ids`` is the previous load's id count minus the number of those ids that reappear in this load.
    """
    by_load = Window.partitionBy("table_name").orderBy("load_date")
    retained_ids = F.when(
        F.col("nearest_load") == F.lag("load_date").over(by_load),
        F.col("from_nearest_load"),
    )
    return (
        union_all(
            _compare_with_previous_loads(raw.loads(source.table), source)
            for source in SOURCES
        )
        .groupBy("table_name", "load_date", "last_seen")
        .agg(
            *sums("raw_rows"),
            F.count("*").alias("ids"),
            F.count_if("is_unchanged").alias("unchanged_ids"),
        )
        .groupBy("table_name", "load_date")
        .agg(
            *sums("raw_rows", "ids", "unchanged_ids"),
            sum_or_zero("ids", where=F.isnull("last_seen")).alias("new_ids"),
            F.max("last_seen").alias("nearest_load"),
            F.max_by("ids", "last_seen").alias("from_nearest_load"),
        )
        .withColumn(
            "absent_ids",
            F.lag("ids", default=0).over(by_load) - retained_ids.otherwise(0),
        )
        .selectExpr(
            "table_name",
            "load_date",
            "raw_rows",
            "new_ids",
            "ids - new_ids - unchanged_ids AS changed_ids",
            "unchanged_ids",
            "absent_ids",
        )
    )


def late_transactions(loads: DataFrame, load_dates: Sequence[date]) -> DataFrame:
    """Summarize transactions that first arrived after their expected load, by arrival date and transaction month."""
    record = F.struct(
        "account_id", "transaction_date", "is_withdrawal", "amount", "balance"
    )
    latest_records = (
        with_traits(loads)
        .groupBy("trans_id")
        .agg(
            F.min("load_date").alias("arrival_date"),
            F.max_by(record, F.struct(*LOAD_ORDER)).alias("current"),
        )
        .select("arrival_date", "current.*")
    )
    return (
        with_measures(latest_records)
        .join(
            F.broadcast(_build_next_load_lookup(loads.sparkSession, load_dates)),
            "transaction_date",
        )
        .filter("arrival_date > due_load")
        .groupBy("arrival_date", "month")
        .agg(
            F.count("*").alias("late_transactions"),
            F.count_distinct("account_id").alias("accounts"),
            from_cents(sum_or_zero("signed_cents")).alias("net_value"),
            F.max(F.datediff("arrival_date", "due_load")).alias("max_days_late"),
        )
    )


def _compare_with_previous_loads(loads: DataFrame, source: Source) -> DataFrame:
    """Deduplicate to one row per id and load, and compare it with the previously loaded version of that id."""
    key, *attributes = source.columns
    by_load = Window.partitionBy(key).orderBy("load_date")
    return (
        loads.groupBy(key, "load_date")
        .agg(
            F.count("*").alias("raw_rows"),
            F.max_by(F.struct(*attributes), "line_no").alias("content"),
        )
        .select(
            F.lit(source.table).alias("table_name"),
            "load_date",
            "raw_rows",
            F.lag("load_date").over(by_load).alias("last_seen"),
            F.equal_null("content", F.lag("content").over(by_load)).alias(
                "is_unchanged"
            ),
        )
    )


def _build_next_load_lookup(
    spark: SparkSession, load_dates: Sequence[date]
) -> DataFrame:
    """Map each date to the first load after it. Valid dates span one century, which bounds the row count."""
    date_ranges = (
        (
            max(previous_load, MIN_DATE),
            min(load_date - timedelta(days=1), MAX_DATE),
            load_date,
        )
        for previous_load, load_date in pairwise([MIN_DATE, *load_dates])
    )
    calendar = create_small_dataframe(
        spark, date_ranges, "first_day date, last_day date, due_load date"
    ).filter("first_day <= last_day")
    return calendar.selectExpr(
        "explode(sequence(first_day, last_day)) AS transaction_date", "due_load"
    )
