"""Jobs that backfill a stream's target table from a data folder and return it.

Each job simulates production: the stream processes the earlier deliveries and stops, the latest
delivery arrives, and the stream resumes from its checkpoint. Source rows are delivered unmodified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.functions.dates import MIN_DATE
from ledgerhouse.session import PARQUET_OPTIONS
from ledgerhouse.sources.landing import Inbox
from ledgerhouse.sources.schemas import LOAD_ORDER
from ledgerhouse.sources.scratch import create_scratch_folder
from ledgerhouse.sources.warehouse import RawTables, Warehouse
from ledgerhouse.streaming import facts, landed, monitors
from ledgerhouse.streaming.catalog import start_stream


def stream_landed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest transaction files as they land, keeping the latest record for each transaction."""
    inbox = Inbox(spark, data_dir)
    landing_dir = create_scratch_folder(spark, "landing")
    warehouse = Warehouse(spark)
    load_dates = inbox.load_dates()
    for delivery_dates in (load_dates[:-1], load_dates[-1:]):
        inbox.land(landing_dir, [landed.SOURCE.name], delivery_dates)
        start_stream(
            landed.LIVE_TRANSACTIONS, landing_dir, warehouse
        ).awaitTermination()
    return warehouse.read(landed.LIVE_TRANSACTIONS).drop("line_no")


def stream_fact_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the transaction fact table as transactions and their corrections arrive."""
    warehouse = Warehouse(spark)
    facts.snapshot_owners(warehouse, RawTables.open(spark, data_dir))
    return _backfill(warehouse, facts.LIVE_FACT, data_dir, "src_transactions").drop(
        *LOAD_ORDER
    )


def stream_daily_closing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily balances and totals from a feed with duplicates, late rows and corrections."""
    return _backfill(
        Warehouse(spark), facts.LIVE_BALANCES, data_dir, "src_transactions"
    )


def stream_loan_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a loan's repayment status changes, flagging new arrears."""
    return _backfill(Warehouse(spark), monitors.LOAN_EVENTS, data_dir, "src_loans")


def stream_weekly_operation_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor weekly volume per operation, deduplicating redelivered transactions."""
    return _backfill(
        Warehouse(spark), monitors.WEEKLY_VOLUME, data_dir, "src_transactions"
    ).drop("cents")


def stream_pass_through_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a large incoming transfer is matched by an outgoing one within three days."""
    return _backfill(Warehouse(spark), monitors.ALERTS, data_dir, "src_transactions")


def _backfill(
    warehouse: Warehouse, stream_name: str, data_dir: str, source_table: str
) -> DataFrame:
    raw = RawTables.open(warehouse.spark, data_dir)
    feed_dir = create_scratch_folder(warehouse.spark, "feed")
    is_latest_load = F.col("load_date") == max(
        raw.load_dates(source_table), default=MIN_DATE
    )
    for delivery, predicate in (
        ("earlier", ~is_latest_load),
        ("newest", is_latest_load),
    ):
        raw.loads(source_table).filter(predicate).write.options(
            **PARQUET_OPTIONS
        ).parquet(f"{feed_dir}/{delivery}")
        start_stream(stream_name, feed_dir, warehouse).awaitTermination()
    return warehouse.read(stream_name)
