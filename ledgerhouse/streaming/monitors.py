"""Streaming monitors for feeds that deliver complete loads in load date order.

Each table commits its latest batch id atomically with its rows. When a monitor writes several
tables, the deduplication state is committed last, so retrying a partially applied batch identifies the
same transactions as new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerhouse.functions.codes import (
    BAD_LOAN_STATUSES,
    UNKNOWN,
    LoanStatus,
    Operation,
    code_or_unknown,
    recode,
)
from ledgerhouse.functions.columns import alias_columns, is_one_of, sums
from ledgerhouse.functions.money import from_cents, to_cents
from ledgerhouse.models.ledger import with_traits
from ledgerhouse.operators.latest import first_per_key, latest_per_key
from ledgerhouse.sources.partitioning import by_id_range, by_month
from ledgerhouse.sources.schemas import LOAD_ORDER
from ledgerhouse.sources.tables import StagedWrite, Table, get_nullable_schema
from ledgerhouse.sources.warehouse import Warehouse
from ledgerhouse.streaming.feed import is_batch_committed, create_warehouse_writer

LOAN_EVENTS = "loan_status_changes"
WEEKLY_VOLUME = "weekly_operation_volume"
ALERTS = "pass_through_alerts"

LARGE_TRANSFER_THRESHOLD = 10_000
PASS_THROUGH_DAYS = 3

_WEEKLY_VOLUME_KEY = ["week_start", "transaction_operation"]


def loan_status_changes(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a writer that appends an event to ``LOAN_EVENTS`` for each new loan or status change."""
    statuses_df = feed.select(
        "loan_id", *LOAD_ORDER, code_or_unknown("status", LoanStatus).alias("status")
    )
    return create_warehouse_writer(
        statuses_df, _emit_loan_status_changes, warehouse, LOAN_EVENTS
    )


def weekly_volume(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a writer that aggregates each transaction's first record into ``WEEKLY_VOLUME`` by week and operation."""
    week_start = F.trunc("transaction_date", "week").alias("week_start")
    operation = recode("operation", Operation.labels(), UNKNOWN).alias(
        "transaction_operation"
    )
    transactions_df = with_traits(feed).select(
        "trans_id", *LOAD_ORDER, week_start, operation, "amount"
    )
    return create_warehouse_writer(
        transactions_df, _update_weekly_volume, warehouse, WEEKLY_VOLUME
    )


def pass_through_alerts(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a writer that appends to ``ALERTS`` when a large collection is remitted within ``PASS_THROUGH_DAYS``.

    Either side may arrive first. Every id is stored for deduplication, but details are kept only for large transfers.
    """
    is_large_transfer = (F.col("is_collection") | F.col("is_remittance")) & (
        F.col("amount") >= LARGE_TRANSFER_THRESHOLD
    )
    detail_columns = ("account_id", "transaction_date", "amount", "is_collection")
    detail_exprs = {
        name: F.when(is_large_transfer, F.col(name)) for name in detail_columns
    }
    transactions_df = with_traits(feed).select(
        "trans_id", *LOAD_ORDER, *alias_columns(detail_exprs)
    )
    return create_warehouse_writer(transactions_df, _emit_alerts, warehouse, ALERTS)


def _emit_loan_status_changes(
    warehouse: Warehouse, batch: DataFrame, number: int
) -> None:
    """Append the batch's status changes. Each loan's latest event is the only state required."""
    events_table = warehouse.table(LOAN_EVENTS)
    if is_batch_committed(events_table, number):
        return
    columns = ["loan_id", "load_date", "status"]
    statuses_df = latest_per_key(batch, ["loan_id", "load_date"], ["line_no"]).select(
        *columns, F.lit(True).alias("is_new")
    )
    if events_table.exists:
        statuses_df = statuses_df.union(
            events_table.read(near=batch).select(*columns, F.lit(False))
        )
    loan_window = Window.partitionBy("loan_id").orderBy("load_date", "is_new")
    enters_arrears = is_one_of("status", BAD_LOAN_STATUSES) & ~is_one_of(
        "previous_status", BAD_LOAN_STATUSES
    )
    changes_df = (
        statuses_df.withColumn("previous_status", F.lag("status").over(loan_window))
        .filter("status IS DISTINCT FROM previous_status")
        .withColumn(
            "days_since_change",
            F.datediff("load_date", F.lag("load_date").over(loan_window)),
        )
        .withColumn("new_arrears", enters_arrears)
    )
    new_events_df = changes_df.filter("is_new").drop("is_new")
    events_table.create(
        get_nullable_schema(new_events_df), by_id_range(warehouse.spark, "loan_id")
    ).append(new_events_df, {"batch": number})


def _update_weekly_volume(warehouse: Warehouse, batch: DataFrame, number: int) -> None:
    """Add unseen transactions to the totals. With one row per week and operation, the table is cheap to overwrite."""
    seen_table = warehouse.table(f"{WEEKLY_VOLUME}_seen")
    totals_table = warehouse.table(WEEKLY_VOLUME)
    if is_batch_committed(seen_table, number):
        return
    staged_unseen = _stage_unseen_transactions(batch, seen_table)
    if not is_batch_committed(totals_table, number):
        measures = {
            "transactions": F.lit(1),
            "cents": to_cents("amount"),
            "largest_amount": "amount",
        }
        partial_totals_df = staged_unseen.rows.filter("week_start IS NOT NULL").select(
            *_WEEKLY_VOLUME_KEY, *alias_columns(measures)
        )
        if totals_table.exists:
            partial_totals_df = partial_totals_df.union(
                totals_table.read().select(partial_totals_df.columns)
            )
        totals_df = partial_totals_df.groupBy(_WEEKLY_VOLUME_KEY).agg(
            *sums("transactions", "cents"),
            from_cents(F.zeroifnull(F.sum("cents"))).alias("total_amount"),
            F.max("largest_amount").alias("largest_amount"),
        )
        totals_table.replace(totals_df, {"batch": number})
    staged_unseen.publish({"batch": number})


def _emit_alerts(warehouse: Warehouse, batch: DataFrame, number: int) -> None:
    """Append alerts for new large transfers, reading only the monthly partitions within their matching window."""
    seen_table, transfers_table, alerts_table = map(
        warehouse.table, (f"{ALERTS}_seen", f"{ALERTS}_transfers", ALERTS)
    )
    if is_batch_committed(seen_table, number):
        return
    staged_unseen = _stage_unseen_transactions(batch, seen_table)
    new_df = staged_unseen.rows.dropna().withColumn("cents", to_cents("amount"))
    transfers_table.create(get_nullable_schema(new_df), by_month("transaction_date"))
    if not is_batch_committed(alerts_table, number):
        date_bounds = F.array(
            *(
                F.date_add("transaction_date", days)
                for days in (-PASS_THROUGH_DAYS, PASS_THROUGH_DAYS)
            )
        )
        existing_df = transfers_table.read(
            near=new_df.select(F.explode(date_bounds).alias("transaction_date"))
        )
        alerts_df = _match_pass_through_transfers(
            new_df, new_df.union(existing_df)
        ).union(_match_pass_through_transfers(existing_df, new_df))
        alerts_table.create(get_nullable_schema(alerts_df), by_month("in_date")).append(
            alerts_df, {"batch": number}
        )
    if not is_batch_committed(transfers_table, number):
        transfers_table.append(new_df, {"batch": number})
    staged_unseen.publish({"batch": number})


def _match_pass_through_transfers(
    incoming_df: DataFrame, outgoing_df: DataFrame
) -> DataFrame:
    """Join collections to remittances with the same account and amount made up to ``PASS_THROUGH_DAYS`` later.

    The date is part of the join key, so every joined pair is an alert and no range filter is needed.
    """
    collections_df = (
        incoming_df.filter("is_collection")
        .withColumn(
            "days_held", F.explode(F.sequence(F.lit(0), F.lit(PASS_THROUGH_DAYS)))
        )
        .withColumn("out_date", F.date_add("transaction_date", "days_held"))
    )
    remittances_df = outgoing_df.filter("NOT is_collection").selectExpr(
        "trans_id AS out_trans_id",
        "account_id",
        "cents",
        "transaction_date AS out_date",
    )
    return collections_df.join(
        remittances_df, ["account_id", "cents", "out_date"]
    ).selectExpr(
        "trans_id AS in_trans_id",
        "out_trans_id",
        "account_id",
        "amount",
        "transaction_date AS in_date",
        "days_held",
    )


def _stage_unseen_transactions(batch: DataFrame, seen_table: Table) -> StagedWrite:
    """Stage an append to ``seen_table`` with the first record of each transaction it does not yet contain."""
    deduplicated_df = first_per_key(batch, ["trans_id"], LOAD_ORDER).drop(*LOAD_ORDER)
    seen_df = seen_table.create(
        get_nullable_schema(deduplicated_df), by_id_range(seen_table.spark, "trans_id")
    ).read(near=batch)
    return seen_table.draft_append(
        deduplicated_df.join(seen_df, "trans_id", "left_anti")
    )
