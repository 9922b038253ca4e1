"""Jobs that run the warehouse pipelines on a data folder and report on the resulting tables."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.concurrency import JobPool, run_concurrently
from ledgerhouse.functions.columns import alias_columns
from ledgerhouse.functions.dates import MIN_DATE
from ledgerhouse.models.catalog import MARTS, MODELS
from ledgerhouse.models.marts import ACCOUNT_DAY_KEYS, DAILY_MEASURES
from ledgerhouse.models.staging import VIEWS
from ledgerhouse.operators.compare import UNCHANGED, count_changes, label_changes
from ledgerhouse.operators.masks import prefilter_by_key_hash
from ledgerhouse.operators.reshape import union_all
from ledgerhouse.plans.daily import (
    SimulatedInterruption,
    RunStatus,
    bootstrap_from_exports,
    rebuild_models,
    run_daily,
    stop_after,
)
from ledgerhouse.plans.incremental import (
    DAILY_FACT,
    INPUT_TABLES,
    refresh_daily_balances,
)
from ledgerhouse.plans.refresh import control_totals, refresh_models
from ledgerhouse.quality.reconciliation import reconcile_transactions
from ledgerhouse.session import small_tasks
from ledgerhouse.sources.landing import Inbox
from ledgerhouse.sources.schemas import BY_TABLE
from ledgerhouse.sources.scratch import (
    materialize,
    create_scratch_folder,
    create_small_dataframe,
)
from ledgerhouse.sources.tables import Table
from ledgerhouse.sources.warehouse import RawTables, Warehouse


def daily_elt_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Bootstrap from the exports, run each load date in order, and report each run's status and model row counts."""
    inbox = Inbox(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    landing_dir = _prepare_warehouse_and_landing(warehouse, inbox, inbox.load_dates())
    published, unpublished = [], []
    for run_date in inbox.load_dates():
        status = run_daily(spark, landing_dir, warehouse.location.path, run_date).status
        if status is RunStatus.PUBLISHED:
            counts = control_totals(warehouse, MODELS, {}).selectExpr(
                "name AS model", "row_count"
            )
            published.append(
                counts.withColumns(
                    {"load_date": F.lit(run_date), "status": F.lit(status)}
                )
            )
        else:
            unpublished += [(run_date, model, status.value, None) for model in MODELS]
    without_counts = create_small_dataframe(
        spark,
        unpublished,
        "load_date date, model string, status string, row_count bigint",
    )
    return union_all([without_counts, *published])


def daily_elt_restart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Test recovery: interrupt the first run twice, complete it, rerun it, and return control totals per table."""
    inbox = Inbox(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    first_date = inbox.load_dates()[:1]
    landing_dir = _prepare_warehouse_and_landing(warehouse, inbox, first_date)
    for run_date in first_date:
        run_args = (spark, landing_dir, warehouse.location.path, run_date)
        for table in ("src_clients", "fact_transaction"):
            with suppress(SimulatedInterruption):
                run_daily(*run_args, on_step=stop_after(table))
        run_daily(*run_args)
        run_daily(*run_args)

    sum_cols = {
        "fact_transaction": "transaction_amount",
        "fact_daily_account_closing_balance": "net_transaction_value",
    }
    raw_totals = control_totals(warehouse, BY_TABLE, {}).select(
        "name", "distinct_ids", "control_total"
    )
    model_totals = control_totals(warehouse, MODELS, sum_cols).select(
        "name", "row_count", "control_total"
    )
    return raw_totals.union(model_totals).toDF(
        "table_name", "row_count", "control_total"
    )


def mart_full_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the five dimensions and three facts, and return control totals for each."""
    warehouse = Warehouse(spark, warehouse_dir)
    refresh_models(RawTables.open(spark, data_dir), warehouse, MARTS)
    sum_cols = {
        "fact_district_statistic": "number_of_committed_crimes",
        "fact_transaction": "transaction_amount",
        "fact_daily_account_closing_balance": "absolute_transaction_value",
    }
    return control_totals(warehouse, MARTS, sum_cols).withColumnRenamed("name", "model")


def daily_balance_incremental_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the latest load to the stored daily balances, and label each row with its change type."""
    raw = RawTables.open(spark, data_dir)
    latest_load_date = max(raw.load_dates(*INPUT_TABLES), default=MIN_DATE)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.table(DAILY_FACT).exists:
        refresh_daily_balances(warehouse, raw, latest_load_date - timedelta(days=1))
    before = warehouse.read(DAILY_FACT)
    written = refresh_daily_balances(warehouse, raw, latest_load_date)
    replaced = prefilter_by_key_hash(before, written.select(ACCOUNT_DAY_KEYS)).join(
        written, ACCOUNT_DAY_KEYS, "left_semi"
    )
    unchanged = warehouse.read(DAILY_FACT).join(written, ACCOUNT_DAY_KEYS, "left_anti")
    changed = label_changes(
        written, replaced, [*ACCOUNT_DAY_KEYS, "district_id"], DAILY_MEASURES, "change"
    )
    return unchanged.withColumn("change", F.lit(UNCHANGED)).union(changed)


def selective_model_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run partial rebuilds after the latest load: one fact alone, then two dimensions with their dependants."""
    raw = RawTables.open(spark, data_dir)
    warehouse = Warehouse(spark)
    tables = [table for table, _ in VIEWS.values()]
    is_latest_load = F.col("load_date") == max(
        raw.load_dates(*tables), default=MIN_DATE
    )

    def append_loads(condition: Column) -> None:
        run_concurrently(
            spark,
            lambda table: warehouse.raw_table(table).append(
                raw.loads(table).filter(condition)
            ),
            tables,
        )

    append_loads(~is_latest_load)
    refresh_models(warehouse.raw(), warehouse)
    append_loads(is_latest_load)
    reports = []
    for number, request in enumerate(
        [(["fact_transaction"], False), (["dim_client", "dim_disposition"], True)], 1
    ):
        before = {name: warehouse.table(name) for name in MODELS}
        rebuilt = rebuild_models(warehouse, *request)
        for name in MODELS:
            labels = alias_columns(
                {
                    "request": F.lit(number),
                    "model": F.lit(name),
                    "rebuilt": F.lit(name in rebuilt),
                }
            )
            reports.append(
                _count_table_changes(warehouse.table(name), before[name]).select(
                    *labels, "*"
                )
            )
    with small_tasks(spark):
        return materialize(union_all(reports))


def transaction_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile both stored transaction facts with the raw loads by month. Missing facts are built first."""
    raw = RawTables.open(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    required_models = ("dim_client", "dim_disposition", "fact_transaction", DAILY_FACT)
    refresh_models(
        raw,
        warehouse,
        [name for name in required_models if not warehouse.table(name).exists],
    )
    return reconcile_transactions(
        raw, warehouse.read("fact_transaction"), warehouse.read(DAILY_FACT)
    )


def _count_table_changes(after: Table, before: Table) -> DataFrame:
    """Count total, added and removed rows, skipping the diff if the table version is unchanged."""
    if after.manifest == before.manifest:
        return after.read().selectExpr(
            "count(*) AS row_count", "0L AS rows_added", "0L AS rows_removed"
        )
    df = after.read()
    return count_changes(
        df, before.read(), "transaction_id" if "transaction_id" in df.columns else None
    )


def _prepare_warehouse_and_landing(
    warehouse: Warehouse, inbox: Inbox, days: Sequence[date]
) -> str:
    """Bootstrap the warehouse from the exports while landing the files for ``days``. Return the landing folder."""
    landing_dir = create_scratch_folder(warehouse.spark, "landing")
    with JobPool(warehouse.spark) as pool:
        landing_future = pool.submit(inbox.land, landing_dir, days=days)
        bootstrap_from_exports(warehouse, inbox.folder)
        landing_future.result()
    return landing_dir
