"""Jobs that each build one model from the raw tables. Persisted models are read back from storage and returned."""

from __future__ import annotations

from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.concurrency import run_concurrently
from ledgerhouse.models import histories, marts
from ledgerhouse.models.catalog import HISTORIES, MARTS, build_model
from ledgerhouse.models.defaults import FILL_REPORT_SCHEMA, publish_with_defaults
from ledgerhouse.models.ledger import Ledger, primary_owner_ids
from ledgerhouse.models.orders import update_order_history
from ledgerhouse.models.staging import provide_view
from ledgerhouse.operators.reshape import fill_type_defaults
from ledgerhouse.sources.schemas import BY_TABLE
from ledgerhouse.sources.scratch import create_small_dataframe
from ledgerhouse.sources.warehouse import RawTables, Warehouse


def stg_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the accounts staging view, with the decoded statement frequency and opening date."""
    return provide_view(RawTables.open(spark, data_dir), "stg_accounts")


def stg_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the clients staging view, with sex and date of birth parsed from the birth number."""
    return provide_view(RawTables.open(spark, data_dir), "stg_clients")


def stg_credit_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the credit cards staging view, with the parsed issue date."""
    return provide_view(RawTables.open(spark, data_dir), "stg_credit_cards")


def stg_demographic_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the district statistics staging view, with columns renamed for reporting."""
    return provide_view(RawTables.open(spark, data_dir), "stg_demographic_districts")


def stg_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the dispositions staging view, which lists clients' access rights to accounts."""
    return provide_view(RawTables.open(spark, data_dir), "stg_dispositions")


def stg_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the loans staging view, with the parsed grant date and decoded status."""
    return provide_view(RawTables.open(spark, data_dir), "stg_loans")


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the transactions staging view, with dates parsed and codes mapped to labels."""
    return provide_view(RawTables.open(spark, data_dir), "stg_transactions")


def dim_account(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the account dimension."""
    return _store_mart(spark, data_dir, warehouse_dir, "dim_account")


def dim_client(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the client dimension, including the home district name."""
    return _store_mart(spark, data_dir, warehouse_dir, "dim_client")


def dim_credit_card(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the credit card dimension, with a far-future sentinel expiry date."""
    return _store_mart(spark, data_dir, warehouse_dir, "dim_credit_card")


def dim_demographic_district(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the district dimension, including the total number of municipalities."""
    return _store_mart(spark, data_dir, warehouse_dir, "dim_demographic_district")


def dim_disposition(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the bridge table between clients and accounts, including the disposition type."""
    return _store_mart(spark, data_dir, warehouse_dir, "dim_disposition")


def fact_district_statistic(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write unemployment and crime statistics by district and year."""
    return _store_mart(spark, data_dir, warehouse_dir, "fact_district_statistic")


def fact_transaction(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the transaction fact table, including each account owner and their home district."""
    return _store_mart(spark, data_dir, warehouse_dir, "fact_transaction")


def fact_transaction_type_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction fact with nulls replaced by type defaults, for consumers that cannot handle nulls."""
    return fill_type_defaults(
        build_model(RawTables.open(spark, data_dir), "fact_transaction")
    )


def fact_daily_account_closing_balance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each account's daily transaction count, turnover, net movement and closing balance."""
    name = "fact_daily_account_closing_balance"
    raw = RawTables.open(spark, data_dir)
    owners = marts.build_account_owners(
        build_model(raw, "stg_dispositions"), build_model(raw, "stg_clients")
    )
    daily_balances = marts.build_daily_fact_from_staging(
        build_model(raw, "stg_transactions"), owners
    )
    return (
        MARTS[name]
        .store(Warehouse(spark, warehouse_dir).table(name), daily_balances)
        .read()
    )


def dim_client_district_historical(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the history of each client's home district."""
    history = _store_history(
        spark, data_dir, warehouse_dir, "dim_client_district_historical"
    )
    return history.select(
        "client_id",
        "district_id",
        "district_name",
        "version_id",
        "valid_from",
        "valid_to",
    )


def fact_loan_event(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the loan status history, with the owner and district as of each change."""
    return _store_history(spark, data_dir, warehouse_dir, "fact_loan_event")


def client_snapshot_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the latest client snapshot into the history table and return the upserted versions."""
    name = "dim_client_district_historical"
    raw = RawTables.open(spark, data_dir)
    run_date = max(raw.load_dates("src_clients"), default=date.max)
    table = Warehouse(spark, warehouse_dir).table(name)
    if not table.exists:
        HISTORIES[name].catch_up(table, raw.before(run_date))
    changes = HISTORIES[name].merge(
        table, build_model(raw.as_of(run_date), name), run_date
    )
    return changes.select(
        "client_id", "change", "district_id", "district_name", "valid_from", "valid_to"
    )


def permanent_order_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the standing order history, closing an order's version when it is deleted from the source."""
    history = Warehouse(spark, warehouse_dir).table("permanent_order_history")
    return update_order_history(history, RawTables.open(spark, data_dir)).read()


def warehouse_default_fill(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the raw tables, clients and loan history with type defaults for nulls, and return fill statistics."""
    raw = RawTables.open(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def publish(name: str) -> list[tuple]:
        if name in HISTORIES:
            return publish_with_defaults(
                warehouse,
                name,
                HISTORIES[name].catch_up(warehouse.table(name), raw).read(),
            )
        return publish_with_defaults(
            warehouse,
            name,
            raw.current(name) if name in BY_TABLE else build_model(raw, name),
        )

    fill_reports = run_concurrently(
        spark, publish, ["fact_loan_event", "dim_client", *BY_TABLE]
    )
    return create_small_dataframe(
        spark, chain.from_iterable(fill_reports), FILL_REPORT_SCHEMA
    )


def loan_district_at_grant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each loan to its owner's home district as of the grant date."""
    ledger = Ledger.open(spark, data_dir)
    return histories.loan_district_at_grant(
        ledger.loans, _load_residence_history(ledger)
    )


def transaction_district_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the owner's district as of the transaction date and their current district."""
    ledger = Ledger.open(spark, data_dir)
    return histories.transaction_district_as_of(
        ledger.transactions, _load_residence_history(ledger)
    )


def _store_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, name: str
) -> DataFrame:
    df = build_model(RawTables.open(spark, data_dir), name)
    return MARTS[name].store(Warehouse(spark, warehouse_dir).table(name), df).read()


def _store_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, name: str
) -> DataFrame:
    return (
        HISTORIES[name]
        .catch_up(
            Warehouse(spark, warehouse_dir).table(name), RawTables.open(spark, data_dir)
        )
        .read()
    )


def _load_residence_history(ledger: Ledger) -> DataFrame:
    return histories.build_residence_history(
        ledger.raw.snapshots("src_clients"), primary_owner_ids(ledger.dispositions)
    )
