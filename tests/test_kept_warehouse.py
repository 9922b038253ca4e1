"""Test jobs that run on existing warehouse tables: partial rebuilds, reconciliation and default-filled copies."""

from datetime import date

import pytest

from ledgerhouse.models import jobs as model_jobs
from ledgerhouse.models.catalog import MODELS
from ledgerhouse.plain_sql import statement
from ledgerhouse.plans import jobs
from ledgerhouse.plans.daily import rebuild_models, run_daily
from ledgerhouse.quality.reconciliation import ReconciliationError
from ledgerhouse.sources.schemas import BY_TABLE
from tests import made_up
from tests.comparing import parametrize_jobs, sorted_rows

MONDAY = date(1998, 6, 1)
TUESDAY = date(1998, 6, 2)
DEFAULTS = {"VARCHAR": "''", "BIGINT": "0", "DOUBLE": "0", "DATE": "DATE '1970-01-01'"}


def versions(warehouse):
    return {name: warehouse.table(name).manifest.version for name in MODELS}


@parametrize_jobs("warehouse_default_fill")
def test_default_fill_reports_counts_for_every_column(result, duck):
    dedup_template = "FROM {} QUALIFY row_number() OVER (PARTITION BY {} ORDER BY load_date DESC, line_no DESC) = 1"
    queries = {
        name: dedup_template.format(name, source.key)
        for name, source in BY_TABLE.items()
    }
    expected = []
    for name, query in (
        queries | {name: statement(name) for name in ("dim_client", "fact_loan_event")}
    ).items():
        duck.execute(f"CREATE OR REPLACE TABLE plain AS {query}")
        for column, data_type, *_ in duck.sql("DESCRIBE plain").fetchall():
            count_exprs = f'count(*), count("{column}"), count(*) FILTER ("{column}" = {DEFAULTS[data_type]})'
            total, non_null, defaults = duck.sql(
                f"SELECT {count_exprs} FROM plain"
            ).fetchall()[0]
            filled = (
                0
                if column in ("loan_status_update", "loan_status_effective_to")
                else total - non_null
            )
            expected.append(
                (
                    name,
                    column,
                    total,
                    filled,
                    defaults + filled,
                    total - non_null - filled,
                )
            )
    assert sorted_rows(result) == sorted(expected)


def test_existing_warehouse_supports_safe_rebuild_default_fill_and_reconciliation(
    spark, warehouse, tmp_path
):
    warehouse_dir = warehouse.location.path
    made_up.land_small_bank(tmp_path, MONDAY, disp=["1;1;7;DISPONENT"])
    run_daily(spark, str(tmp_path), warehouse_dir, MONDAY)
    initial_versions = versions(warehouse)
    initial_events = sorted_rows(warehouse.read("fact_loan_event"))

    with pytest.raises(ValueError, match="Unknown models: dim_nothing"):
        rebuild_models(warehouse, ["dim_client", "dim_nothing"])
    with pytest.raises(ValueError, match="cannot take a run"):
        rebuild_models(
            warehouse, ["dim_client"], dependants=True, run_date=date(1998, 1, 1)
        )
    assert versions(warehouse) == initial_versions
    rebuilt = rebuild_models(warehouse, ["dim_disposition"], dependants=True)
    assert rebuilt == {
        "dim_disposition",
        "fact_transaction",
        "fact_daily_account_closing_balance",
        "fact_loan_event",
    }
    assert rebuilt == {
        name
        for name, version in versions(warehouse).items()
        if version > initial_versions[name]
    }

    model_jobs.warehouse_default_fill(spark, warehouse_dir, warehouse_dir)
    assert sorted_rows(warehouse.read("fact_loan_event")) == initial_events
    filled_df = warehouse.read("fact_loan_event_filled").select(
        "primary_client_id", "loan_status_effective_to"
    )
    assert sorted_rows(filled_df) == [(0, None)]

    assert (
        jobs.transaction_reconciliation(spark, warehouse_dir, warehouse_dir).count()
        == 6
    )
    warehouse.table("fact_transaction").replace(
        warehouse.read("fact_transaction").filter("transaction_id = 1")
    )
    with pytest.raises(ReconciliationError, match="1996-01"):
        jobs.transaction_reconciliation(spark, warehouse_dir, warehouse_dir)


def test_rebuild_fails_when_upstream_model_is_missing(warehouse):
    warehouse.create_raw_tables()
    with pytest.raises(FileNotFoundError, match="lacks dim_disposition"):
        rebuild_models(warehouse, ["dim_client", "fact_transaction"])
    assert set(versions(warehouse).values()) == {0}
