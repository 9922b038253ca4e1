"""Test the daily run, including restarts, failure handling and model refreshes."""

import os
from datetime import date

import pytest

from ledgerhouse.models.catalog import MODELS
from ledgerhouse.models.staging import VIEWS
from ledgerhouse.plain_sql import statement
from ledgerhouse.plans.daily import (
    RunStatus,
    bootstrap_from_exports,
    run_daily,
    skip_run,
)
from ledgerhouse.plans.incremental import refresh_daily_balances
from ledgerhouse.plans.lease import RunInProgress
from ledgerhouse.plans.refresh import refresh_models
from ledgerhouse.sources.schemas import BY_TABLE, SOURCES
from ledgerhouse.sources.warehouse import RawTables
from tests import made_up
from tests.comparing import query_expected_result, sorted_rows

MONDAY, TUESDAY, WEDNESDAY = (date(1998, 6, day) for day in (1, 2, 3))
DAILY_FACT = "fact_daily_account_closing_balance"


def load_landed_batches(conn):
    """Append each load date's accepted records in DuckDB, yielding the date and whether all sources were accepted."""
    conn.execute(f"CREATE TABLE accepted AS {statement('loaded_records')}")
    accepted_dates = [
        row[2]
        for row in sorted_rows(query_expected_result(conn, "ingest_all_sources"))
        if row[5]
    ]
    for (load_date,) in conn.sql(
        "SELECT DISTINCT load_date FROM landed_files ORDER BY 1"
    ).fetchall():
        for source in SOURCES:
            select_list = ", ".join(f"texts['{column}']" for column in source.columns)
            query = f"SELECT {select_list}, load_date, line_no FROM accepted WHERE source_name = ? AND load_date = ?"
            conn.execute(
                f"INSERT INTO {source.table} {query}", [source.name, load_date]
            )
        yield load_date, accepted_dates.count(load_date) == len(SOURCES)


def get_model_versions(warehouse):
    return {name: warehouse.table(name).manifest.version for name in MODELS}


def test_failed_run_leaves_models_unchanged_and_blocks_later_runs_until_fixed(
    spark, warehouse, tmp_path
):
    def run(load_date):
        return run_daily(spark, str(tmp_path), warehouse.location.path, load_date)

    made_up.land_small_bank(tmp_path, MONDAY)
    assert run(MONDAY).status is RunStatus.PUBLISHED
    published_versions = get_model_versions(warehouse)

    made_up.land_small_bank(
        tmp_path, TUESDAY, client=["1;706213;2"], loan=["corrupted for the test"]
    )
    os.utime(tmp_path / f"load_date={TUESDAY}" / "loan.csv", (0, 0))
    outcome = run(TUESDAY)
    assert (outcome.status, outcome.reason) == (
        RunStatus.FAILED,
        "No accepted file for loan",
    )
    assert run(WEDNESDAY).status is RunStatus.BLOCKED
    assert get_model_versions(warehouse) == published_versions

    made_up.write_landing_file(tmp_path, TUESDAY, "loan", ["1;7;960101;1200;12;100;D"])
    assert run(TUESDAY).status is RunStatus.PUBLISHED
    assert warehouse.read("src_clients").count() == 2
    assert sorted_rows(warehouse.read(DAILY_FACT)) == [
        ("7", date(1996, 1, 2), 2, 2, 379.5, 620.5, 379.5)
    ]
    events_df = warehouse.read("fact_loan_event").select(
        "district_id", "loan_status_effective_to", "loan_status_update"
    )
    assert sorted_rows(events_df) == [
        (1, TUESDAY, "running contract, OK so far"),
        (2, None, "running contract, client in debt"),
    ]


def test_skipping_unblocks_later_runs_and_out_of_order_runs_are_rejected(
    spark, warehouse, tmp_path
):
    def run(load_date):
        return run_daily(
            spark, str(tmp_path), warehouse.location.path, load_date
        ).status

    assert (run(MONDAY), run(TUESDAY)) == (RunStatus.FAILED, RunStatus.BLOCKED)
    skip_run(warehouse, MONDAY)
    assert run(TUESDAY) is RunStatus.FAILED
    with pytest.raises(ValueError, match="cannot take a run"):
        run(MONDAY)


def test_repeated_bootstrap_does_not_publish_rows_from_failed_run(
    spark, warehouse, data_dirs, tmp_path
):
    bootstrap_from_exports(warehouse, data_dirs["empty"])
    made_up.write_landing_file(tmp_path, MONDAY, "client", ["1;706213;1"])
    assert (
        run_daily(spark, str(tmp_path), warehouse.location.path, MONDAY).status
        is RunStatus.FAILED
    )
    bootstrap_from_exports(warehouse, data_dirs["empty"])
    assert (
        warehouse.read("src_clients").count(),
        warehouse.read("dim_client").count(),
    ) == (1, 0)
    with pytest.raises(ValueError, match="before the first run"):
        bootstrap_from_exports(warehouse, data_dirs["awkward"])


def test_rejects_concurrent_runs(spark, warehouse, tmp_path):
    made_up.write_landing_file(tmp_path, MONDAY, "client", ["1;706213;1"])
    run_args = spark, str(tmp_path), warehouse.location.path, MONDAY
    with pytest.raises(RunInProgress):
        run_daily(*run_args, on_step=lambda table: run_daily(*run_args))


def test_failed_model_keeps_its_table_and_blocks_only_downstream_models(
    spark, warehouse, tmp_path
):
    model_names = ["dim_account", "dim_client", "dim_disposition", "fact_transaction"]
    exports_dir = made_up.write_tables(
        tmp_path / "exports", {"src_clients": [(1, "706213", 1, MONDAY, 1)]}
    )
    refresh_models(RawTables.open(spark, exports_dir), warehouse, model_names)
    (tmp_path / "exports" / "src_clients.parquet").write_text("corrupted for the test")
    with pytest.raises(
        Exception, match="Unfinished models: dim_client, fact_transaction"
    ):
        refresh_models(RawTables.open(spark, exports_dir), warehouse, model_names)
    assert [get_model_versions(warehouse)[name] for name in model_names] == [2, 1, 2, 1]
    assert warehouse.read("dim_client").count() == 1


def test_models_are_listed_in_dependency_order():
    available_inputs = set(VIEWS)
    for name, model in MODELS.items():
        assert available_inputs.issuperset(model.inputs)
        available_inputs.add(name)


def test_third_run_does_not_read_first_load(spark, warehouse, tmp_path):
    def run(load_date):
        made_up.land_small_bank(tmp_path, load_date)
        assert (
            run_daily(spark, str(tmp_path), warehouse.location.path, load_date).status
            is RunStatus.PUBLISHED
        )

    run(MONDAY)
    first_load_files = list((tmp_path / "warehouse" / "loads").rglob("*.parquet"))
    run(TUESDAY)
    for file in first_load_files:
        file.write_text("corrupted for the test")
    run(WEDNESDAY)
    assert first_load_files
    assert warehouse.read("fact_transaction").count() == 2


def make_transaction_row(trans_id, trans_date, load_date):
    return (
        trans_id,
        "7",
        trans_date,
        "PRIJEM",
        None,
        1.0,
        1.0,
        None,
        None,
        None,
        load_date,
        trans_id,
    )


def test_incremental_refresh_upserts_only_affected_dates(spark, warehouse, tmp_path):
    rows = [
        make_transaction_row(1, "960101", MONDAY),
        make_transaction_row(2, "960102", MONDAY),
        make_transaction_row(2, "960103", TUESDAY),
    ]
    raw = RawTables.open(
        spark,
        made_up.write_tables(tmp_path / "earlier exports", {"src_transactions": rows}),
    )
    for load_date in (MONDAY, TUESDAY):
        refresh_daily_balances(warehouse, raw, load_date)
    upserts_df = spark.read.parquet(*warehouse.table(DAILY_FACT).manifest.upserts)
    assert {row[1].day for row in sorted_rows(upserts_df)} == {2, 3}
    assert [row[1].day for row in sorted_rows(warehouse.read(DAILY_FACT))] == [1, 3]


def test_incremental_refresh_detects_late_rows_and_prunes_unaffected_partitions(
    warehouse, frame, tmp_path
):
    def append_and_refresh(table, through_date, *rows):
        warehouse.raw_table(table).append(frame(BY_TABLE[table].schema, rows))
        refresh_daily_balances(warehouse, warehouse.raw(), through_date)

    warehouse.create_raw_tables()
    append_and_refresh(
        "src_transactions",
        MONDAY,
        make_transaction_row(10**7, "950505", MONDAY),
        make_transaction_row(1, "960101", MONDAY),
    )
    unaffected_files = [
        *tmp_path.rglob("partition_month=199505/*.parquet"),
        *tmp_path.rglob("partition_ids=152/*.parquet"),
    ]
    assert len(unaffected_files) == 2
    for file in unaffected_files:
        file.write_text("corrupted for the test")
    append_and_refresh("src_clients", TUESDAY, (1, "706213", 1, TUESDAY, 1))
    append_and_refresh(
        "src_transactions", TUESDAY, make_transaction_row(2, "960102", TUESDAY)
    )
    append_and_refresh(
        "src_transactions", WEDNESDAY, make_transaction_row(3, "960103", WEDNESDAY)
    )
    assert [row[1].day for row in sorted_rows(warehouse.read(DAILY_FACT))] == [
        5,
        1,
        2,
        3,
    ]


def test_incremental_refresh_detects_new_files_in_partitioned_exports(
    spark, warehouse, frame, tmp_path
):
    def export(table, *rows):
        table_path = f"{tmp_path}/exports/{table}.parquet"
        frame(BY_TABLE[table].schema, rows).write.parquet(
            table_path, mode="append", partitionBy="load_date"
        )

    export("src_clients")
    export("src_disposition")
    for index, trans_date in enumerate(["960101", "960102"]):
        export("src_transactions", make_transaction_row(index, trans_date, MONDAY))
        upserts_df = refresh_daily_balances(
            warehouse, RawTables.open(spark, f"{tmp_path}/exports"), MONDAY
        )
        assert (upserts_df.count(), warehouse.read(DAILY_FACT).count()) == (
            1,
            index + 1,
        )
