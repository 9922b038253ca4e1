"""Test the CLI end to end, from ingesting landing files to querying the warehouse."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from ledgerhouse.cli import main
from ledgerhouse.functions.dates import DATES_SETTING
from ledgerhouse.registry import get_all_jobs
from ledgerhouse.session import build_session
from tests.made_up import land_small_bank, write_tables


@pytest.mark.usefixtures("spark")
def test_ingests_files_then_runs_query_and_report(tmp_path, capsys):
    landing_dir = str(tmp_path / "landing")
    warehouse_dir = str(tmp_path / "warehouse")
    land_small_bank(tmp_path / "landing", date(1998, 6, 1))
    run_args = ["run", "--landing", landing_dir, "--warehouse", warehouse_dir, "--date"]
    assert [main([*run_args, f"1998-06-0{day}"]) for day in (1, 2, 3)] == [0, 3, 4]
    assert "trans: 2 records, 0 malformed, accepted" in capsys.readouterr().out

    assert (
        main(
            [
                "stream",
                "live_transactions",
                "--folder",
                landing_dir,
                "--warehouse",
                warehouse_dir,
            ]
        )
        == 0
    )
    query = """SELECT sex, sum(amount) AS turnover FROM fact_transaction
               JOIN stg_clients ON client_id = primary_client_id JOIN live_transactions ON trans_id = transaction_id
               GROUP BY sex"""
    assert (
        main(
            [
                "sql",
                query,
                "--warehouse",
                warehouse_dir,
                "--out",
                str(tmp_path / "answer"),
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "answer").to_pylist() == [
        {"sex": "F", "turnover": 620.5}
    ]

    assert main(["job", "monthly_account_statement", "--data", warehouse_dir]) == 0
    assert "379.5" in capsys.readouterr().out
    assert main(["superseded", "--warehouse", warehouse_dir]) == 0
    assert capsys.readouterr().out == ""


def test_rebuilds_models_in_persistent_warehouse_with_loose_dates(
    spark, warehouse, tmp_path, capsys
):
    warehouse_dir = warehouse.location.path
    row = ("7", 1, None, "96-04-12", date(1998, 6, 1), 1)
    exports_dir = write_tables(tmp_path / "exports", {"src_accounts": [row]})
    assert (
        main(
            ["job", "dim_account", "--data", exports_dir, "--warehouse", warehouse_dir]
        )
        == 0
    )
    assert warehouse.read("dim_account").first().date_created is None
    with pytest.raises(SystemExit, match="keeps no table"):
        main(
            ["job", "stg_accounts", "--data", exports_dir, "--warehouse", warehouse_dir]
        )

    warehouse.create_raw_tables()
    warehouse.raw_table("src_accounts").attach([f"{exports_dir}/src_accounts.parquet"])
    try:
        assert (
            main(
                [
                    "--dates",
                    "loose",
                    "rebuild",
                    "dim_account",
                    "--warehouse",
                    warehouse_dir,
                ]
            )
            == 0
        )
    finally:
        build_session().conf.unset(DATES_SETTING)
    assert "Rebuilt dim_account" in capsys.readouterr().out
    assert warehouse.read("dim_account").first().date_created == date(1996, 4, 12)


def test_lists_every_job_with_description(capsys):
    main(["jobs"])
    output = capsys.readouterr().out
    assert all(
        job.__doc__ and f"  {name}: " in output for name, job in get_all_jobs().items()
    )
