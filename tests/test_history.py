"""Test slowly changing dimension (SCD Type 2) history across successive runs."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from ledgerhouse.models import jobs
from ledgerhouse.models.catalog import HISTORIES
from ledgerhouse.operators.history import (
    merge_snapshot,
    get_versions_as_of,
    versions,
    build_history_from_full_extracts,
)
from ledgerhouse.sources.schemas import BY_TABLE
from ledgerhouse.sources.warehouse import RawTables
from tests.comparing import assert_tables_equal, query_expected_result, sorted_rows
from tests.made_up import LOAD_DATES, make_edge_case_tables, write_tables

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (date(1998, 6, day) for day in (1, 2, 3, 4))
SNAPSHOT_SCHEMA = "id int, home int, note string"
HISTORY_SCHEMA = f"{SNAPSHOT_SCHEMA}, valid_from date, valid_to date"
CLIENT_HISTORY_TABLE = "dim_client_district_historical"


def test_merge_snapshot_returns_only_changed_rows(frame):
    existing_rows = [(1, 1), (2, 1), (3, None), (4, None), (5, 1), (6, 1)]
    history_df = frame(
        HISTORY_SCHEMA, [(*row, "old", MONDAY, None) for row in existing_rows]
    )
    snapshot_df = frame(
        SNAPSHOT_SCHEMA,
        [
            (*row, "new")
            for row in [(1, 1), (2, 2), (3, None), (4, 1), (5, None), (7, None)]
        ],
    )
    assert set(
        sorted_rows(merge_snapshot(history_df, snapshot_df, "id", ["home"], TUESDAY))
    ) == {
        (2, 1, "old", MONDAY, TUESDAY, "closed"),
        (2, 2, "new", TUESDAY, None, "opened"),
        (4, None, "old", MONDAY, TUESDAY, "closed"),
        (4, 1, "new", TUESDAY, None, "opened"),
        (5, 1, "old", MONDAY, TUESDAY, "closed"),
        (5, None, "new", TUESDAY, None, "opened"),
        (7, None, "new", TUESDAY, None, "inserted"),
    }


def test_close_absent_closes_missing_keys_and_allows_reinsertion(frame):
    history_df = frame(
        HISTORY_SCHEMA, [(1, None, None, MONDAY, None), (2, 1, None, MONDAY, TUESDAY)]
    )
    changes_df = merge_snapshot(
        history_df,
        frame(SNAPSHOT_SCHEMA, [(2, 1, None)]),
        "id",
        ["home"],
        WEDNESDAY,
        close_absent=True,
    )
    closed = (1, None, None, MONDAY, WEDNESDAY, "closed")
    reinserted = (2, 1, None, WEDNESDAY, None, "inserted")
    assert sorted_rows(changes_df) == [closed, reinserted]


def test_duplicate_keys_in_one_run_are_rejected(frame):
    duplicates_df = frame(SNAPSHOT_SCHEMA, [(1, 1, None), (1, 2, None)])
    with pytest.raises(SparkRuntimeException, match="several rows for id 1"):
        merge_snapshot(
            frame(HISTORY_SCHEMA, []), duplicates_df, "id", ["home"], MONDAY
        ).collect()
    with pytest.raises(SparkRuntimeException, match="several rows for id 1"):
        versions(
            frame("id int, home int, load_date date", [(1, 1, MONDAY), (1, 2, MONDAY)]),
            "id",
            ["home"],
        ).collect()


def test_reverted_value_opens_new_version_and_as_of_lookup_is_unique(frame):
    rows = [(1, 5, MONDAY), (1, None, TUESDAY), (1, None, WEDNESDAY), (1, 5, THURSDAY)]
    history_df = versions(
        frame("id int, home int, load_date date", rows), "id", ["home"]
    )
    assert sorted_rows(history_df) == [
        (1, 5, MONDAY, TUESDAY),
        (1, 5, THURSDAY, None),
        (1, None, TUESDAY, THURSDAY),
    ]
    assert sorted_rows(get_versions_as_of(history_df, TUESDAY)) == [
        (1, None, TUESDAY, THURSDAY)
    ]


def test_key_missing_from_full_extract_is_deleted_then_reopened(frame):
    extracts_df = frame(
        "id int, home int, load_date date",
        [(1, 5, MONDAY), (1, 5, WEDNESDAY), (1, 6, THURSDAY)],
    )
    assert sorted_rows(
        build_history_from_full_extracts(
            extracts_df, "id", ["home"], [MONDAY, TUESDAY, WEDNESDAY, THURSDAY]
        )
    ) == [
        (1, 5, MONDAY, TUESDAY, "deleted"),
        (1, 5, WEDNESDAY, THURSDAY, "changed"),
        (1, 6, THURSDAY, None, None),
    ]


def test_merge_overwrites_same_day_version_and_rejects_earlier_dates(
    spark, frame, warehouse, data_dirs
):
    model = HISTORIES[CLIENT_HISTORY_TABLE]
    table = warehouse.table(CLIENT_HISTORY_TABLE)
    model.catch_up(table, RawTables.open(spark, data_dirs["empty"]))

    def merge(district_id, run_date):
        snapshot_df = frame(
            "client_id bigint, district_id bigint, district_name string",
            [(1, district_id, None)],
        )
        model.merge(table, snapshot_df, run_date)

    merge(1, MONDAY)
    merge(2, TUESDAY)
    merge(3, TUESDAY)
    with pytest.raises(ValueError, match="cannot take a run"):
        merge(4, MONDAY)
    history_df = table.read().select("district_id", "valid_from", "valid_to")
    assert sorted_rows(history_df) == [(1, MONDAY, TUESDAY), (3, TUESDAY, None)]


@pytest.mark.parametrize("data", ["awkward"])
def test_merge_builds_full_history_and_is_idempotent(
    spark, warehouse, data_dirs, data, duck
):
    job_args = spark, data_dirs[data], warehouse.location.path
    assert jobs.client_snapshot_merge(*job_args).count() > 0
    assert jobs.client_snapshot_merge(*job_args).count() == 0
    expected = query_expected_result(duck, CLIENT_HISTORY_TABLE)
    assert_tables_equal(
        warehouse.read(CLIENT_HISTORY_TABLE).select(expected.column_names), expected
    )


@pytest.mark.parametrize("data", ["awkward"])
@pytest.mark.parametrize(
    "name", [CLIENT_HISTORY_TABLE, "fact_loan_event", "permanent_order_history"]
)
def test_history_applies_newer_loads_incrementally_and_rejects_older_loads(
    spark, warehouse, tmp_path, data_dirs, data, duck, name
):
    job = getattr(jobs, name)
    warehouse_dir = warehouse.location.path
    rows_by_table = make_edge_case_tables()
    earlier_tables = {
        table: [row for row in rows_by_table[table] if row[-2] <= LOAD_DATES[2]]
        for table in BY_TABLE
    }
    earlier_dir = write_tables(tmp_path / "earlier", earlier_tables)
    job(spark, earlier_dir, warehouse_dir)
    initial_folders = warehouse.table(name).manifest.folders
    assert_tables_equal(
        job(spark, data_dirs[data], warehouse_dir), query_expected_result(duck, name)
    )
    updated_manifest = warehouse.table(name).manifest
    assert updated_manifest.folders == initial_folders
    with pytest.raises(ValueError, match="cannot take a run"):
        job(spark, earlier_dir, warehouse_dir)
    assert warehouse.table(name).manifest == updated_manifest
