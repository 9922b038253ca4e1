"""Tests for table storage, warehouse leases, and intermediate results."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerhouse.plans.lease import Lease, RunInProgress
from ledgerhouse.sources.filesystem import Location
from ledgerhouse.sources.partitioning import by_year
from ledgerhouse.sources.scratch import (
    IntermediateResults,
    materialize,
    get_shared_folder,
)
from ledgerhouse.sources.tables import Table
from tests.comparing import sorted_rows

ID_VALUE_SCHEMA = "id int, value string"


def test_read_fails_for_missing_table_and_create_preserves_existing_rows(
    warehouse, frame
):
    with pytest.raises(FileNotFoundError):
        warehouse.read("pairs")
    assert warehouse.table("pairs").create(ID_VALUE_SCHEMA).read().dtypes == [
        ("id", "int"),
        ("value", "string"),
    ]
    warehouse.table("pairs").append(frame(ID_VALUE_SCHEMA, [(1, "a")]))
    assert sorted_rows(warehouse.table("pairs").create(ID_VALUE_SCHEMA).read()) == [
        (1, "a")
    ]


def test_table_opens_at_latest_version(warehouse):
    table = warehouse.table("pairs").create(ID_VALUE_SCHEMA)
    for version in range(1, 19):
        assert warehouse.table("pairs").manifest.version == version
        table.attach([])


def test_replacing_table_from_itself_preserves_reader_snapshot(warehouse, frame):
    table = warehouse.table("pairs").replace(frame(ID_VALUE_SCHEMA, [(1, "a")]))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.upper("value")))
    assert (sorted_rows(snapshot_df), sorted_rows(warehouse.read("pairs"))) == (
        [(1, "a")],
        [(1, "A")],
    )


def test_failed_and_unpublished_writes_leave_table_unchanged(warehouse, frame):
    table = warehouse.table("pairs").replace(
        frame(ID_VALUE_SCHEMA, [(1, "a")]), {"run": 1}
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(
            table.read().withColumn("value", F.raise_error("lost").cast("string")),
            {"run": 2},
        )
    draft = table.draft_upsert(frame(ID_VALUE_SCHEMA, [(1, "b")]), ["id"])
    assert sorted_rows(draft.rows) == [(1, "b")]
    assert (sorted_rows(warehouse.read("pairs")), warehouse.table("pairs").notes) == (
        [(1, "a")],
        {"run": 1},
    )


def test_metadata_is_preserved_by_compact_and_cleared_by_replace(warehouse, frame):
    table = (
        warehouse.table("pairs")
        .append(frame(ID_VALUE_SCHEMA, []), {"run": 1})
        .append(frame(ID_VALUE_SCHEMA, []), {"file": "a"})
    )
    assert table.compact().notes == {"run": 1, "file": "a"}
    assert table.replace(frame(ID_VALUE_SCHEMA, [])).notes == {}


def test_second_writer_fails_on_commit_conflict(warehouse, frame):
    first_writer = warehouse.table("pairs")
    second_writer = warehouse.table("pairs")
    first_writer.replace(frame(ID_VALUE_SCHEMA, [(1, "one")]))
    with pytest.raises(FileExistsError):
        second_writer.replace(frame(ID_VALUE_SCHEMA, [(1, "other")]))
    assert sorted_rows(warehouse.read("pairs")) == [(1, "one")]


def test_upsert_replaces_or_deletes_all_rows_for_key(warehouse, frame):
    table = warehouse.table("pairs").replace(
        frame(ID_VALUE_SCHEMA, [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "e")])
    )
    table.upsert(
        frame(ID_VALUE_SCHEMA, [(1, "f"), (5, "g"), (5, "g")]),
        ["id"],
        clear=frame("id int", [(1,), (2,), (3,)]),
    )
    table.upsert(frame(ID_VALUE_SCHEMA, [(2, None)]), ["id"])
    expected = [(1, "f"), (2, None), (4, "e"), (5, "g"), (5, "g")]
    assert sorted_rows(table.read()) == expected
    assert sorted_rows(
        table.read(matching=frame("value string", [("a",), ("e",), ("f",)]))
    ) == [(1, "f"), (4, "e")]
    assert sorted_rows(table.compact().read()) == expected
    assert table.manifest.upserts == []


def test_upsert_does_not_hide_rows_appended_later(warehouse, frame):
    table = (
        warehouse.table("pairs")
        .replace(frame(ID_VALUE_SCHEMA, [(1, "a")]))
        .upsert(frame(ID_VALUE_SCHEMA, [(1, "b")]), ["id"])
    )
    assert sorted_rows(table.append(frame(ID_VALUE_SCHEMA, [(1, "c")])).read()) == [
        (1, "b"),
        (1, "c"),
    ]


def test_table_auto_compacts_at_folder_limit(warehouse, frame):
    table = Table(warehouse.location / "pairs", max_folders=3)
    for i in range(4):
        table.upsert(frame(ID_VALUE_SCHEMA, [(0, str(i)), (i + 1, None)]), ["id"])
    assert len(table.manifest.upserts) == 1
    assert sorted_rows(table.read()) == [
        (0, "3"),
        (1, None),
        (2, None),
        (3, None),
        (4, None),
    ]


def test_partition_filter_prunes_other_years(warehouse, frame, capsys):
    schema = "id int, day date"
    date_1995 = date(1995, 1, 1)
    date_1996 = date(1996, 1, 1)
    table = warehouse.table("days").replace(
        frame(schema, [(1, date_1995), (2, date_1995), (3, None)]), None, by_year("day")
    )
    table.upsert(
        frame(schema, [(2, date_1996)]),
        ["id", "day"],
        clear=frame(schema, [(2, date_1995)]),
    )
    assert sorted_rows(table.read()) == [(1, date_1995), (2, date_1996), (3, None)]
    for year, row in {1995: (1, date_1995), 1996: (2, date_1996)}.items():
        year_df = table.read_partitioned().filter(F.col("partition_year") == year)
        assert sorted_rows(year_df) == [(*row, year)]
        year_df.explain("formatted")
        assert re.search(
            rf"PartitionFilters: .*partition_year#\d+ = {year}", capsys.readouterr().out
        )
    with pytest.raises(ValueError, match="must include day"):
        table.upsert(frame(schema, [(2, date_1995)]), ["id"])


def test_repeated_upserts_compact_only_affected_partition(warehouse, frame):
    schema = "id int, day date"
    date_1995 = date(1995, 1, 1)
    date_1996 = date(1996, 1, 1)
    table = warehouse.table("days").replace(
        frame(schema, [(0, date_1995), (0, date_1996)]), None, by_year("day")
    )
    untouched_folder, initial_1996_folder = table.manifest.folders
    for i in range(70):
        table.upsert(frame(schema, [(i % 5, date_1996)]), ["id", "day"])
    assert untouched_folder in table.manifest.folders
    assert len(table.manifest.folders + table.manifest.upserts) <= 1 + table.max_folders
    assert sorted_rows(table.read()) == [
        (0, date_1995),
        *((i, date_1996) for i in range(5)),
    ]
    superseded = {f"file:{path}" for path in table.superseded_folders()}
    assert initial_1996_folder in superseded
    assert not any(untouched_folder.startswith(path) for path in superseded)


def test_only_folders_unreferenced_by_retained_versions_are_superseded(
    warehouse, frame
):
    table = warehouse.table("pairs")
    folders = [
        table.replace(frame(ID_VALUE_SCHEMA, [])).manifest.folders[0] for _ in range(3)
    ]
    table.draft_append(frame(ID_VALUE_SCHEMA, []))
    assert [
        f"file:{path}" for path in table.superseded_folders(kept_versions=2)
    ] == folders[:1]


def test_lease_is_exclusive_until_released(warehouse):
    with pytest.raises(ZeroDivisionError), Lease(warehouse.location):
        with pytest.raises(RunInProgress), Lease(warehouse.location):
            pass
        raise ZeroDivisionError
    with Lease(warehouse.location) as lease:
        lease.confirm()


def test_stale_lease_fails_confirmation_after_takeover(warehouse):
    with Lease(warehouse.location) as old_lease, Lease(
        warehouse.location, stale_after=timedelta(0)
    ) as new_lease:
        new_lease.confirm()
        with pytest.raises(RunInProgress):
            old_lease.confirm()


def test_lease_renewal_prevents_takeover(warehouse):
    with Lease(warehouse.location, renew_every=timedelta(seconds=0.05)):
        time.sleep(3)
        with pytest.raises(RunInProgress), Lease(
            warehouse.location, stale_after=timedelta(seconds=2)
        ):
            pass


def test_publish_fails_after_lease_takeover(warehouse, frame):
    with Lease(warehouse.location / "leases") as old_lease:
        draft = Table(
            warehouse.location / "pairs", guard=old_lease.confirm
        ).draft_append(frame(ID_VALUE_SCHEMA, [(1, "a")]))
        with Lease(
            warehouse.location / "leases", stale_after=timedelta(0)
        ), pytest.raises(RunInProgress):
            draft.publish()
    assert not warehouse.table("pairs").exists


def test_intermediate_result_is_deleted_on_overwrite_or_context_exit(spark, frame):
    with IntermediateResults(spark) as results:
        first_df = results.write("pass", frame(ID_VALUE_SCHEMA, [(1, "a")]))
        second_df = results.write("pass", first_df.withColumn("id", F.col("id") + 1))
        files = [Location(spark, df.inputFiles()[0]) for df in (first_df, second_df)]
        assert [file.exists() for file in files] == [False, True]
        assert sorted_rows(second_df) == [(2, "a")]
    assert not files[1].exists()


def test_exactly_one_concurrent_claim_succeeds(warehouse):
    with ThreadPoolExecutor(8) as pool:
        assert (
            sum(pool.map(lambda _: (warehouse.location / "slot").claim(), range(8)))
            == 1
        )


def test_materialize_writes_to_shared_folder(spark, frame):
    (file,) = materialize(frame(ID_VALUE_SCHEMA, [(1, "a")])).inputFiles()
    assert get_shared_folder(spark).path.removeprefix("file:") in file


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_spark).path == "hdfs:///shared"
