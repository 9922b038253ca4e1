"""Test that streams produce the same tables regardless of batching or a crash right after a table commit."""

import gzip
import os
import time
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from ledgerhouse.ingest.loader import QUARANTINE
from ledgerhouse.sources.filesystem import Location
from ledgerhouse.streaming import landed, monitors
from ledgerhouse.streaming.catalog import STREAMS, start_stream
from tests import made_up
from tests.comparing import assert_tables_equal, query_expected_result, sorted_rows

FIRST, SECOND, THIRD = (date(1998, 11, day) for day in (1, 2, 3))


@pytest.fixture
def data():
    return "awkward"


@pytest.fixture
def feed(tmp_path):
    return tmp_path / "incoming files"


@pytest.fixture
def catch_up(warehouse, feed, monkeypatch):
    """Run a stream over all available input, optionally crashing right after it commits its output table."""
    original_create = Location.create

    def run_stream(name, simulate_crash=False):
        def create_then_fail(location, text=""):
            original_create(location, text)
            if f"{warehouse.location.path}/{name}/" in location.path:
                raise OSError("stopped for the test")

        if not simulate_crash:
            start_stream(name, str(feed), warehouse).awaitTermination()
            return
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(Location, "create", create_then_fail)
            start_stream(name, str(feed), warehouse).awaitTermination()

    return run_stream


def run_micro_batches(catch_up, feed, name, table, batches):
    for batch_index, rows in enumerate(batches):
        made_up.write_rows(feed / f"{batch_index}.parquet", table, rows)
        if batch_index == 1:
            catch_up(name, simulate_crash=True)
        catch_up(name)


@pytest.mark.parametrize(
    ("name", "table", "statement"),
    [
        (monitors.LOAN_EVENTS, "src_loans", "stream_loan_status_changes"),
        (monitors.WEEKLY_VOLUME, "src_transactions", "stream_weekly_operation_volume"),
        (monitors.ALERTS, "src_transactions", "stream_pass_through_alerts"),
    ],
)
def test_monitors_match_reference_query_for_complete_loads(
    warehouse, duck, feed, catch_up, name, table, statement
):
    rows = made_up.make_edge_case_tables()[table]
    load_dates = made_up.LOAD_DATES
    batches = [
        [row for row in rows if row[-2] in dates]
        for dates in (load_dates[:1], load_dates[1:3], load_dates[3:])
    ]
    run_micro_batches(catch_up, feed, name, table, batches)
    expected = query_expected_result(duck, statement)
    assert_tables_equal(warehouse.read(name).select(expected.column_names), expected)


def test_handles_late_duplicate_and_corrupt_landing_files(warehouse, feed, catch_up):
    def write_file(load_date, name, *lines):
        made_up.write_landing_file(feed, load_date, name, lines, header="trans_id;type")

    write_file(SECOND, "trans", "1;first line", "1;last line")
    catch_up(landed.LIVE_TRANSACTIONS)
    write_file(FIRST, "trans", "1;older", "2;late")
    write_file(SECOND, "trans.1", "1;first line", "1;last line")
    write_file(THIRD, "trans", "1;refused", "corrupted for the test")
    write_file(THIRD, "card", "3;another source")
    catch_up(landed.LIVE_TRANSACTIONS, simulate_crash=True)
    catch_up(landed.LIVE_TRANSACTIONS)
    current_df = warehouse.read(landed.LIVE_TRANSACTIONS).select(
        "trans_id", "type", "load_date"
    )
    assert sorted_rows(current_df) == [(1, "last line", SECOND), (2, "late", FIRST)]
    assert warehouse.read(QUARANTINE).count() == 1


def test_loads_all_file_variants_and_reprocesses_repaired_or_overwritten_files(
    warehouse, feed, catch_up
):
    def write_file(path, line, mtime):
        path.parent.mkdir(parents=True, exist_ok=True)
        content = f"trans_id;type\n{line}\n".encode()
        path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
        os.utime(path, (mtime, mtime))

    def run_and_get_types():
        catch_up(landed.LIVE_TRANSACTIONS)
        return [
            trans_type
            for _, trans_type in sorted_rows(
                warehouse.read(landed.LIVE_TRANSACTIONS).select("trans_id", "type")
            )
        ]

    now = time.time()
    rejected_path = feed / f"load_date={THIRD}" / "trans.csv"
    write_file(feed / f"load_date={FIRST}" / "trans", "1;bare", now)
    write_file(feed / f"load_date={SECOND}" / "trans.csv.gz", "2;compressed", now)
    write_file(rejected_path, "corrupted for the test", now)
    write_file(feed / "trans.csv", "4;undated", now)
    assert run_and_get_types() == ["bare", "compressed", "undated"]
    write_file(rejected_path, "3;repaired", now + 5)
    write_file(feed / "trans.csv", "4;overwritten", now + 86_400)
    assert run_and_get_types() == ["bare", "compressed", "repaired", "overwritten"]
    version = warehouse.table(landed.LIVE_TRANSACTIONS).manifest.version
    catch_up(landed.LIVE_TRANSACTIONS)
    assert warehouse.table(landed.LIVE_TRANSACTIONS).manifest.version == version


@pytest.mark.parametrize(
    "name", [name for name in STREAMS if name != monitors.LOAN_EVENTS]
)
def test_micro_batch_reads_only_affected_partitions(
    warehouse, feed, catch_up, tmp_path, name
):
    def ingest_transaction(load_date, trans_id, trans_date):
        row = (
            trans_id,
            "7",
            trans_date,
            "PRIJEM",
            "PREVOD Z UCTU",
            20_000.0,
            1.0,
            None,
            None,
            None,
            load_date,
            1,
        )
        if name == landed.LIVE_TRANSACTIONS:
            made_up.write_landing_file(
                feed,
                load_date,
                "trans",
                [f"{trans_id};{trans_date}"],
                header="trans_id;date",
            )
        else:
            made_up.write_rows(feed / f"{load_date}.parquet", "src_transactions", [row])
        catch_up(name)

    warehouse.create_raw_tables()
    ingest_transaction(FIRST, 10**7, "950505")
    untouched_files = list(tmp_path.rglob("partition_*/*.parquet"))
    assert untouched_files
    for file in untouched_files:
        file.write_text("corrupted for the test")
    ingest_transaction(SECOND, 1, "960101")
    ingest_transaction(THIRD, 1, "960201")
