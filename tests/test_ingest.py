"""Test ingestion of individual delimited files. All records, including malformed ones, are synthetic."""

import gzip
import os
from datetime import date
from fractions import Fraction

import pytest

from ledgerhouse.ingest.loader import QUARANTINE, load_files
from ledgerhouse.sources.landing import Inbox, list_files, read_lines
from tests.comparing import sorted_rows
from tests.made_up import write_landing_file

LOAD_DATE = date(1998, 11, 1)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing area"


@pytest.fixture
def load(spark, warehouse, landing):
    """Return a helper that loads landing files and reports (id, record count, malformed count, accepted) for each."""

    def run(**options):
        results = load_files(
            warehouse, list_files(spark, str(landing), LOAD_DATE), **options
        )
        return sorted(
            (result.file.file_id, result.records, result.malformed, result.accepted)
            for result in results
        )

    return run


def clients(num_valid, num_malformed=0):
    return [f"{client_id};706213;1" for client_id in range(num_valid)] + [
        "?;706213;1"
    ] * num_malformed


def test_error_budget_is_inclusive_and_rejected_file_does_not_block_others(
    warehouse, landing, load
):
    for file_id, lines in enumerate([clients(3), clients(19, 1), clients(18, 1), []]):
        write_landing_file(landing, LOAD_DATE, f"client.{file_id}", lines)
    assert load() == [
        (0, 3, 0, True),
        (1, 20, 1, True),
        (2, 19, 1, False),
        (3, 0, 0, True),
    ]
    assert sorted_rows(warehouse.read("src_clients").groupBy("file_id").count()) == [
        (0, 3),
        (1, 19),
    ]
    assert sorted_rows(
        warehouse.read(QUARANTINE).select("file_id", "file_accepted")
    ) == [(1, True), (2, False)]


def test_resolves_columns_by_name_and_records_quarantine_reasons(
    warehouse, landing, load
):
    lines = [
        '" A;""x"" ";-;007;-1.50',
        "A;-;1",
        'A";-;1;1',
        "",
        "A;-;;?",
        "A;-;-1;?",
        "A;-;1;12,50",
    ]
    write_landing_file(
        landing, LOAD_DATE, "loan", lines, header='"status";note;loan_id;amount'
    )
    load(budget=Fraction(1))
    assert sorted_rows(warehouse.read("src_loans")) == [
        (7, None, None, -1.5, None, None, ' A;"x" ', LOAD_DATE, 2, 0)
    ]
    assert sorted_rows(
        warehouse.read(QUARANTINE).select(
            "line_no", "line_text", "reason", "bad_column"
        )
    ) == [
        (3, lines[1], "shape", None),
        (4, lines[2], "shape", None),
        (6, lines[4], "missing_id", "loan_id"),
        (7, lines[5], "bad_number", "loan_id"),
        (8, lines[6], "bad_number", "amount"),
    ]


def test_load_is_idempotent_and_rejected_file_can_be_replaced(warehouse, landing, load):
    os.utime(write_landing_file(landing, LOAD_DATE, "client", clients(1, 1)), (0, 0))
    assert load() == load() == [(0, 2, 1, False)]
    os.utime(write_landing_file(landing, LOAD_DATE, "client", clients(1, 1)), (1, 1))
    assert load() == [(0, 2, 1, False)]
    write_landing_file(landing, LOAD_DATE, "client", clients(2))
    assert load() == load() == [(0, 2, 0, True)]
    assert (
        warehouse.read("src_clients").count(),
        warehouse.read(QUARANTINE).count(),
    ) == (2, 1)


def test_loads_gzip_file_with_bom_and_crlf_line_endings(warehouse, landing, load):
    folder = landing / f"load_date={LOAD_DATE}"
    folder.mkdir(parents=True)
    (folder / "card.csv.gz").write_bytes(
        gzip.compress("card_id;type\r\n1;zlatá\r\n".encode("utf-8-sig"))
    )
    (folder / "notes.csv").write_text("not a source")
    assert load() == [(0, 1, 0, True)]
    assert sorted_rows(warehouse.read("src_cards").select("card_id", "type")) == [
        (1, "zlatá")
    ]


def test_gzip_files_are_read_once_and_keep_their_line_numbers(spark, landing, capsys):
    folder = landing / f"load_date={LOAD_DATE}"
    folder.mkdir(parents=True)
    for name in ("card.csv.gz", "loan.csv.gz"):
        (folder / name).write_bytes(gzip.compress(b"header\nfirst\n\nlast\n"))
    lines_df = read_lines(spark, list_files(spark, str(landing), LOAD_DATE)).select(
        "line_no", "line_text"
    )
    lines_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 2
    assert sorted_rows(lines_df) == [
        (2, "first"),
        (2, "first"),
        (4, "last"),
        (4, "last"),
    ]


def test_falls_back_to_undated_files_when_date_partition_is_missing(
    spark, warehouse, landing, load
):
    later_date = date(1998, 11, 2)
    write_landing_file(landing, later_date, "card", [])
    (landing / "client").write_text("client_id\n5\n")
    assert load() == [(0, 1, 0, True)]
    assert sorted_rows(
        warehouse.read("src_clients").select("client_id", "load_date")
    ) == [(5, LOAD_DATE)]
    assert [
        file.source.name for file in list_files(spark, str(landing), later_date)
    ] == ["card"]


def test_rejects_plain_and_gzip_copies_of_same_file(spark, landing):
    plain_path = write_landing_file(landing, LOAD_DATE, "client", clients(1))
    plain_path.with_name("client.csv.gz").write_bytes(
        gzip.compress(plain_path.read_bytes())
    )
    with pytest.raises(ValueError, match="more than once"):
        list_files(spark, str(landing), LOAD_DATE)


def test_line_order_is_preserved_across_input_splits(spark, landing):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    lines = [str(index) * (index % 7) for index in range(600)]
    write_landing_file(landing, LOAD_DATE, "client", lines)
    lines_df = read_lines(session, list_files(session, str(landing), LOAD_DATE)).select(
        "line_no", "line_text"
    )
    line_numbers, line_texts = zip(*sorted_rows(lines_df), strict=True)
    assert lines_df.rdd.getNumPartitions() > 5
    assert list(line_texts) == list(filter(None, lines))
    assert list(line_numbers) == [
        line_no for line_no, line in enumerate(lines, 2) if line
    ]
    session.conf.set("spark.sql.files.maxPartitionNum", "2")
    coalesced_df = read_lines(
        session, list_files(session, str(landing), LOAD_DATE)
    ).select("line_no", "line_text")
    assert sorted_rows(coalesced_df) == list(zip(line_numbers, line_texts, strict=True))


def test_multipart_file_is_ignored_until_header_exists(spark, landing):
    folder = landing / f"load_date={LOAD_DATE}" / "file=card.4"
    folder.mkdir(parents=True)
    (folder / "part-0.txt").write_text("9;1;gold\n")
    assert list_files(spark, str(landing), LOAD_DATE) == []
    (folder / "header.csv").write_text("card_id;type\n")
    (file,) = list_files(spark, str(landing), LOAD_DATE)
    assert (file.file_id, file.header) == (4, ["card_id", "type"])
    assert sorted_rows(read_lines(spark, [file])) == [
        (LOAD_DATE, "card.4", 9, "1;gold")
    ]


def test_captured_files_are_not_landed_twice(spark, landing, data_dirs):
    inbox = Inbox(spark, data_dirs["awkward"])
    inbox.land(str(landing), ["card"])
    with pytest.raises(FileExistsError):
        inbox.land(str(landing), ["card"])
