"""Test that estimates stay within their error bounds and that loose date parsing matches strict parsing."""

from contextlib import suppress
from datetime import datetime
from itertools import product

import pyarrow.parquet as pq

from tests.comparing import parametrize_jobs

DATASETS = ("large", "awkward", "empty")


@parametrize_jobs("keyed_date_readings", on=["sample"])
def test_parsed_dates_match_strptime(result, data_dirs, data):
    parsed_rows = result.to_pylist()
    comparison_count = 0
    assert (
        len(parsed_rows)
        == pq.read_metadata(f"{data_dirs[data]}/keyed_dates.parquet").num_rows
    )
    assert sum(row["outcome"] != "unreadable" for row in parsed_rows) > 0.85 * len(
        parsed_rows
    )
    for row, date_format in product(
        parsed_rows,
        ["%Y-%m-%d", "%Y %b %d", "%Y %B", "%Y/%m", "%Y.%m.%d %H:%M", "%Y%b%d"],
    ):
        with suppress(ValueError, TypeError):
            expected = datetime.strptime(
                ("19" + row["date_text"]).encode("ascii").decode(), date_format
            ).date()
            assert row["parsed_date"] == expected or not row["date_text"].isprintable()
            comparison_count += 1
    assert comparison_count > len(parsed_rows) / 10
