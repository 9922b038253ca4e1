"""Test relational operators against plain Python references, using data skewed by a hot key."""

from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, groupby
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F

from ledgerhouse.operators.compare import label_changes
from ledgerhouse.operators.joins import aggregate_days_around_anchors, join_as_of
from ledgerhouse.operators.latest import latest_per_key, filter_newer_rows
from ledgerhouse.operators.ordered import (
    BLOCK_COLUMN,
    exact_percentiles,
    position_by_day,
    with_running_total,
    with_blocks,
    with_previous_value,
)
from ledgerhouse.operators.periods import explode_months, trailing_sum
from ledgerhouse.operators.reshape import fill_type_defaults
from tests.comparing import sorted_rows

START_DATE = date(1996, 1, 1)
SKEWED_SCHEMA = "key string, id bigint, value bigint"


def day(offset: int) -> date:
    return START_DATE + timedelta(offset)


@pytest.fixture(scope="module")
def skewed():
    rng = Random(3)
    keys = rng.choices(["hot", "warm", *"abcdefgh"], [600, 100, *[1] * 8], k=5000)
    return sorted(
        (key, row_id, rng.randrange(-50, 50)) for row_id, key in enumerate(keys)
    )


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


def test_latest_per_key_deduplicates_and_keeps_entire_latest_row(frame):
    rows = [
        (1, 1, 9, "old"),
        (1, 2, 1, "early"),
        (1, 2, 2, None),
        (1, 2, 2, None),
        (2, 1, 1, "only"),
    ]
    latest_df = latest_per_key(
        frame("id int, load int, line int, text string", rows), ["id"], ["load", "line"]
    )
    assert sorted_rows(latest_df) == [(1, 2, 2, None), (2, 1, 1, "only")]


def test_filter_newer_rows_keeps_only_strictly_newer_versions(frame):
    existing_df = frame("id int, version int", [(1, 5), (2, 5), (3, 5)])
    incoming_df = frame("id int, version int", [(1, 4), (2, 5), (3, 6), (3, 7), (4, 1)])
    assert sorted_rows(
        filter_newer_rows(incoming_df, existing_df, "id", ["version"])
    ) == [(3, 7), (4, 1)]


def test_label_changes_uses_null_safe_equality(frame):
    before_df = frame("id int, value int", [(None, None), (1, None), (2, 2), (9, 9)])
    after_df = frame("id int, value int", [(None, None), (1, 1), (2, None), (3, None)])
    labelled_df = label_changes(after_df, before_df, ["id"], ["value"], "change").drop(
        "value"
    )
    assert sorted_rows(labelled_df) == [
        (1, "updated"),
        (2, "updated"),
        (3, "inserted"),
        (None, "unchanged"),
    ]


def test_nulls_are_filled_with_type_defaults(frame):
    df = frame("a string, b bigint, c double, d date", [(None,) * 4])
    assert sorted_rows(fill_type_defaults(df)) == [("", 0, 0.0, date(1970, 1, 1))]


def test_only_large_groups_are_split_into_blocks(frame, skewed):
    sizes = Counter(
        sorted_rows(
            with_blocks(frame(SKEWED_SCHEMA, skewed), "id", ["key"]).select(
                "key", BLOCK_COLUMN
            )
        )
    )
    assert max(sizes.values()) < len(skewed) / 16
    assert {block for key, block in sizes if key not in ("hot", "warm")} == {0}


def test_single_high_volume_day_is_split_into_blocks(frame):
    df = frame(
        "day date, id bigint", [(START_DATE, 10**9 + offset) for offset in range(3200)]
    )
    sizes = Counter(
        sorted_rows(with_blocks(df, position_by_day("day", "id")).select(BLOCK_COLUMN))
    )
    assert max(sizes.values()) < 200


def test_running_totals_carry_across_blocks(frame, skewed):
    blocked_df = with_blocks(frame(SKEWED_SCHEMA, skewed), "id", ["key"])
    totals = [
        total
        for group in group_by_key(skewed)
        for total in accumulate(row[2] for row in group)
    ]
    expected = [(*row, total) for row, total in zip(skewed, totals, strict=True)]
    assert (
        sorted_rows(with_running_total(blocked_df, "value", ["key"], ["id"], "total"))
        == expected
    )


def test_previous_values_carry_across_blocks(frame, skewed):
    rows = [
        (key, row_id, value if value % 3 else None) for key, row_id, value in skewed
    ]
    blocked_df = with_blocks(frame(SKEWED_SCHEMA, rows), "id", ["key"])
    previous_values = [
        value
        for group in group_by_key(rows)
        for value in [None, *(row[2] for row in group[:-1])]
    ]
    expected = [(*row, value) for row, value in zip(rows, previous_values, strict=True)]
    assert (
        sorted_rows(
            with_previous_value(blocked_df, "value", ["key"], ["id"], "previous")
        )
        == expected
    )


def test_percentiles_are_exact(frame, skewed):
    percents = (1, 50, 99, 100)
    expected = []
    for group in group_by_key(skewed):
        values = sorted(row[2] for row in group)
        percentile_values = (
            values[ceil(len(values) * percent / 100) - 1] for percent in percents
        )
        expected.append((group[0][0], len(values), *percentile_values))
    assert (
        sorted_rows(
            exact_percentiles(frame(SKEWED_SCHEMA, skewed), "value", ["key"], percents)
        )
        == expected
    )


def test_join_as_of_includes_valid_from_and_excludes_valid_to(frame):
    version_rows = [
        (1, None, day(1), "a"),
        (1, day(2), None, "b"),
        (None, None, None, "of nobody"),
    ]
    versions_df = frame(
        "id int, valid_from date, valid_to date, name string", version_rows
    )
    df = frame(
        "id int, day date", [(1, day(0)), (1, day(1)), (1, day(2)), (None, day(3))]
    )
    assert [
        row[-1] for row in sorted_rows(join_as_of(df, versions_df, "id", "day"))
    ] == ["a", None, "b", None]


@pytest.mark.parametrize("span", [range(-7, 0), range(-3, 4), range(1)])
def test_aggregate_days_around_anchors_counts_each_day_in_range_once(frame, span):
    rng = Random(4)
    rows = [(rng.choice("aab"), day(rng.randrange(-9520, -9470))) for _ in range(200)]
    anchors = [
        *rng.choices(rows, k=15),
        ("c", START_DATE),
        (None, START_DATE),
        ("a", None),
    ]
    result_df = aggregate_days_around_anchors(
        frame("key string, day date", rows),
        "day",
        frame("key string, anchor date", anchors),
        "anchor",
        key="key",
        span=span,
        totals=[F.count("*").alias("rows")],
    )
    pairs = (
        (key, anchor, (row_date - anchor).days)
        for key, row_date in rows
        for anchor_key, anchor in set(anchors[:15])
        if anchor_key == key
    )
    expected = Counter(pair for pair in pairs if pair[2] in span)
    assert sorted_rows(
        result_df.select("key", "anchor", "days_apart", "rows")
    ) == sorted((*pair, count) for pair, count in expected.items())


def test_trailing_sum_uses_date_range_instead_of_row_offsets(frame):
    df = frame(
        "key int, day int, value int",
        [(1, 0, 1), (1, 2, 10), (1, 3, 100), (1, 9, 1000), (2, 3, 5)],
    )
    sums = [
        trailing_sum("value", "key", "day", days) for days in (range(3), range(1, 4))
    ]
    expected = [
        (1, 0, 1, 0),
        (1, 2, 11, 1),
        (1, 3, 110, 11),
        (1, 9, 1000, 0),
        (2, 3, 5, 0),
    ]
    assert sorted_rows(df.select("key", "day", *sums)) == expected


def test_explode_months_includes_first_and_last_month(frame):
    df = frame("first date, last date", [(date(1995, 12, 31), date(1996, 2, 1))])
    months = [
        row[-1] for row in sorted_rows(explode_months(df, "first", "last", "month"))
    ]
    assert months == [date(1995, 12, 1), date(1996, 1, 1), date(1996, 2, 1)]
