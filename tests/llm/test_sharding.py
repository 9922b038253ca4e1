"""Stratified shards are balanced, contiguous, match the corpus mixture and are independent of input partitioning."""

from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest

from ledgerhouse.llm.sharding import interleave_into_shards, write_shards
from tests.comparing import assert_tables_equal, sorted_rows
from tests.llm.corpus import (
    sort_nulls_last,
    make_edge_case_texts,
    with_conflicting_columns,
)

ROWS_SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def rows():
    sources = Random(1).choices(
        ["hot", "warm", "", None, "rare"], [50, 25, 12, 12, 1], k=2000
    )
    return [(n, "text", source) for n, source in enumerate(sources)] + [
        (*row, "hot") for row in make_edge_case_texts()
    ]


def test_each_shard_and_its_first_half_match_source_distribution(frame, rows):
    sharded_df = interleave_into_shards(
        with_conflicting_columns(frame(ROWS_SCHEMA, rows)), 13
    )
    actual = sorted_rows(sharded_df.select("shard", "slot", "doc_id", "text", "source"))
    shards = defaultdict(list)
    assert sort_nulls_last([row[2:] for row in actual]) == sort_nulls_last(rows)
    for shard, slot, *_, source in actual:
        assert slot == len(shards[shard])
        shards[shard].append(source)
    assert sorted(shards) == list(range(13))
    assert {len(sources) for sources in shards.values()} == {
        len(rows) // 13,
        -(-len(rows) // 13),
    }
    for segment in [
        *shards.values(),
        *(sources[: len(sources) // 2] for sources in shards.values()),
    ]:
        for source, count in Counter(row[2] for row in rows).items():
            assert abs(segment.count(source) - len(segment) * count / len(rows)) <= 2


def test_sharding_depends_on_seed_but_not_input_partitioning(frame, scattered, rows):
    baseline_df = interleave_into_shards(frame(ROWS_SCHEMA, rows), 8)
    assert_tables_equal(
        baseline_df, interleave_into_shards(scattered(ROWS_SCHEMA, rows[::-1]), 8)
    )
    assert sorted_rows(baseline_df) != sorted_rows(
        interleave_into_shards(frame(ROWS_SCHEMA, rows), 8, seed=1)
    )


def test_written_shards_are_in_slot_order(scattered, rows, tmp_path):
    write_shards(
        interleave_into_shards(scattered(ROWS_SCHEMA, rows[:600]), 2),
        str(tmp_path / "shards"),
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(300))


def test_handles_fewer_rows_than_shards_and_empty_input(frame, rows):
    assignments = sorted_rows(
        interleave_into_shards(frame(ROWS_SCHEMA, rows[:3]), 40).select("shard", "slot")
    )
    assert assignments == [(0, 0), (13, 0), (26, 0)]
    assert interleave_into_shards(frame(ROWS_SCHEMA, []), 40).count() == 0
