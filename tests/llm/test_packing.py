"""Tests for length bucketing against a brute-force reference, and for batch packing via an exact round trip."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerhouse.llm.packing import find_optimal_boundaries, pack_batches
from ledgerhouse.llm.tokens import Vocabulary
from tests.comparing import assert_tables_equal
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    make_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read()


def total_padded_length(histogram, boundaries):
    return sum(
        count * min(bound for bound in boundaries if bound >= length)
        for length, count in histogram.items()
    )


def test_bucket_boundaries_minimise_padding():
    rng = Random(1)
    for _ in range(300):
        lengths, num_buckets = sorted(
            rng.sample(range(1, 40), rng.randint(1, 10))
        ), rng.randint(1, 5)
        histogram = {length: rng.choice([1, 2, 3, 50]) for length in lengths}
        actual = find_optimal_boundaries(lengths, list(histogram.values()), num_buckets)
        candidates = (
            [*inner, lengths[-1]]
            for size in range(num_buckets)
            for inner in combinations(lengths[:-1], size)
        )
        assert len(actual) <= num_buckets
        assert total_padded_length(histogram, actual) == min(
            total_padded_length(histogram, boundaries) for boundaries in candidates
        )


def test_batches_are_full_respect_token_budget_and_round_trip_texts(frame, vocabulary):
    rng = Random(2)
    rows = [
        *((doc_id, generate_text(rng, rng.randrange(200))) for doc_id in range(300)),
        (300, "<|endoftext|>"),
    ]
    rows += [(301, " " * 200_000 + "x"), *make_edge_case_texts()]
    docs = with_conflicting_columns(frame(TEXTS_SCHEMA, rows))
    sequences = pack_batches(
        docs, vocabulary, max_length=256, buckets=4, token_budget=1000
    ).collect()

    tokens_by_id = {rank: token for token, rank in vocabulary.ranks.items()} | {
        vocabulary.end_of_text: b"\xff"
    }
    decoded = defaultdict(bytes)
    batches = defaultdict(list)
    for row in sorted(sequences, key=lambda row: row.token_offset):
        token_ids = np.frombuffer(row.token_ids, vocabulary.id_type).tolist()
        assert len(token_ids) == row.n_tokens
        decoded[row.doc_id] += b"".join(map(tokens_by_id.get, token_ids))
        batches[row.batch_id].append(row)
    for doc_id, content in decoded.items():
        texts = [
            (text or "").encode() + b"\xff"
            for input_id, text in rows
            if input_id == doc_id
        ]
        assert (
            content == texts[0]
            if len(texts) == 1
            else Counter(content) == Counter(b"".join(texts))
        )
    assert decoded.keys() == {doc_id for doc_id, _ in rows}

    histogram = dict(sorted(Counter(row.n_tokens for row in sequences).items()))
    boundaries = find_optimal_boundaries(list(histogram), list(histogram.values()), 4)
    assert sum(row.padded_length for row in sequences) == total_padded_length(
        histogram, boundaries
    )
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_buckets = []
    for batch in batches.values():
        ((bucket, length),) = {(row.bucket, row.padded_length) for row in batch}
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert length == boundaries[bucket] and len(batch) * length <= 1000
        partial_batch_buckets += [bucket] * ((len(batch) + 1) * length <= 1000)
    assert len(partial_batch_buckets) == len(set(partial_batch_buckets))


def test_batches_do_not_depend_on_partitioning(frame, scattered, vocabulary):
    rows = [
        (doc_id, generate_text(Random(doc_id), doc_id % 50)) for doc_id in range(200)
    ]
    assert_tables_equal(
        *(
            pack_batches(create_df(TEXTS_SCHEMA, rows), vocabulary, token_budget=2048)
            for create_df in (frame, scattered)
        )
    )


def test_unseeded_batches_follow_file_order(scattered, vocabulary, tmp_path):
    docs = scattered(
        TEXTS_SCHEMA,
        [(doc_id, "word " * (1 + 20 * (doc_id % 3))) for doc_id in range(900)],
    )
    docs.sort("doc_id").write.parquet(str(tmp_path / "ordered"))
    stored_df = docs.sparkSession.read.parquet(str(tmp_path / "ordered"))
    packed_df = pack_batches(
        stored_df, vocabulary, max_length=64, token_budget=128, seed=None
    ).sort("batch_id", "slot")
    assert (
        max(
            abs(row.doc_id - position)
            for position, row in enumerate(packed_df.collect())
        )
        < 130
    )


def test_preserves_file_order_when_part_numbers_exceed_five_digits(
    spark, vocabulary, tmp_path
):
    part_numbers = [0, 7, 20_000, 99_999, 100_000, 250_000, 1_000_000]
    for part in part_numbers:
        pq.write_table(
            pa.table({"doc_id": [part], "text": ["word"]}),
            tmp_path / f"part-{part:05d}-c000.parquet",
        )
    packed_df = pack_batches(spark.read.parquet(str(tmp_path)), vocabulary, seed=None)
    assert [
        row.doc_id for row in packed_df.sort("batch_id", "slot").collect()
    ] == part_numbers


def test_handles_empty_input(frame, vocabulary):
    assert pack_batches(frame(TEXTS_SCHEMA, []), vocabulary).count() == 0
