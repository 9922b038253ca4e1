"""Build length-bucketed training batches that minimize padding for a given number of buckets."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.frames import (
    ROW_COLUMN,
    named,
    row_hash,
    text_or_empty,
    unwrap_rows,
)
from ledgerhouse.llm.ranking import hash_block, with_ranks
from ledgerhouse.llm.tokens import Vocabulary
from ledgerhouse.sources.scratch import materialize


def pack_batches(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    max_length: int = 2048,
    buckets: int = 12,
    token_budget: int = 65_536,
    seed: int | None = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize all documents and return one row per sequence with its batch assignment.

    Documents are split into sequences of at most ``max_length`` tokens; nothing is dropped. Each row has the document
    id, the sequence's ``token_offset`` and ``n_tokens``, and its ``token_ids`` in the vocabulary's storage format.

    Each sequence's ``bucket`` and ``padded_length`` come from applying ``find_optimal_boundaries`` to the length
    histogram. Each bucket is split into batches of at most ``token_budget`` padded tokens, and only its last batch
    can be partial. ``batch_id`` is a zero-based global index that interleaves the buckets evenly, and ``slot`` is
    the position within the batch.

    Sequences are shuffled using ``seed``. Pass ``None`` to keep the order of the source files of ``docs``, which
    preserves curriculum ordering. Null or empty text produces one sequence containing only the end-of-text token.
    Duplicate rows are all packed. Other columns are dropped.
    """
    if not 1 <= max_length <= token_budget or buckets < 1:
        raise ValueError(
            "There must be a bucket, and the longest sequence must fit into the token budget"
        )
    sequences = materialize(
        _build_sequences(docs, vocabulary, max_length, seed, doc_id, text)
    )
    histogram = np.array(
        sorted(sequences.groupBy("row.n_tokens").count().collect()) or [(max_length, 0)]
    )
    lengths, counts = histogram.T
    boundaries = find_optimal_boundaries(lengths, counts, buckets)
    batch_sizes = [token_budget // boundary for boundary in boundaries]
    bucket_sizes = np.diff(
        np.cumsum(counts)[lengths.searchsorted(boundaries)], prepend=0
    ).tolist()
    batch_counts = [
        -(-bucket_size // batch_size)
        for bucket_size, batch_size in zip(bucket_sizes, batch_sizes)
    ]

    bucket = sum(
        ((F.col("row.n_tokens") > boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )
    ranked = with_ranks(sequences.withColumn("group", bucket))
    ranked = ranked.withColumns(
        {
            "size": _value_for_bucket(batch_sizes),
            "batches": _value_for_bucket(batch_counts),
        }
    )
    return unwrap_rows(
        ranked,
        bucket="group",
        padded_length=_value_for_bucket(boundaries).cast("int"),
        batch_id=_interleaved_batch_index(batch_counts),
        slot=(F.col("before") % F.col("size")).cast("int"),
    )


def find_optimal_boundaries(
    lengths: Sequence[int], counts: Sequence[int], buckets: int
) -> list[int]:
    """Return up to ``buckets`` padded lengths that minimize padding. ``lengths`` must be strictly increasing.

    Uses dynamic programming. The minimum cost of the first ``j`` lengths in ``b`` buckets is the minimum, over the
    start ``i`` of the last bucket, of the cost of the first ``i`` in ``b - 1`` buckets plus the rest padded to length
    ``j``. The optimal start is non-decreasing in ``j``, so divide and conquer computes each layer in O(n log n).
    """
    lengths = np.asarray(lengths, np.int64)
    prefix_counts = np.cumsum([0, *counts])
    cost = np.append(0, lengths * prefix_counts[1:])
    starts_by_layer = [np.zeros(len(prefix_counts), np.int64)]
    for _ in range(min(buckets, len(lengths)) - 1):
        prev_cost, cost, best_start = cost, np.zeros_like(cost), np.zeros_like(cost)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = slice(min_start, min(max_start, end - 1) + 1)
                candidate_costs = prev_cost[candidates] + lengths[end - 1] * (
                    prefix_counts[end] - prefix_counts[candidates]
                )
                cost[end], best_start[end] = (
                    candidate_costs.min(),
                    min_start + candidate_costs.argmin(),
                )
                stack += [
                    (low, end - 1, min_start, best_start[end]),
                    (end + 1, high, best_start[end], max_start),
                ]
        starts_by_layer.append(best_start)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.insert(0, int(lengths[end - 1]))
        end = starts_by_layer.pop()[end]
    return boundaries


def _build_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int,
    seed: int | None,
    doc_id: str,
    text: str,
) -> DataFrame:
    """Return one wrapped row per sequence, with the ``block`` and ``order`` sort keys used for batch assignment."""
    if seed is None:
        input_split = (
            _file_sort_key(F.input_file_name()),
            F.input_file_block_start(),
            F.spark_partition_id(),
        )
        sort_keys = (
            F.struct(*map(Column.alias, input_split, ("file", "start", "task"))),
            F.monotonically_increasing_id(),
        )
    else:
        sort_keys = F.lit(0), row_hash(docs, seed)
    keyed_docs = docs.select(named(doc_id), text_or_empty(text), *sort_keys).toDF(
        "id", "text", "block", "order"
    )
    exploded = F.posexplode(
        vocabulary.sequences(docs.sparkSession, F.col("text"), max_length)
    ).alias("piece", "token_ids")
    row = F.struct(
        F.col("id").alias(doc_id),
        (F.col("piece").cast("bigint") * max_length).alias("token_offset"),
        (F.length("token_ids") / vocabulary.id_type.itemsize)
        .cast("int")
        .alias("n_tokens"),
        "token_ids",
    )
    sequences = keyed_docs.select("id", "block", "order", exploded)
    if seed is None:
        return sequences.select(
            row.alias(ROW_COLUMN), "block", F.struct("order", "piece").alias("order")
        )
    shuffled = sequences.select(
        row.alias(ROW_COLUMN), F.xxhash64("order", "piece").alias("order")
    )
    return shuffled.withColumn("block", hash_block(docs, "order"))


def _file_sort_key(file_path: Column) -> Column:
    """Zero-pad part numbers to ten digits. With Spark's five-digit padding, part 100000 sorts before part 20000."""
    return F.regexp_replace(
        F.replace(file_path, F.lit("/part-"), F.lit("/part-00000")),
        r"/part-0*(\d{10})",
        "/part-$1",
    )


def _value_for_bucket(values: Sequence[int]) -> Column:
    return F.lit(list(values)).cast("array<bigint>")[F.col("group")]


def _interleaved_batch_index(batch_counts: Sequence[int]) -> Column:
    """Return a global batch index that interleaves the buckets evenly.

    Batch ``j`` of a bucket with ``n`` batches is ranked by ``(j + 1/2) / n``, with ties broken by lowest bucket.
    """
    preceding_counts = (
        f"((2 * (before DIV size) + 1) * {count} + batches - IF({other_bucket} < `group`, 0, 1)) DIV (2 * batches)"
        for other_bucket, count in enumerate(batch_counts)
    )
    return F.expr(" + ".join(preceding_counts))
