"""Removing every long passage that occurs more than once in a corpus, with a sharded run-length index.

A *window* is a string of the minimum length. One index over the corpus would not fit into a task, so windows are
dealt to small indexes by their content, in a way that always lets equal windows meet:

1. Each window chooses an *anchor*, a substring at a place that depends on its bytes alone. Neighbouring windows
   mostly choose the same one. A window whose anchor occurs nowhere else has no equal and is left out.
2. All occurrences of an anchor follow its *owner*, the first stretch of text that holds it. The anchors of a copied
   passage have one owner, so the passage travels in one piece.
3. Tasks build a ``RunIndex`` over the pieces of some owners, and mark the long matching statistics.

An anchor that occurs very often is dealt to several indexes. Each of them hands on one of every distinct window,
and those go through the same steps again with longer anchors, until no anchor is crowded. Hashes only decide where
text goes; every match is found on the bytes, so the result is exact.

Passages of a number of words are found by the same steps, over texts in which every word is a code of fixed width.
The index takes each code as one symbol.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.batches import (
    concat_bytes,
    chunk_by_size,
    ranges,
    find_run_starts,
    chunk_texts,
    rebatch_by_key,
)
from ledgerhouse.llm.frames import named, text_or_empty, unwrap_rows, wrap_rows
from ledgerhouse.llm.run_index import RunIndex
from ledgerhouse.llm.words import let
from ledgerhouse.operators.joins import lookup
from ledgerhouse.operators.tasks import register_pickle_by_value
from ledgerhouse.sources.scratch import IntermediateResults, materialize

register_pickle_by_value(__name__)

# These sizes only control how work is partitioned; they never affect the result.
MAX_OCCURRENCES = 64
BYTES_PER_INDEX = 1 << 20
_ANCHOR_CHOICES_PER_CHUNK = 20
_NARROWING_FACTOR = 16
_BYTES_PER_SCAN = 1 << 16

# Size of an encoded word (its XXH32 hash).
_CODE_BYTES = 4

_ANCHORS_SCHEMA = "anchor bigint, stretch bigint, first int, last int, occurrences int"
_SPANS_SCHEMA = "id bigint, digest bigint, start bigint, stop bigint"
_MATCHES_SCHEMA = f"{_SPANS_SCHEMA}, data binary"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_length: int = 400,
    min_words: int | None = None,
    report_words: int | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    max_occurrences: int = MAX_OCCURRENCES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never cross a
    document boundary. Adds ``removed`` (maximal removed byte ranges, as ``start`` and exclusive ``stop``),
    ``kept_bytes`` (the remaining bytes, concatenated) and ``kept_text`` (the same, without partial UTF-8 characters).

    If ``min_words`` is set, repeated sequences of that many words are also removed, along with the whitespace between
    the words, regardless of byte length or differences in ASCII whitespace. Words are compared by 32-bit hash, so two
    sequences that differ in a single word have a one in four billion chance of a false match.

    If ``report_words`` is set, repeated sequences of that many words are reported without triggering removal. Adds
    ``repeated_words``, their maximal byte ranges in the input, whether or not they are also in ``removed``.

    Null and short texts are unchanged, and ``kept_text`` is null for null text. Duplicate rows count as repeated
    occurrences. Ids may be null or duplicated, since they are only used to distribute rows.
    """
    if min_length < 1 or max_occurrences < 4:
        raise ValueError(
            "Passages need at least one byte, and an index room for four occurrences"
        )
    if any(count is not None and count < 1 for count in (min_words, report_words)):
        raise ValueError("Passages need at least one word")
    rows = wrap_rows(
        docs, id=F.xxhash64(named(doc_id)), digest=F.xxhash64(text_or_empty(text))
    )
    original_text = F.col("row").getField(text)
    text_bytes = F.coalesce(original_text, F.lit("")).cast("binary")
    texts = rows.select(
        "id", "digest", F.lit(0).cast("bigint").alias("start"), text_bytes.alias("data")
    )
    spans = _find_repeated_spans(texts, min_length, max_occurrences)
    if min_words is not None:
        byte_spans = spans.select("id", "digest", F.inline("removed"))
        spans = _materialize_spans_by_text(
            _find_repeated_word_spans(texts, min_words, max_occurrences).union(
                byte_spans
            )
        )
    spans_by_column = {"removed": spans}
    if report_words is not None:
        spans_by_column["repeated_words"] = _materialize_spans_by_text(
            _find_repeated_word_spans(texts, report_words, max_occurrences)
        )

    annotated = rows
    empty_spans = F.array().cast(spans.schema["removed"].dataType)
    for name, text_spans in spans_by_column.items():
        annotated = annotated.join(
            text_spans.withColumnRenamed("removed", name), ["id", "digest"], "left"
        )
        annotated = annotated.withColumn(name, F.coalesce(name, empty_spans))
    kept_bytes = let(text_bytes, lambda data: _remove_spans(data, F.col("removed")))
    kept_text = let(
        text_bytes,
        lambda data: _remove_spans(
            data, _align_to_utf8_boundaries(data, F.col("removed"))
        ),
    )
    kept_text = F.when(F.size("removed") > 0, kept_text).otherwise(original_text)
    return unwrap_rows(
        annotated,
        *spans_by_column,
        kept_bytes=kept_bytes.cast("binary"),
        kept_text=kept_text,
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, max_occurrences: int, width: int = 1
) -> DataFrame:
    """Return ``removed`` ranges for each text with a match, using only windows aligned to ``width``-byte symbols."""
    choices, matches_by_pass = length // 2 + 1, []
    with IntermediateResults(texts.sparkSession) as intermediates:
        while not matches_by_pass or not texts.isEmpty():
            chunks = _stretches(texts, length, _ANCHOR_CHOICES_PER_CHUNK * choices)
            choose_anchors = partial(_choose_anchors, length=length, choices=choices)
            anchors = intermediates.write(
                "anchors",
                chunks.select("stretch", "data").mapInArrow(
                    choose_anchors, _ANCHORS_SCHEMA
                ),
            )
            routes = intermediates.write(
                "anchors", _route_to_shards(anchors, max_occurrences)
            )
            pieces = (
                _extract_pieces(chunks, routes, length, width)
                .repartition("shard")
                .sortWithinPartitions("shard")
            )
            matches = pieces.mapInArrow(
                partial(_match_pieces, length=length, width=width), _MATCHES_SCHEMA
            )
            matches_by_pass.append(
                intermediates.write(f"findings-{len(matches_by_pass)}", matches)
            )
            texts, choices = matches_by_pass[-1].filter("data IS NOT NULL"), -(
                -choices // _NARROWING_FACTOR
            )
        return materialize(
            _merge_spans_by_text(
                reduce(DataFrame.union, matches_by_pass).filter("data IS NULL")
            )
        )


def _find_repeated_word_spans(
    texts: DataFrame, count: int, max_occurrences: int
) -> DataFrame:
    """Return one row per byte span covered by repeated sequences of ``count`` words."""
    encoded_texts = texts.mapInArrow(_encode_words, texts.schema)
    encoded_spans = _find_repeated_spans(
        encoded_texts, count * _CODE_BYTES, max_occurrences, _CODE_BYTES
    )
    return texts.join(encoded_spans, ["id", "digest"]).mapInArrow(
        _locate_words, _SPANS_SCHEMA
    )


def _materialize_spans_by_text(spans: DataFrame) -> DataFrame:
    with IntermediateResults(spans.sparkSession):
        return materialize(_merge_spans_by_text(spans))


def _merge_spans_by_text(spans: DataFrame) -> DataFrame:
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans")
    return (
        spans.groupBy("id", "digest")
        .agg(sorted_spans)
        .select("id", "digest", _merge_spans(F.col("spans")).alias("removed"))
    )


def _stretches(texts: DataFrame, length: int, windows: int) -> DataFrame:
    """Split texts into overlapping chunks of up to ``windows`` windows to bound row size in later steps."""
    offsets = F.explode(
        F.sequence(F.lit(0), F.length("data") - length, F.lit(windows))
    ).alias("offset")
    start = F.col("start") + F.col("offset")
    data = F.substring("data", F.col("offset") + 1, F.lit(windows + length - 1))
    return (
        texts.filter(F.length("data") >= length)
        .select("*", offsets)
        .select("id", "digest", start.alias("start"), data.alias("data"))
        .withColumn("stretch", F.xxhash64("id", "digest", "start", F.length("data")))
    )


def _route_to_shards(anchors: DataFrame, max_occurrences: int) -> DataFrame:
    """Assign a ``shard`` to each window range with a repeated anchor, and group the routes by chunk."""
    repeated_anchors = (
        anchors.groupBy("anchor")
        .agg(
            F.sum("occurrences").alias("seen"),
            F.count("*").alias("ranges"),
            F.min("stretch").alias("owner"),
        )
        .filter("seen > 1")
    )
    # Round up to a power of two so a passage's anchors get the same salt even if their counts differ slightly.
    num_salts = F.pow(
        2, F.ceil(F.log2(F.ceil(F.col("ranges") / max_occurrences)))
    ).cast("bigint")
    shard = F.xxhash64("owner", F.pmod(F.xxhash64("stretch", "owner"), num_salts))
    route = F.struct(
        "first", "last", shard.alias("shard"), (num_salts > 1).alias("crowded")
    )
    routed = lookup(anchors, repeated_anchors, "anchor", "inner").groupBy("stretch")
    routed = routed.agg(F.sort_array(F.collect_set(route)).alias("routes"))
    return routed.select(
        "stretch", _merge_adjacent_routes(F.col("routes")).alias("routes")
    )


def _merge_adjacent_routes(routes: Column) -> Column:
    """Merge adjacent ranges that have the same ``shard`` and ``crowded`` flag."""

    def is_boundary(left: Column, right: Column) -> Column:
        same_destination = (left["shard"] == right["shard"]) & (
            left["crowded"] == right["crowded"]
        )
        return ~(same_destination & (left["last"] + 1 == right["first"])).eqNullSafe(
            True
        )

    run_starts = F.filter(
        routes, lambda route, i: is_boundary(F.get(routes, i - 1), route)
    )
    run_ends = F.filter(
        routes, lambda route, i: is_boundary(route, F.get(routes, i + 1))
    )
    return F.zip_with(
        run_starts, run_ends, lambda first, last: first.withField("last", last["last"])
    )


def _extract_pieces(
    chunks: DataFrame, routes: DataFrame, length: int, width: int
) -> DataFrame:
    """Extract the bytes for each route.

    Salting cannot separate pieces from duplicate rows, so they are aggregated into one row with a ``count``.
    """
    start = F.col("start")
    first = F.col("first")
    last = F.col("last")
    data = F.substring("data", first + 1, last - first + length)
    routed = chunks.join(routes, "stretch").select(
        "id", "digest", "start", "data", F.inline("routes")
    )
    # With billions of chunks, hash collisions can give a chunk out-of-bounds routes that belong to a longer one.
    routed = routed.filter(last + length <= F.length("data"))
    left_trim, right_trim = (
        F.pmod(offset, width).cast("int") for offset in (-start - first, start + last)
    )
    aligned = routed.withColumns(
        {"first": first + left_trim, "last": last - right_trim}
    ).filter(first <= last)
    pieces = aligned.withColumns({"start": start + first, "data": data}).drop(
        "first", "last"
    )
    return pieces.groupBy(pieces.columns).count()


def _merge_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or touch. A gap occurs wherever the n-th sorted stop precedes the next start."""

    def merge_intervals(starts: Column, stops: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (F.get(stops, i - 1) < start)
        )
        merged_stops = F.filter(
            stops,
            lambda stop, i: (i == F.size(stops) - 1) | (stop < F.get(starts, i + 1)),
        )
        return F.zip_with(
            merged_starts,
            merged_stops,
            lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
        )

    return let(
        spans["start"],
        lambda starts: let(
            F.sort_array(spans["stop"]), partial(merge_intervals, starts)
        ),
    )


def _remove_spans(data: Column, removed: Column) -> Column:
    """Concatenate the bytes outside the ``removed`` ranges into a string, which may not be valid UTF-8."""

    def extract_gaps(spans: Column) -> Column:
        starts = F.array_prepend(spans["stop"], F.lit(0).cast("bigint"))
        stops = F.array_append(spans["start"], F.length(data).cast("bigint"))
        return F.zip_with(
            starts,
            stops,
            lambda start, stop: F.substring(
                data, (start + 1).cast("int"), (stop - start).cast("int")
            ),
        )

    return F.array_join(let(removed, extract_gaps).cast("array<string>"), "")


def _align_to_utf8_boundaries(data: Column, removed: Column) -> Column:
    """Expand ranges to UTF-8 character boundaries. A character has up to three continuation bytes (0x80 to 0xBF)."""

    def find_boundary(offset: Column, direction: int) -> Column:
        positions = [offset + direction * step for step in range(4)]
        continuation_flags = [
            F.substring(data, (pos + 1).cast("int"), F.lit(1)).between(b"\x80", b"\xbf")
            for pos in positions
        ]
        return F.greatest(
            F.coalesce(
                *(
                    F.when(~is_continuation, pos)
                    for is_continuation, pos in zip(continuation_flags, positions)
                ),
                offset,
            ),
            F.lit(0),
        )

    return F.transform(
        removed,
        lambda span: F.struct(
            find_boundary(span["start"], -1).alias("start"),
            find_boundary(span["stop"], 1).alias("stop"),
        ),
    )


def _encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text with its concatenated word hashes. The text must be the last column."""
    for batch in batches:
        for row_slice in chunk_texts(batch["data"]):
            texts = batch[row_slice]
            codes = [
                b"".join(map(xxhash.xxh32_digest, text.split()))
                for text in texts["data"].to_pylist()
            ]
            yield pa.record_batch(
                [*texts.columns[:-1], pa.array(codes, texts["data"].type)],
                texts.schema.names,
            )


def _locate_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each ``removed`` range of word codes to the original byte span from its first word through its last."""
    for batch in batches:
        byte_spans = []
        for row, (text, spans) in enumerate(
            zip(batch["data"], batch["removed"].to_pylist())
        ):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
            word_bounds = np.flatnonzero(
                np.diff(in_word, prepend=False, append=False)
            ).reshape(-1, 2)
            covered_bounds = (
                word_bounds[span["start"] // _CODE_BYTES : span["stop"] // _CODE_BYTES]
                for span in spans
            )
            byte_spans += [
                (row, bounds[0, 0], bounds[-1, 1]) for bounds in covered_bounds
            ]
        rows, starts, stops = (
            np.array([span[field] for span in byte_spans], np.int64)
            for field in range(3)
        )
        yield pa.record_batch(
            {
                "id": batch["id"].take(rows),
                "digest": batch["digest"].take(rows),
                "start": starts,
                "stop": stops,
            }
        )


def _choose_anchors(
    batches: Iterator[pa.RecordBatch], length: int, choices: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows in a chunk that share an anchor, with the anchor's occurrence count."""
    for batch in batches:
        for row_slice in chunk_texts(batch["data"]):
            data, sizes = concat_bytes(batch["data"][row_slice])
            starts, buffer = np.cumsum(sizes) - sizes, data.tobytes()
            windows = ranges(starts, sizes - length + 1)
            anchor_length = length - choices + 1
            anchor_positions = _find_minimizer_positions(
                buffer, choices, min(anchor_length, 8)
            )[windows]
            position_changes = find_run_starts(anchor_positions)
            hashes = (
                xxhash.xxh3_64_intdigest(buffer[pos : pos + anchor_length])
                for pos in anchor_positions[position_changes].tolist()
            )
            anchors = np.fromiter(hashes, np.uint64).view(np.int64)
            chunk_indices = (
                starts.searchsorted(windows[position_changes], side="right") - 1
            )
            run_starts = find_run_starts(anchors, chunk_indices)
            run_chunks = chunk_indices[run_starts]
            bounds = np.append(position_changes[run_starts], len(windows))
            yield pa.record_batch(
                {
                    "anchor": anchors[run_starts],
                    "stretch": batch["stretch"][row_slice].take(run_chunks),
                    "first": (windows[bounds[:-1]] - starts[run_chunks]).astype(
                        np.int32
                    ),
                    "last": (windows[bounds[1:] - 1] - starts[run_chunks]).astype(
                        np.int32
                    ),
                    "occurrences": np.diff(
                        run_starts, append=len(position_changes)
                    ).astype(np.int32),
                }
            )


def _find_minimizer_positions(data: bytes, choices: int, width: int) -> np.ndarray:
    """Return the minimizer position for each sliding window of ``choices`` positions.

    The minimizer is the position whose first ``width`` bytes have the lowest hash. Ties go to the leftmost.
    """
    padded = data + bytes(choices + 8)
    words = np.ndarray(len(data) + choices, "<u8", padded, strides=(1,))
    positions = np.empty(len(data), np.uint32)
    for start in range(0, len(data), _BYTES_PER_SCAN):
        stop = min(start + _BYTES_PER_SCAN, len(data))
        hashes = (
            words[start : stop + choices - 1] & np.uint64(256**width - 1)
        ) * np.uint64(0x9E3779B97F4A7C15)
        minima = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
            start, stop + choices - 1, dtype=np.uint64
        )
        window_size = 1
        while window_size < choices:
            shift = min(window_size, choices - window_size)
            minima = np.minimum(minima[:-shift], minima[shift:])
            window_size = window_size + shift
        positions[start:stop] = minima
    return positions


def _match_pieces(
    batches: Iterator[pa.RecordBatch], length: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Find matches, grouping as many whole shards as fit into each index."""
    for batch, starts in rebatch_by_key(batches, "shard"):
        bounds = np.append(starts, len(batch))
        sizes = np.add.reduceat(pc.binary_length(batch["data"]).to_numpy(), starts)
        for shards in chunk_by_size(sizes, BYTES_PER_INDEX):
            yield _find_matches(
                batch[bounds[shards.start] : bounds[shards.stop]], length, width
            )


def _find_matches(pieces: pa.RecordBatch, length: int, width: int) -> pa.RecordBatch:
    """Return matched spans (null ``data``) and the hot-anchor spans to forward to the next pass (with ``data``)."""
    texts = pieces["data"].to_pylist()
    hot_flags = pieces["crowded"].to_pylist()
    text_counts = Counter(texts) + Counter(
        compress(texts, pieces["count"].to_numpy() > 1)
    )
    index = RunIndex(list(text_counts), width)
    min_symbols = length // width
    prev_lcp, next_lcp = index.matching_statistics(min_symbols)
    is_window = np.zeros(len(prev_lcp), dtype=bool)
    is_window[ranges(index.starts, index.lengths - min_symbols + 1)] = True
    # Identical pieces are indexed once. Their suffixes would be adjacent in the index and match in full.
    has_duplicate = np.repeat(
        np.fromiter(text_counts.values(), np.int64) > 1, index.lengths + 1
    )
    matched_ranges = dict(
        zip(
            text_counts,
            _window_ranges(
                index,
                is_window
                & (has_duplicate | (np.maximum(prev_lcp, next_lcp) == min_symbols)),
            ),
        )
    )
    distinct_ranges = dict(
        zip(text_counts, _window_ranges(index, is_window & (prev_lcp < min_symbols)))
    )

    spans = []
    for row, (text, is_hot) in enumerate(zip(texts, hot_flags)):
        spans += [
            (row, first, last + length, None) for first, last in matched_ranges[text]
        ]
        if is_hot:
            spans += [
                (row, first, last + length, text[first : last + length])
                for first, last in distinct_ranges.pop(text, ())
            ]
    rows, starts, stops = (
        np.array([span[field] for span in spans], np.int64) for field in range(3)
    )
    offsets = pieces["start"].to_numpy()[rows]
    return pa.record_batch(
        {
            "id": pieces["id"].take(rows),
            "digest": pieces["digest"].take(rows),
            "start": offsets + starts,
            "stop": offsets + stops,
            "data": pa.array([span[3] for span in spans], pa.binary()),
        }
    )


def _window_ranges(index: RunIndex, mask: np.ndarray) -> list[list[list[int]]]:
    """Return the first and last byte offset of each run of true values in ``mask``, grouped by piece."""
    run_bounds = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2)
    piece_indices = index.starts.searchsorted(run_bounds[:, 0], side="right") - 1
    offsets = (
        (run_bounds - index.starts[piece_indices, None] - [0, 1]) * index.width
    ).tolist()
    return [
        offsets[start:stop]
        for start, stop in pairwise(
            piece_indices.searchsorted(np.arange(len(index.starts) + 1))
        )
    ]
