"""Helpers for tasks that process Arrow batches in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerhouse.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Texts expand into arrays tens of times their size, so a task processes this many bytes at a time.
MAX_TEXT_CHUNK_BYTES = 1 << 20


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), dtype=bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    starts = find_run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def chunk_by_size(sizes: Sequence[int] | np.ndarray, limit: int) -> list[slice]:
    """Split consecutive items into chunks. A chunk exceeds ``limit`` by at most the size of its last item."""
    sizes = np.asarray(sizes, dtype=np.int64)
    starts = find_run_starts((np.cumsum(sizes) - sizes) // limit)
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def chunk_texts(texts: pa.Array) -> list[slice]:
    """Split an array of non-null texts into chunks of bounded byte size."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), MAX_TEXT_CHUNK_BYTES)


def concat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all string or binary values, and the byte length of each."""
    buffer = b"".join(values.cast(pa.large_binary()).to_pylist())
    return np.frombuffer(buffer, np.uint8), pc.binary_length(values).to_numpy().astype(
        np.int64
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], *key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by a numeric key so no group spans batches. Yield each batch with its group offsets."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        starts = find_run_starts(*(batch[name].to_numpy() for name in key))
        if len(starts) > 1:
            yield batch.slice(0, starts[-1]), starts[:-1]
        pending = batch.slice(starts[-1])
    if pending is not None:
        yield pending, np.zeros(1, dtype=np.int64)
