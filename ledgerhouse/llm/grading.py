"""Document quality classifier using ordinal regression on hashed unigrams and bigrams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.batches import concat_bytes, find_run_starts, value_counts
from ledgerhouse.llm.frames import text_or_empty, unwrap_rows, wrap_rows
from ledgerhouse.llm.linear import (
    CumulativeLinkModel,
    SparseRows,
    fit_cumulative_link,
    sample_labelled_documents,
)
from ledgerhouse.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_SPACE, _LETTER, _SYMBOL = range(3)
_BYTE_CLASSES = np.full(256, _LETTER, np.uint8)
_BYTE_CLASSES[:128] = [
    _LETTER if c.isalnum() else _SPACE if c.isspace() else _SYMBOL
    for c in map(chr, range(128))
]


@dataclass(frozen=True)
class HashingFeaturizer:
    """Hash unigrams and bigrams into buckets, using the square root of each bucket's relative frequency as a feature.

    A token is a run of alphanumeric characters or a run of symbols; non-ASCII bytes count as letters. Case is
    preserved because all-caps text is a quality signal. A repeated bigram is also counted in a bucket for the log2 of
    its count, which captures repetition regardless of vocabulary. The square root gives every text the same L2 norm,
    regardless of length.
    """

    buckets: int

    def __call__(self, texts: pa.Array) -> SparseRows:
        data, sizes = concat_bytes(texts)
        byte_classes = _BYTE_CLASSES[data]
        byte_rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        starts = find_run_starts(byte_classes, byte_rows)
        lengths = np.diff(starts, append=len(data))
        offsets = np.arange(len(data), dtype=np.uint32) - starts.astype(
            np.uint32
        ).repeat(lengths)
        is_token = byte_classes[starts] != _SPACE
        tokens = np.add.reduceat(
            _mix_hash32(offsets << 8 | data), starts, dtype=np.uint32
        )[is_token]
        rows = byte_rows[starts[is_token]].astype(np.int64) * self.buckets
        same_row = rows[1:] == rows[:-1]
        bigrams = (
            rows[1:] + _mix_hash32(_mix_hash32(tokens[:-1]) + tokens[1:]) % self.buckets
        )[same_row]
        distinct, freqs = value_counts(bigrams)
        repeats = np.repeat(
            distinct
            - distinct % self.buckets
            + np.log2(freqs).astype(int) % self.buckets,
            freqs - 1,
        )
        indices, counts = value_counts(
            np.concatenate(
                [rows + _mix_hash32(tokens) % self.buckets, bigrams, repeats]
            )
        )
        rows, columns = np.divmod(indices, self.buckets)
        return SparseRows(
            len(sizes), rows, columns, np.sqrt(counts / np.bincount(rows, counts)[rows])
        )


def fit_grader(
    docs: DataFrame,
    ratings: DataFrame,
    grades: int,
    *,
    grade: str = "grade",
    doc_id: str = "doc_id",
    text: str = "text",
    buckets: int = 1 << 17,
    max_examples: int = 30_000,
    penalty: float = 0.3,
    max_passes: int = 40,
    seed: int = 0,
) -> CumulativeLinkModel:
    """Fit a model on a seeded sample of up to ``max_examples`` documents rated from 0 to ``grades - 1``.

    All grades share one weight per bucket and differ only by their ordered thresholds. With no ratings, all grades
    are equally likely. See ``sample_labelled_documents`` for how null, duplicate and conflicting ratings are handled.
    """
    if grades < 2:
        raise ValueError("There must be at least two grades")
    sample = sample_labelled_documents(
        docs,
        ratings,
        grade=grade,
        grades=grades,
        limit=max_examples,
        doc_id=doc_id,
        text=text,
        seed=seed,
    )
    featurizer = HashingFeaturizer(buckets)
    return fit_cumulative_link(
        sample,
        featurizer,
        width=buckets,
        grades=grades,
        penalty=penalty,
        max_passes=max_passes,
    )


def grade_documents(
    docs: DataFrame,
    model: CumulativeLinkModel,
    *,
    text: str = "text",
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (the probability of ``min_grade`` or higher) and ``kept`` (whether
    that probability is at least ``min_probability``).

    Scores depend only on the text. A null or blank text has no features, so it is scored from the thresholds alone
    and is never kept. Does not trigger a shuffle.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(
            "The least grade must be one of the model's, and above its lowest"
        )
    scored = wrap_rows(
        docs,
        linear=model.score(text_or_empty(text)),
        has_content=text_or_empty(text).rlike(r"\S"),
    )
    tail_probs = model.at_least(F.col("linear"))
    tail_prob = tail_probs[min_grade - 1]
    is_kept = F.col("has_content") & (tail_prob >= min_probability)
    return unwrap_rows(
        scored, expected_grade=sum(tail_probs), tail_probability=tail_prob, kept=is_kept
    )


def _mix_hash32(values: np.ndarray) -> np.ndarray:
    """Apply the MurmurHash3 32-bit finalizer, so that every output bit depends on all input bits."""
    values = (values ^ values >> 16) * np.uint32(0x85EBCA6B)
    values = (values ^ values >> 13) * np.uint32(0xC2B2AE35)
    return values ^ values >> 16
