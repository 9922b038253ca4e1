"""A toxicity classifier using character n-grams scaled by their naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams: Simple, Good Sentiment and Topic Classification" (2012). N-grams
are extracted within lowercased, space-padded words, so they also match inflected and obfuscated insults.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import sums
from ledgerhouse.llm.batches import ranges, value_counts, chunk_texts
from ledgerhouse.llm.frames import text_or_empty, unwrap_rows, wrap_rows
from ledgerhouse.llm.linear import (
    CumulativeLinkModel,
    SparseRows,
    fit_cumulative_link,
    sample_labelled_documents,
)
from ledgerhouse.operators.tasks import register_pickle_by_value
from ledgerhouse.sources.scratch import IntermediateResults

register_pickle_by_value(__name__)

# Sentence punctuation trimmed from both ends of a word. Other symbols are kept because they may substitute for letters.
PUNCTUATION = ".,;:!?\"'()[]"


@dataclass(frozen=True)
class NgramFeaturizer:
    """Maps texts to sparse features: the log-count ratio of each vocabulary n-gram present, regardless of frequency."""

    sizes: range
    ngrams: np.ndarray
    ratios: np.ndarray

    def __call__(self, texts: pa.Array) -> SparseRows:
        word_index = _WordIndex(texts)
        vocabulary = pa.array(self.ngrams)
        matches = []
        for word_ids, hashes in word_index.ngrams(self.sizes):
            columns = pc.index_in(hashes, vocabulary).fill_null(-1).to_numpy()
            matches.append(
                word_index.in_texts(word_ids[columns >= 0], columns[columns >= 0])
            )
        rows, columns = _unpack_pairs(value_counts(np.concatenate(matches))[0])
        return SparseRows(len(texts), rows, columns, self.ratios[columns])


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    label: str = "toxic",
    doc_id: str = "doc_id",
    text: str = "text",
    sizes: range = range(3, 9),
    max_examples: int = 50_000,
    max_features: int = 65_536,
    min_g_statistic: float = 20.0,
    penalty: float = 10.0,
    max_passes: int = 40,
    seed: int = 0,
) -> CumulativeLinkModel:
    """Train on documents whose ``label`` is 1 (toxic) or 0, using a seeded sample of at most ``max_examples``.

    Document frequencies are computed per n-gram and label. The top ``max_features`` n-grams with a G statistic of at
    least ``min_g_statistic`` are selected as features, since spurious n-grams would inflate the scores of long texts.
    A logistic regression is then fitted on the scaled features. With no toxic examples, the model always predicts
    non-toxic. See ``sample_labelled_documents`` for the handling of null, duplicate and conflicting labels.
    """
    sample_df = sample_labelled_documents(
        docs_df,
        labels_df,
        grade=label,
        grades=2,
        limit=max_examples,
        doc_id=doc_id,
        text=text,
        seed=seed,
    )
    with IntermediateResults(docs_df.sparkSession) as checkpoints:
        train_df = checkpoints.write("examples", sample_df)
        batch_counts_df = train_df.mapInArrow(
            partial(_count_ngrams, sizes=sizes),
            "ngram bigint, toxic bigint, clean bigint",
        )
        counts_df = checkpoints.write(
            "counts", batch_counts_df.groupBy("ngram").agg(*sums("toxic", "clean"))
        )
        total_toxic, total_clean = counts_df.agg(*sums("toxic", "clean")).first()
        toxic_prior = (total_toxic + 1) / (total_toxic + total_clean + 2)
        log_ratio = F.log(
            (F.col("toxic") / toxic_prior + 1)
            / (F.col("clean") / (1 - toxic_prior) + 1)
        ).alias("ratio")
        g_stat = 2 * (
            _g_statistic_term("toxic", toxic_prior)
            + _g_statistic_term("clean", 1 - toxic_prior)
        )
        top_ngrams_df = (
            counts_df.filter(g_stat >= min_g_statistic)
            .orderBy(g_stat.desc(), "ngram")
            .limit(max_features)
        )
        vocabulary = top_ngrams_df.select("ngram", log_ratio).toArrow()
        featurizer = NgramFeaturizer(
            sizes, vocabulary["ngram"].to_numpy(), vocabulary["ratio"].to_numpy()
        )
        model = fit_cumulative_link(
            train_df,
            featurizer,
            width=len(vocabulary),
            grades=2,
            penalty=penalty,
            max_passes=max_passes,
        )
    return model if total_toxic else replace(model, thresholds=np.array([np.inf]))


def score_toxicity(
    docs_df: DataFrame,
    model: CumulativeLinkModel,
    *,
    text: str = "text",
    threshold: float = 0.3,
) -> DataFrame:
    """Add ``score`` (the toxicity probability) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    The score depends only on the text. Null and empty texts are scored as having no vocabulary n-grams. No shuffle
    is required.
    """
    (score,) = model.at_least(F.col("linear"))
    scored_df = wrap_rows(docs_df, linear=model.score(text_or_empty(text)))
    return unwrap_rows(
        scored_df, score=score, predicted=(score >= threshold).cast("int")
    )


def _g_statistic_term(count_col: str, prior: float) -> Column:
    """Compute one term of the G statistic: ``observed * log(observed / expected)``."""
    return F.zeroifnull(
        F.col(count_col)
        * F.log(F.col(count_col) / (prior * (F.col("toxic") + F.col("clean"))))
    )


class _WordIndex:
    """An index of the distinct words in a batch of texts, so n-grams are computed only once per word."""

    def __init__(self, texts: pa.Array):
        tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts))
        words = pc.utf8_trim(tokens.flatten(), PUNCTUATION).dictionary_encode()
        text_word_pairs = _pack_pairs(
            pc.list_parent_indices(tokens).to_numpy(), words.indices.to_numpy()
        )
        self._texts, self._words = _unpack_pairs(value_counts(text_word_pairs)[0])
        self._lengths = pc.utf8_length(words.dictionary).to_numpy() + 2
        padded = "".join(f" {word} " for word in words.dictionary.to_pylist())
        self._characters = np.frombuffer(padded.encode("utf-32-le"), "<u4")

    def ngrams(self, sizes: range) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word IDs and 64-bit hashes of the n-grams of each size, sorted by word ID."""
        word_ids = np.repeat(
            np.arange(len(self._lengths), dtype=np.int32), self._lengths
        )
        hashes = np.ones(len(word_ids) + 1, np.uint64)
        for size in range(1, sizes.stop):
            hashes = (
                hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)
                + self._characters[size - 1 :]
            )
            if size in sizes:
                is_within_word = word_ids[: len(hashes)] == word_ids[size - 1 :]
                yield word_ids[size - 1 :][is_within_word], hashes[is_within_word].view(
                    np.int64
                )

    def in_texts(self, word_ids: np.ndarray, ngram_ids: np.ndarray) -> np.ndarray:
        """Expand (word, n-gram) pairs into packed (text, n-gram) pairs. The input must be sorted by word ID."""
        ngram_counts = np.bincount(word_ids, minlength=len(self._lengths))
        indices = ranges(
            (np.cumsum(ngram_counts) - ngram_counts)[self._words],
            ngram_counts[self._words],
        )
        return _pack_pairs(
            np.repeat(self._texts, ngram_counts[self._words]), ngram_ids[indices]
        )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], sizes: range
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            word_index = _WordIndex(batch["text"][chunk])
            is_toxic = batch["grade"][chunk].to_numpy() == 1
            for word_ids, hashes in word_index.ngrams(sizes):
                ngrams = pa.array(hashes).dictionary_encode()
                text_ids, ngram_ids = _unpack_pairs(
                    value_counts(
                        word_index.in_texts(word_ids, ngrams.indices.to_numpy())
                    )[0]
                )
                counts = np.bincount(
                    2 * ngram_ids + is_toxic[text_ids],
                    minlength=2 * len(ngrams.dictionary),
                )
                yield pa.record_batch(
                    {
                        "ngram": ngrams.dictionary,
                        "toxic": counts[1::2],
                        "clean": counts[::2],
                    }
                )


def _pack_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF
