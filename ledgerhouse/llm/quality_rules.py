"""Rule-based quality filtering, in built-in functions only.

Simple counts reject texts that are too short or repeat themselves. The other texts are judged by how much likelier
their hashed word n-grams are in a trusted target than in the raw corpus, after Xie et al., "Data Selection for
Language Models via Importance Resampling" (2023), but with a fixed threshold in place of resampling.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.frames import (
    ROW_COLUMN,
    named,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from ledgerhouse.llm.words import WORD_PATTERN, let, words

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

# Log ratios are kept as whole millionths, so that their sum does not depend on the order of addition.
_FIXED_POINT_SCALE = 1_000_000
# A word's 64-bit hash is three fields: one for the word alone, and one for either place in a pair.
_FIELD_BITS = 21
_POSITION_MASK = 2**31 - 1


@dataclass(frozen=True)
class LikelihoodRatio:
    """For each hash bucket of words and pairs, the log of its probability in the target over that in the corpus."""

    millionths: tuple[int, ...]

    def per_ngram(self, hashes: Column) -> Column:
        """From the hashes of a text's words, the mean log ratio of its n-grams in nats; 0 without any."""
        buckets = len(self.millionths)

        def total(table: Column) -> Column:
            def of_word_and_pair(word: Column, at: Column) -> Column:
                pair = table[_pair_bucket(hashes[at - 1], word, buckets)]
                return table[_word_bucket(word, buckets)] + F.when(
                    at > 0, pair
                ).otherwise(0)

            return F.aggregate(
                F.transform(hashes, of_word_and_pair),
                F.lit(0).cast("bigint"),
                lambda a, b: a + b,
            )

        table = F.from_json(F.lit(json.dumps(self.millionths)), "array<bigint>")
        return (
            let(table, total)
            / F.greatest(2 * F.size(hashes) - 1, F.lit(1))
            / _FIXED_POINT_SCALE
        )


def mark_trusted(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    doc_id: str = "doc_id",
    max_trusted: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """Add ``trusted``: whether the id is among those of ``trusted``. Null ids are not, and repeated ids count once.

    Beyond ``max_trusted`` ids a seeded sample of that many is used. That bound lets them be broadcast, so that the
    texts are not shuffled.
    """
    ids = trusted.select(named(doc_id).alias("id")).dropna().distinct()
    chosen = (
        ids.orderBy(F.xxhash64(F.lit(seed), "id"), "id")
        .limit(max_trusted)
        .withColumn("found", F.lit(True))
    )
    marked = wrap_rows(docs, id=named(doc_id)).join(F.broadcast(chosen), "id", "left")
    return unwrap_rows(marked, trusted=F.isnotnull("found"))


def fit_likelihood_ratio(
    docs: DataFrame,
    *,
    trusted: str = "trusted",
    text: str = "text",
    bits: int = 16,
    smoothing: float = 4.0,
) -> LikelihoodRatio:
    """Count the n-grams of all documents, and of the ``trusted`` ones among them, in ``2 ** bits`` buckets.

    The corpus is scaled to the size of the target, and both get ``smoothing`` more n-grams in each bucket. So rare
    n-grams say little, and without any trusted text every ratio is 0. One row per bucket and task is shuffled.
    """
    if not 1 <= bits <= _FIELD_BITS:
        raise ValueError(f"Buckets are numbered by 1 to {_FIELD_BITS} bits")
    buckets = 1 << bits
    word = F.xxhash64("word")
    at = F.col("at")
    pair = F.when(
        at > 0, _pair_bucket(F.xxhash64(F.col("words")[at - 1]), word, buckets)
    )
    counts = (
        docs.select(
            named(trusted).alias("trusted"),
            F.explode(F.array(words(text_or_empty(text)))).alias("words"),
        )
        .select("*", F.posexplode("words").alias("at", "word"))
        .select(
            "trusted",
            F.stack(F.lit(2), _word_bucket(word, buckets), pair).alias("bucket"),
        )
        .filter("bucket IS NOT NULL")
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count_if("trusted").alias("target"))
        .collect()
    )
    all_raw = sum(row.raw for row in counts)
    all_target = sum(row.target for row in counts)
    millionths = [0] * buckets
    for bucket, raw, target in counts:
        millionths[bucket] = round(
            _FIXED_POINT_SCALE
            * math.log((target + smoothing) / (raw * all_target / all_raw + smoothing))
        )
    return LikelihoodRatio(tuple(millionths))


def apply_quality_rules(
    docs: DataFrame,
    ratio: LikelihoodRatio,
    *,
    text: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_log_ratio: float = -0.15,
) -> DataFrame:
    """Add each document's counts and verdict, without a shuffle.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words`` (words in three-word windows that occur more than once).
    ``base_failed`` marks too few words or too many repeated ones. Any other document is ``kept`` if its
    ``log_ratio`` per n-gram reaches ``min_log_ratio``. The default lies a little below 0, the score of all texts in
    a corpus that is as good as the target. A null or empty text has all counts 0 and is not kept.
    """
    content = F.col("text")
    word_array = F.col("words")
    hashes = F.col("hashes")
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(word_array),
        "word_chars": F.length(F.array_join(word_array, "")),
        "n_symbols": F.regexp_count(content, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(F.sort_array(lines), _count_adjacent_duplicates),
        "n_repeat_words": _count_repeated_words(word_array, hashes),
    }
    measured = (
        wrap_rows(docs, text=text_or_empty(text), words=words(text_or_empty(text)))
        .withColumn("hashes", F.transform(word_array, lambda word: F.xxhash64(word)))
        .select(
            ROW_COLUMN,
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            ratio.per_ngram(hashes),
        )
        .toDF(ROW_COLUMN, *counts, "log_ratio")
    )
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    kept = ~failed & (F.col("log_ratio") >= min_log_ratio)
    return unwrap_rows(
        measured, *counts, base_failed=failed, kept=kept, log_ratio="log_ratio"
    )


def _word_bucket(word: Column, buckets: int) -> Column:
    return word.bitwiseAND(buckets - 1)


def _pair_bucket(first: Column, second: Column, buckets: int) -> Column:
    return (
        F.shiftright(first, _FIELD_BITS)
        .bitwiseXOR(F.shiftright(second, 2 * _FIELD_BITS))
        .bitwiseAND(buckets - 1)
    )


def _count_adjacent_duplicates(ordered: Column) -> Column:
    return F.size(F.filter(ordered, lambda item, at: item == F.get(ordered, at - 1)))


def _count_repeated_words(word_array: Column, hashes: Column) -> Column:
    """Sorting brings equal windows together, so that even a very long text takes n log n steps.

    All windows are sorted as integers, a hash above the position. Only those with equal hashes are sorted as text.
    """
    steps = range(REPEAT_WINDOW)

    def hashed(first: Column, at: Column) -> Column:
        mixed = reduce(
            lambda so_far, step: F.shiftleft(so_far, 1).bitwiseXOR(hashes[at + step]),
            steps[1:],
            first,
        )
        return mixed.bitwiseAND(~_POSITION_MASK).bitwiseOR(at)

    def spelled(window: Column) -> Column:
        at = window.bitwiseAND(_POSITION_MASK)
        return F.struct(
            F.concat_ws(" ", *(word_array[at + step] for step in steps)).alias(
                "phrase"
            ),
            at.alias("at"),
        )

    windows = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - REPEAT_WINDOW + 1, F.lit(0))),
        hashed,
    )
    suspects = _find_duplicates(
        windows,
        lambda a, b: F.shiftright(a.bitwiseXOR(b), _POSITION_MASK.bit_length()) == 0,
    )
    repeated = _find_duplicates(
        F.transform(suspects, spelled), lambda a, b: a["phrase"] == b["phrase"]
    )
    covered = F.transform(
        repeated, lambda window: F.array(*(window["at"] + step for step in steps))
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _find_duplicates(
    items: Column, are_twins: Callable[[Column, Column], Column]
) -> Column:
    def beside_one(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, at: are_twins(item, F.get(ordered, at - 1))
            | are_twins(item, F.get(ordered, at + 1)),
        )

    return let(F.sort_array(items), beside_one)
