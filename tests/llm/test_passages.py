"""Tests for the run-length index and repeated-passage removal against brute-force references."""

import re
from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerhouse.llm import passages
from ledgerhouse.llm.passages import remove_repeated_passages
from ledgerhouse.llm.run_index import RunIndex
from tests.comparing import sorted_rows
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    sort_nulls_last,
    make_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)

BYTE_STRINGS = st.lists(st.sampled_from(b"\0a\xff"), max_size=25).map(bytes)


def brute_force(rows, length):
    """Remove repeats of at least ``length`` bytes and return each row's id, removed spans, kept bytes and kept text."""
    encoded_texts = [(text or "").encode() for _, text in rows]
    ngram_counts = Counter(
        hash(data[i : i + length])
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    expected = []
    for (doc_id, text), data in zip(rows, encoded_texts):
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if ngram_counts[hash(data[i : i + length])] > 1:
                removed_mask[i : i + length] = True
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        char_ends = np.cumsum([len(char.encode()) for char in text or ""], dtype=int)
        intact_mask = (
            np.diff(np.append(0, np.cumsum(removed_mask))[np.append(0, char_ends)]) == 0
        )
        kept_text = text and "".join(
            char for char, is_intact in zip(text, intact_mask) if is_intact
        )
        expected.append(
            (
                doc_id,
                spans,
                np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
                kept_text,
            )
        )
    return sort_nulls_last(expected)


def outcome(cleaned_df):
    spans_expr = "transform(removed, span -> array(span.start, span.stop))"
    return sorted_rows(
        cleaned_df.selectExpr("doc_id", spans_expr, "kept_bytes", "kept_text")
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(BYTE_STRINGS, min_size=1, max_size=5), st.integers(1, 20))
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(
    segments, max_length
):
    index = RunIndex(segments)
    suffixes = {
        start + i: segment[i:]
        for start, segment in zip(index.starts, segments)
        for i in range(len(segment))
    }
    match_lengths = np.maximum(*index.matching_statistics(max_length))
    for offset, suffix in suffixes.items():
        prefix_lengths = (
            len(commonprefix([suffix, other_suffix]))
            for other_offset, other_suffix in suffixes.items()
            if other_offset != offset
        )
        assert match_lengths[offset] == min(max(prefix_lengths, default=0), max_length)


def test_near_duplicates_add_little_to_index_size():
    text = generate_text(Random(1), 500).encode()
    assert (
        RunIndex([text + bytes([i]) for i in range(50)]).runs
        < 1.2 * RunIndex([text]).runs
    )


@pytest.mark.parametrize("length", [5, 40])
def test_removes_frequent_overlapping_and_partial_passages_exactly(scattered, length):
    rng = Random(length)
    common = generate_text(rng, 15)
    rare = generate_text(rng, 30)
    texts = [
        generate_text(rng, rng.randrange(9))
        + common
        + generate_text(rng, rng.randrange(9))
        for _ in range(120)
    ]
    texts += [
        rare[rng.randrange(60) : rng.randrange(80, 200)] + generate_text(rng, 5)
        for _ in range(9)
    ]
    texts += ["".join(rng.choices("éè", k=rng.randrange(60))) for _ in range(40)]
    texts += [generate_text(rng, 12)] * 30 + [
        generate_text(rng, 200) * 2,
        "q" * length,
        "r" * (length + 1),
    ]
    rows = list(enumerate(texts))
    cleaned_df = remove_repeated_passages(
        scattered(TEXTS_SCHEMA, rows), min_length=length, max_occurrences=8
    )
    assert outcome(cleaned_df) == brute_force(rows, length)


def test_handles_edge_case_rows_and_min_length_boundary_with_production_settings(frame):
    rng = Random(3)
    at_minimum, too_short = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (400, 399)
    )
    rows = [
        (1, f"1{at_minimum}1"),
        (2, f"2{at_minimum}2"),
        (3, f"3{too_short}3"),
        (4, f"4{too_short}4"),
        *make_edge_case_texts(),
    ]
    rows += [(5, too_short[:200]), (6, too_short[200:] + "3")]
    cleaned_df = remove_repeated_passages(
        with_conflicting_columns(frame(TEXTS_SCHEMA, rows))
    )
    actual = outcome(cleaned_df)
    assert [row[1] for row in actual[:6]] == [[[1, 401]], [[1, 401]], [], [], [], []]
    assert actual == brute_force(rows, 400)
    assert dict(cleaned_df.dtypes)["digest"] == "map<string,int>"


def test_handles_empty_input(frame):
    assert outcome(remove_repeated_passages(frame(TEXTS_SCHEMA, []))) == []


def test_hash_collision_leaves_short_unique_text_unchanged(frame, monkeypatch):
    rng = Random(8)
    original_stretches = passages._stretches
    passage = f"<{generate_text(rng, 100)}>"
    rows = [
        (1, f"!{generate_text(rng, 200)}{passage}"),
        (2, f"?{passage}"),
        (3, f"!{generate_text(rng, 100)}"),
    ]
    colliding_hash = F.when(F.col("data").cast("string").startswith("!"), 0).otherwise(
        F.col("stretch")
    )
    monkeypatch.setattr(
        passages,
        "_stretches",
        lambda *args: original_stretches(*args).withColumn("stretch", colliding_hash),
    )
    cleaned_df = remove_repeated_passages(frame(TEXTS_SCHEMA, rows)).select(
        "doc_id", "kept_text"
    )
    assert sorted_rows(cleaned_df) == [
        (doc_id, text.replace(passage, "")) for doc_id, text in rows
    ]


def test_removes_byte_repeats_and_whitespace_insensitive_word_repeats(frame):
    rng = Random(12)
    separators = [" ", " ", "\n", "\t\r", "\v\f "]
    texts = [
        "".join(
            rng.choice(separators) + rng.choice(["a", "é", "b\x85"]) for _ in range(n)
        )
        for n in range(60)
    ]
    texts += [f"{i} {'x' * 45}{i}" for i in range(2)]
    rows = [*enumerate(texts), (98, None), (99, "")]
    words_by_doc = [
        list(re.finditer(rb"\S+", (text or "").encode())) for _, text in rows
    ]
    ngrams_by_doc = [
        [tuple(word[0] for word in words[i : i + 8]) for i in range(len(words) - 7)]
        for words in words_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    expected = []
    for (_, spans, *_), words, ngrams in zip(
        brute_force(rows, 40), words_by_doc, ngrams_by_doc
    ):
        repeated_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
        spans += [
            (words[i].start(), words[i + (i + 1 in repeated_indices)].end())
            for i in repeated_indices
        ]
        expected.append(sorted({i for span in spans for i in range(*span)}))
    actual = outcome(
        remove_repeated_passages(frame(TEXTS_SCHEMA, rows), min_length=40, min_words=8)
    )
    assert [[i for span in row[1] for i in range(*span)] for row in actual] == expected


@pytest.mark.parametrize("distinct", [2, 300, 70_000])
def test_multibyte_symbol_index_matches_only_whole_symbols(distinct):
    codes = np.arange(1, distinct + 1, dtype="<u4").tobytes()
    index = RunIndex([codes, codes[-8:], codes[1:5]], 4)
    match_lengths = np.maximum(*index.matching_statistics(5))
    assert match_lengths.tolist() == [*[0] * (distinct - 2), 2, 1, 0, 2, 1, 0, 0, 0]


def test_reports_frequent_and_overlapping_word_repeats_without_removing_them(scattered):
    rng = Random(13)
    common = generate_text(rng, 9)
    texts = [
        f"{generate_text(rng, rng.randrange(5))} {common}\n{generate_text(rng, rng.randrange(5))}"
        for _ in range(60)
    ]
    texts += [" ".join(rng.choices("aé", k=rng.randrange(25))) for _ in range(30)]
    rows = [
        *enumerate(
            [*texts, f"{generate_text(rng, 300)} " * 2, "q " * 8, "r " * 9, None, ""]
        )
    ]
    words_by_doc = [
        list(re.finditer(rb"\S+", (text or "").encode())) for _, text in rows
    ]
    ngrams_by_doc = [
        [tuple(word[0] for word in words[i : i + 8]) for i in range(len(words) - 7)]
        for words in words_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    expected = []
    for words, ngrams in zip(words_by_doc, ngrams_by_doc):
        repeated_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
        starts = [
            words[i].start()
            for i in sorted(repeated_indices)
            if i - 1 not in repeated_indices
        ]
        expected.append(
            list(
                zip(
                    starts,
                    (
                        words[i].end()
                        for i in sorted(repeated_indices)
                        if i + 1 not in repeated_indices
                    ),
                )
            )
        )
    cleaned_df = remove_repeated_passages(
        scattered(TEXTS_SCHEMA, rows), report_words=8, max_occurrences=8
    )
    assert [
        row.repeated_words for row in cleaned_df.sort("doc_id").collect()
    ] == expected
    assert outcome(cleaned_df) == brute_force(rows, 400)
