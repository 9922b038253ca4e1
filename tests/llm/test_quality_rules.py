"""Tests for quality counts against brute force, and for the likelihood ratio against its formula and on unseen texts."""

import math
import re
from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from ledgerhouse.llm.quality_rules import (
    apply_quality_rules,
    fit_likelihood_ratio,
    mark_trusted,
)
from tests.comparing import sorted_rows
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    sort_nulls_last,
    make_edge_case_texts,
    generate_text,
    split_words,
    with_conflicting_columns,
)

IDS_SCHEMA = "doc_id bigint"


def counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
        not failed,
    )


def test_counts_match_brute_force_and_determine_verdict_without_trusted_documents(
    frame, capsys
):
    rng = Random(1)
    fragments = [
        "a ",
        "b ",
        "A ",
        "a\n",
        "\n",
        " \n",
        "\r\n",
        "<é> ",
        "#|\t",
        "\N{GRINNING FACE}",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(150)
    ] + make_edge_case_texts()
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique_words,
        unique_words[:49],
        unique_words[:45] + unique_words[:15],
        unique_words[:44] + unique_words[:15],
    ]
    rows += [
        (doc_id, " ".join(words)) for doc_id, words in enumerate(boundary_cases, 200)
    ]
    docs = with_conflicting_columns(frame(TEXTS_SCHEMA, rows))
    verdicts_df = apply_quality_rules(
        docs, fit_likelihood_ratio(mark_trusted(docs, frame(IDS_SCHEMA, [])))
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    assert sorted_rows(verdicts_df.select(*columns)) == sort_nulls_last(
        [(doc_id, *counts(text)) for doc_id, text in rows]
    )
    verdicts_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(frame):
    texts = ["a b a b c", "a b x", "x y x y x y", None]
    ngrams_by_doc = [
        [*split_words(text), *pairwise(split_words(text))] for text in texts
    ]
    target_counts = Counter(ngrams_by_doc[0])
    raw_counts = Counter(sum(ngrams_by_doc, []))
    log_ratios = {
        ngram: math.log(
            (target_counts[ngram] + 1)
            / (raw_counts[ngram] * target_counts.total() / raw_counts.total() + 1)
        )
        for ngram in raw_counts
    }
    docs = frame(TEXTS_SCHEMA, enumerate(texts))
    model = fit_likelihood_ratio(
        mark_trusted(docs, frame(IDS_SCHEMA, [(0,), (0,), (None,)])), smoothing=1
    )
    scores = [
        score
        for _, score in sorted_rows(
            apply_quality_rules(docs, model).select("doc_id", "log_ratio")
        )
    ]
    assert scores == pytest.approx(
        [
            sum(map(log_ratios.get, ngrams)) / max(len(ngrams), 1)
            for ngrams in ngrams_by_doc
        ],
        abs=1e-6,
    )


def test_keeps_clean_untrusted_text_and_rejects_corrupted_text(scattered):
    rng = Random(2)
    # Corrupt every fifth text.
    rows = [
        (
            doc_id,
            generate_text(rng, 150).replace(" ", " | " if doc_id % 5 == 0 else " "),
        )
        for doc_id in range(500)
    ]
    docs = scattered(TEXTS_SCHEMA, rows)
    trusted_ids = scattered(
        IDS_SCHEMA, [(doc_id,) for doc_id in range(250) if doc_id % 5]
    )
    verdicts_df = apply_quality_rules(
        docs, fit_likelihood_ratio(mark_trusted(docs, trusted_ids, max_trusted=150))
    )
    assert sorted_rows(verdicts_df.select("doc_id", "kept")) == [
        (doc_id, doc_id % 5 > 0) for doc_id in range(500)
    ]


def test_handles_empty_input(frame):
    docs = frame(TEXTS_SCHEMA, [])
    assert (
        apply_quality_rules(
            docs, fit_likelihood_ratio(mark_trusted(docs, docs))
        ).count()
        == 0
    )
