"""Tests for the toxicity and quality classifiers: features, training, and accuracy on held-out texts."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledgerhouse.llm.grading import HashingFeaturizer, fit_grader, grade_documents
from ledgerhouse.llm.linear import (
    SparseRows,
    fit_cumulative_link,
    sample_labelled_documents,
)
from ledgerhouse.llm.toxicity import fit_toxicity, score_toxicity
from tests.comparing import sorted_rows
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    make_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)

TOXIC = "doc_id bigint, toxic int"
RATINGS = "doc_id bigint, grade int"

# Fictional insults used as test data.
INSULTS = ["grubwit", "snarfhog"]


def test_training_recovers_known_weights_and_thresholds(scattered):
    rng = np.random.default_rng(0)
    values = rng.standard_normal(6000)
    grades = np.searchsorted(
        [-1.0, 0.5, 2.0], 1.5 * values + rng.logistic(size=len(values))
    )

    def parse_numeric_feature(texts):
        row_indices = np.arange(len(texts))
        return SparseRows(
            len(texts),
            row_indices,
            np.zeros_like(row_indices),
            texts.cast(pa.float64()).to_numpy(),
        )

    train_df = scattered(
        "text string, grade int", zip(map(str, values.tolist()), grades.tolist())
    )
    model = fit_cumulative_link(
        train_df, parse_numeric_feature, width=1, grades=4, penalty=0.01, max_passes=30
    )
    assert [*model.weights, *model.thresholds] == pytest.approx(
        [1.5, -1.0, 0.5, 2.0], abs=0.1
    )


def test_sampling_ignores_invalid_labels_averages_conflicts_and_respects_limit(frame):
    docs = frame(
        TEXTS_SCHEMA,
        [
            (1, "a"),
            (1, "a"),
            (2, "b"),
            (3, None),
            (4, "d"),
            (5, "e"),
            (None, "f"),
            (6, "a"),
        ],
    )
    labels = frame(
        RATINGS, [(1, 0), (2, 0), (2, 1), (3, 2), (4, None), (5, 3), (None, 1), (6, 2)]
    )
    options = {
        "grade": "grade",
        "grades": 3,
        "doc_id": "doc_id",
        "text": "text",
        "seed": 0,
    }
    assert sorted_rows(
        sample_labelled_documents(docs, labels, limit=10, **options)
    ) == [("", 2), ("a", 1), ("b", 1)]
    assert sample_labelled_documents(docs, labels, limit=1, **options).count() == 1


def test_detects_insults_and_variants_in_unseen_texts_of_any_length(frame):
    rng = Random(1)
    rows = [
        (n, f"{generate_text(rng, 40)} {rng.choice(INSULTS) if n % 5 == 0 else ''}.")
        for n in range(900)
    ]
    unseen_rows = [
        (1000, f"{generate_text(rng, 30_000)} grubwit"),
        (1005, "you SNARFHOGS!"),
        (1010, "megagrubwit"),
    ]
    docs = with_conflicting_columns(
        frame(TEXTS_SCHEMA, rows + unseen_rows + make_edge_case_texts())
    )
    model = fit_toxicity(
        docs, frame(TOXIC, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)])
    )
    assert np.median(model.features.ratios) > 3
    scored_rows = sorted_rows(
        score_toxicity(docs, model).select("doc_id", "score", "predicted")
    )
    assert len(scored_rows) == docs.count()
    for doc_id, score, predicted in scored_rows:
        assert 0 <= score <= 1
        assert (
            predicted
            == (score >= 0.3)
            == (doc_id is not None and doc_id < 2000 and doc_id % 5 == 0)
        )


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_toxicity_is_zero_without_positive_examples(frame, labels):
    docs = frame(TEXTS_SCHEMA, [(1, "some text"), (2, None)])
    scored_df = score_toxicity(docs, fit_toxicity(docs, frame(TOXIC, labels)))
    assert sorted_rows(scored_df.drop("text")) == [(1, 0.0, 0), (2, 0.0, 0)]


def test_features_have_unit_norm_and_are_independent_of_batching():
    texts = ["Ab ab, ab", "", "ab", " ", "é!? x" * 50]
    featurizer = HashingFeaturizer(1 << 16)
    weights = np.random.default_rng(1).standard_normal(featurizer.buckets)
    features = featurizer(pa.array(texts))
    assert np.bincount(features.rows, features.values**2) == pytest.approx(
        [1, 0, 1, 0, 1]
    )
    assert features.times(weights) == pytest.approx(
        [featurizer(pa.array([text])).times(weights)[0] for text in texts]
    )


def test_expected_grades_match_ratings_on_unseen_texts(frame):
    rng = Random(2)

    def generate_graded_text(grade):
        # Simulate lower grades by corrupting more words.
        return " ".join(
            word + "$$$" * (rng.random() < (3 - grade) ** 2 / 10)
            for word in generate_text(rng, 150).split()
        )

    rows = [(doc_id, generate_graded_text(doc_id % 4)) for doc_id in range(800)]
    docs = with_conflicting_columns(frame(TEXTS_SCHEMA, rows + make_edge_case_texts()))
    model = fit_grader(
        docs, frame(RATINGS, [(doc_id, doc_id % 4) for doc_id in range(600)]), 4
    )
    assert list(model.thresholds) == sorted(set(model.thresholds))
    graded_rows = grade_documents(docs, model, min_grade=2).collect()
    unseen_rows = [row for row in graded_rows if row.doc_id in range(600, 800)]
    assert (
        np.mean([round(row.expected_grade) == row.doc_id % 4 for row in unseen_rows])
        > 0.9
    )
    assert np.mean([row.kept == (row.doc_id % 4 >= 2) for row in unseen_rows]) > 0.97
    assert len(graded_rows) == docs.count()
    assert all(
        0 <= row.tail_probability <= 1 and 0 <= row.expected_grade <= 3
        for row in graded_rows
    )
    assert not any(row.kept for row in graded_rows if not (row.text or "").strip())


def test_handles_empty_input(frame):
    docs = frame(TEXTS_SCHEMA, [])
    assert score_toxicity(docs, fit_toxicity(docs, frame(TOXIC, []))).count() == 0
    model = fit_grader(docs, frame(RATINGS, []), 3)
    assert grade_documents(docs, model).count() == 0
    assert grade_documents(
        frame(TEXTS_SCHEMA, [(1, "text")]), model
    ).first().expected_grade == pytest.approx(1)
