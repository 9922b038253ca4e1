"""Tests for curriculum planning: source targets, upsampling, and a training order that tracks the schedule."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from ledgerhouse.llm.curriculum import (
    expand_to_training_order,
    plan_curriculum,
    build_sharpening_schedule,
)
from ledgerhouse.llm.recipe import plan_data_mixture
from tests.comparing import sorted_rows
from tests.llm.corpus import with_conflicting_columns

SIZED_DOCUMENTS_SCHEMA = "doc_id bigint, source string, size bigint"
SCHEDULE_SCHEMA = "source string, weights array<double>"


def reference_water_filling(sizes, weights):
    targets = {}
    while True:
        uncapped = sizes.keys() - targets.keys()
        level = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped
                if level * weights[source] > 3 * sizes[source]
            }
        ):
            return targets | {source: level * weights[source] for source in uncapped}
        targets |= newly_capped


def test_sources_reach_capped_targets_with_whole_documents(frame, scattered):
    rng = Random(1)
    doc_counts = {
        "": 40,
        "B": 900,
        "a": 3,
        "b": 1,
        "é": 120,
        "\uffff": 60,
        "\N{GRINNING FACE}": 200,
        None: 90,
    }
    rows = [
        (rng.randrange(500), source, rng.randrange(100))
        for source, n in doc_counts.items()
        for _ in range(n)
    ]
    rows += [(None, "a", None), (1, "a", -5), (2, "é", 3000), *rows[:5]]
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += max(size or 0, 0)
    targets = reference_water_filling(
        sizes, {source: 1 + i % 3 for i, source in enumerate(doc_counts)}
    )

    plan_rows = sorted_rows(plan_data_mixture(frame(SIZED_DOCUMENTS_SCHEMA, rows)))
    assert plan_rows == sorted_rows(
        plan_data_mixture(scattered(SIZED_DOCUMENTS_SCHEMA, rows[::-1]))
    )
    assert len(plan_rows) == len(rows)
    for source, target in targets.items():
        source_rows = [row[2:] for row in plan_rows if row[1] == source]
        for size, source_size, actual_target, positions, sampled_size in source_rows:
            assert (source_size, actual_target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert len(positions) <= 3 and sampled_size == max(size or 0, 0) * len(
                positions
            )
        assert (
            abs(sum(row[-1] for row in source_rows) - target)
            <= max(row[0] or 0 for row in source_rows) / 2 + 1e-6
        )


def test_training_order_tracks_cumulative_schedule(frame):
    knots = [0.0, 0.25, 1.0]
    shares = {
        "early": [0.8, 0.8, 0.0],
        "late": [0.0, 0.0, 0.9],
        "even": [0.2, 0.2, 0.1],
    }
    docs = frame(
        SIZED_DOCUMENTS_SCHEMA,
        [(doc_id, [*shares, "unlisted"][doc_id % 4], 10) for doc_id in range(2000)],
    )
    schedule = frame(
        SCHEDULE_SCHEMA,
        [
            (source, [7 * share for share in source_shares])
            for source, source_shares in shares.items()
        ],
    )
    ordered_df = expand_to_training_order(
        plan_curriculum(with_conflicting_columns(docs), schedule, knots=knots)
    )
    sources, positions = zip(*ordered_df.select("source", "position").collect())
    assert list(positions) == sorted(positions)
    assert positions == pytest.approx(np.arange(len(positions)) / 2000, abs=0.002)
    assert "unlisted" not in sources
    for source, source_shares in shares.items():
        expected_counts = np.cumsum(
            np.interp((np.arange(len(sources)) + 0.5) / 2000, knots, source_shares)
        )
        assert np.cumsum(np.array(sources) == source) == pytest.approx(
            expected_counts, abs=2
        )


def test_sharpening_preserves_mean_and_keeps_weights_non_negative(frame):
    schedule = build_sharpening_schedule(
        frame("source string, weight double", [("a", 1.0), ("b", 19.0)])
    )
    assert sorted_rows(schedule) == [("a", [2.0, 0.0]), ("b", [18.0, 20.0])]


def test_handles_empty_and_zero_token_input(frame):
    assert (
        expand_to_training_order(
            plan_data_mixture(frame(SIZED_DOCUMENTS_SCHEMA, []))
        ).count()
        == 0
    )
    assert sorted_rows(
        plan_data_mixture(frame(SIZED_DOCUMENTS_SCHEMA, [(1, "a", 0)]))
    ) == [(1, "a", 0, 0, 0.0, [], 0)]
