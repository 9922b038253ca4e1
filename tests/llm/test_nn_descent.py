"""Tests for near-duplicate embedding detection against a brute-force reference."""

import math

import numpy as np
import pytest

from ledgerhouse.llm import nn_descent
from ledgerhouse.llm.cores import find_core_members
from ledgerhouse.llm.nn_descent import NNDescentConfig, find_near_duplicate_vectors
from tests.comparing import sorted_rows
from tests.llm.corpus import (
    sort_nulls_last,
    min_ids_by_component,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def true_links(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def test_finds_pairs_chains_and_clusters_larger_than_neighbour_list_or_task(frame):
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((900, 24))
    pairs = base_vectors[:80] + 0.25 * rng.standard_normal((80, 24))
    cluster = base_vectors[100] + 0.2 * rng.standard_normal((150, 24))
    chain = [
        math.cos(step / 5) * base_vectors[200] + math.sin(step / 5) * base_vectors[201]
        for step in range(1, 20)
    ]
    multiscale_cluster = base_vectors[300] + np.geomspace(0.01, 0.5, 140)[
        :, None
    ] * rng.standard_normal((140, 24))
    duplicates = np.repeat(
        [pairs[0], multiscale_cluster[0], multiscale_cluster[120]], [300, 3, 2], axis=0
    )
    vectors = rng.permutation(
        np.vstack([base_vectors, pairs, cluster, chain, multiscale_cluster, duplicates])
    )
    adjacency = true_links(vectors)
    config = NNDescentConfig(leaf_size=48, tile_size=40, min_recall=1)
    actual = find_near_duplicate_vectors(
        frame(VECTORS_SCHEMA, enumerate(vectors.tolist())), config
    )
    min_ids = min_ids_by_component(
        list(range(len(vectors))), np.argwhere(adjacency).tolist()
    )
    assert sorted_rows(actual.rows) == [
        (n, adjacency[n].sum(), min_ids[n], n == min_ids[n])
        for n in range(len(vectors))
    ]
    assert actual.recall == 1
    unique_indices = set(np.unique(vectors, axis=0, return_index=True)[1])
    pairs = [
        tuple(pair)
        for pair in np.argwhere(np.triu(adjacency)).tolist()
        if unique_indices.issuperset(pair)
    ]
    assert sorted_rows(actual.links.drop("cosine")) == pairs


def test_counts_dense_cluster_edges_without_pairwise_comparison(frame, monkeypatch):
    def fail_on_comparison(batches, threshold):
        if any(map(len, batches)):
            raise RuntimeError("Vectors of a tight group were sent to a tile")
        yield from ()

    monkeypatch.setattr(nn_descent, "count_in_meetings", fail_on_comparison)
    vectors = 1 + 0.05 * np.random.default_rng(1).standard_normal((300, 16))
    actual = find_near_duplicate_vectors(
        frame(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    )
    assert sorted_rows(actual.rows) == [
        (vec_id, 299, 0, vec_id == 0) for vec_id in range(300)
    ]


def test_building_trees_in_batches_finds_all_edges(frame, monkeypatch):
    tree_batches = []
    original_from_trees = nn_descent._NeighbourGraph._from_trees

    def record_tree_batch(graph, trees, count):
        tree_batches.append(list(trees))
        return original_from_trees(graph, trees, count)

    monkeypatch.setattr(nn_descent._NeighbourGraph, "_from_trees", record_tree_batch)
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((200, 24)).repeat(
        2, axis=0
    ) + 0.05 * rng.standard_normal((400, 24))
    config = NNDescentConfig(leaf_size=48, trees_at_a_time=3)
    actual = find_near_duplicate_vectors(
        frame(VECTORS_SCHEMA, enumerate(vectors.tolist())), config
    )
    assert tree_batches == [[0, 1, 2], [3, 4]]
    assert sorted_rows(actual.rows) == [
        (vec_id, 1, vec_id // 2 * 2, vec_id % 2 == 0) for vec_id in range(400)
    ]


def test_core_radius_is_half_the_threshold_angle_regardless_of_norm(frame):
    half_angle = math.acos(0.95) / 2
    cases = [(0, 1.0), (0.999, 1e300), (-0.999, 1e-300), (1.001, 1.0), (-1.001, 7.0)]
    rows = [
        (
            n,
            0,
            [
                norm * math.cos(factor * half_angle),
                norm * math.sin(factor * half_angle),
            ],
        )
        for n, (factor, norm) in enumerate(cases)
    ]
    rows += [(5, 1, [1.0, 0.0, 0.0]), (6, 1, [-1.0, 0.0, 0.0])]
    members = frame("node bigint, component bigint, vector array<double>", rows)
    assert sorted_rows(find_core_members(members, 0.95)) == [(0,), (1,), (2,)]


def test_nn_descent_completes_cluster_and_recall_audit_warns_of_missed_edges(
    scattered, monkeypatch
):
    def build_path_graph(graph, trees, count):
        ids = [row.node for row in graph._nodes.filter("vector[0] > 0").collect()]
        edges = [(node, neighbour, 0.99) for node, neighbour in zip(ids, ids[1:])]
        return scattered("node bigint, neighbour bigint, cosine double", edges)

    monkeypatch.setattr(nn_descent._NeighbourGraph, "_from_trees", build_path_graph)
    vectors = [[1.0, i / 1000] for i in range(18)] + [[-1.0, 0.0], [-1.0, 0.01]]
    with pytest.warns(UserWarning, match="recall of 0.900"):
        actual = find_near_duplicate_vectors(
            scattered(VECTORS_SCHEMA, enumerate(vectors)),
            NNDescentConfig(neighbours=3, max_forests=1),
        )
    assert [row[1] for row in sorted_rows(actual.rows)] == [17] * 18 + [0, 0]


def test_handles_edge_case_vectors_and_ids(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 10),
        (1, [1e300, 1e300]),
        (2, [1e-300, 1e-300]),
        (None, [3.0, 3.0]),
    ]
    rows += [
        (3, [1.0, 1.0, 0.0]),
        (4, [-1.0, 2.0]),
        (4, [-1.0, 2.0]),
        (1, [5.0, -9.0]),
        (None, None),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (1, 3, None, *range(10, 22))]
    expected += [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (None, 2, 1, False),
        (4, 1, 4, True),
        (4, 1, 4, True),
    ]
    assert sorted_rows(
        find_near_duplicate_vectors(
            with_conflicting_columns(frame(VECTORS_SCHEMA, rows))
        ).rows
    ) == sort_nulls_last(expected)


def test_handles_empty_input(frame):
    actual = find_near_duplicate_vectors(frame(VECTORS_SCHEMA, []))
    assert (actual.rows.count(), actual.links.count(), actual.recall) == (0, 0, 1)
