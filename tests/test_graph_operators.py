"""Test graph operators against brute-force references. Small task limits exercise the large-input code paths."""

from datetime import date, timedelta
from itertools import pairwise, permutations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerhouse.operators import reachability
from ledgerhouse.operators.components import LINKS_PER_CHUNK, connected_components
from ledgerhouse.operators.pagerank import EDGES_PER_SLICE, pagerank
from ledgerhouse.operators.reachability import EDGES_PER_TASK, earliest_arrival
from ledgerhouse.operators.trails import order_trails
from ledgerhouse.sources.scratch import IntermediateResults, create_small_dataframe
from tests.comparing import sorted_rows


def label_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for source, target in mismatched_edges:
            labels[source] = labels[target] = min(labels[source], labels[target])
    return labels


def connects(steps):
    return all(previous[1] == current[0] for previous, current in pairwise(steps))


def has_eulerian_trail(steps):
    """Check Euler's condition: one connected component and a total excess out-degree of at most one."""
    origins, destinations = zip(*steps, strict=True)
    excess_out_degree = sum(
        max(origins.count(node) - destinations.count(node), 0) for node in set(origins)
    )
    return (
        excess_out_degree <= 1
        and len(set(label_connected_components(steps).values())) == 1
    )


def assert_valid_trail_order(groups, ordered_rows):
    """Assert that each group is ordered as an Eulerian trail if one exists, and by id otherwise.

    ``groups`` maps each group to its steps by id; ``ordered_rows`` holds (id, chained, position) tuples.
    """
    results_by_id = {
        step_id: (chained, position) for step_id, chained, position in ordered_rows
    }
    assert len(ordered_rows) == len(results_by_id) == sum(map(len, groups.values()))
    for steps in groups.values():
        ids = sorted(steps, key=lambda step_id: results_by_id[step_id][1])
        chained = has_eulerian_trail(list(steps.values()))
        assert [results_by_id[step_id] for step_id in ids] == [
            (chained, index + 1) for index in range(len(ids))
        ]
        assert (
            connects([steps[step_id] for step_id in ids])
            if chained
            else ids == sorted(ids)
        )


@pytest.mark.parametrize("chunk_size", [LINKS_PER_CHUNK, 20])
def test_connected_components_on_chain_star_and_random_edges(frame, chunk_size):
    rng = Random(5)
    edges = list(pairwise(rng.sample(range(150), 150)))
    edges += [(2**63 - 1, leaf) for leaf in range(200, 300)]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)] + [
        (7, 7),
        (600, 600),
    ]
    result_df = connected_components(
        frame("a bigint, b bigint", edges), "a", "b", chunk_size
    )
    assert sorted_rows(result_df) == sorted(
        pair for pair in label_connected_components(edges).items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize(
    ("edges", "links_per_slice"),
    [
        (
            [(0, target, target + 0.5) for target in range(9)]
            + [(1, 2, 1.0), (1, 2, 4.0), (2, 0, 1.0), (9, 0, 2.0)],
            2,
        ),
        ([(0, 1, 1.0), (1, 2, 1.0), (2, 0, 1.0), (2, 1, 3.0)], EDGES_PER_SLICE),
    ],
    ids=["a hub and dead ends", "no dead ends"],
)
def test_pagerank_matches_power_iteration(frame, edges, links_per_slice):
    num_nodes = 1 + max(max(edge[:2]) for edge in edges)
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] += weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(6):
        scores = 0.15 / num_nodes + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    result_df = pagerank(
        frame("source int, target int, weight double", edges),
        6,
        links_per_slice=links_per_slice,
    )
    assert [score for _, score in sorted_rows(result_df)] == pytest.approx(
        scores, rel=1e-12
    )


@pytest.mark.parametrize("hops_per_task", [EDGES_PER_TASK, 100])
def test_earliest_arrival_follows_long_time_respecting_paths(frame, hops_per_task):
    rng = Random(6)
    days = [date(1996, 1, 1) + timedelta(offset) for offset in range(40)]
    edges = [
        (f"chain {step}", f"chain {step + 1}", days[step // 3]) for step in range(100)
    ]
    edges += [
        (str(rng.randrange(60)), str(rng.randrange(60)), rng.choice(days))
        for _ in range(200)
    ]
    seeds = [
        ("chain 0", days[0]),
        ("1", days[9]),
        ("1", days[5]),
        ("2", days[30]),
        ("alone", days[3]),
    ]
    arrival_dates = dict(sorted(seeds, reverse=True))
    for _ in edges:
        for source, target, day in edges:
            if (
                arrival_dates.get(source, date.max)
                <= day
                < arrival_dates.get(target, date.max)
            ):
                arrival_dates[target] = day
    input_dfs = frame("source string, target string, day date", edges), frame(
        "node string, day date", seeds
    )
    assert sorted_rows(earliest_arrival(*input_dfs, hops_per_task)) == sorted(
        arrival_dates.items()
    )


def test_earliest_arrival_converges_quickly_on_shuffled_same_day_chain(
    frame, monkeypatch
):
    day = date(1996, 1, 1)
    iterations = []
    original_improved = reachability._improved
    monkeypatch.setattr(
        reachability,
        "_improved",
        lambda *dfs: iterations.append(1) or original_improved(*dfs),
    )
    nodes = list(map(str, Random(9).sample(range(10**6), 1001)))
    edges = [(*pair, day) for pair in pairwise(nodes)] + [
        (f"a{n}", f"b{n}", day) for n in range(3000)
    ]
    input_dfs = frame("source string, target string, day date", edges), frame(
        "node string, day date", [(nodes[0], day)]
    )
    assert earliest_arrival(*input_dfs, hops_per_task=1000).count() == len(nodes)
    assert len(iterations) <= 3


def test_star_graph_edges_are_balanced_across_partitions(spark):
    star_df = spark.range(4000).selectExpr(
        "'hub' AS source", "string(id) AS target", "1 AS day"
    )
    with IntermediateResults(spark) as steps:
        sizes_df = (
            reachability._assign_partitions(steps.write("hops", star_df), 500, steps)
            .groupBy("share")
            .count()
        )
        assert sizes_df.agg(F.max("count")).first()[0] <= 1200


def run_order_trails(session, groups):
    rows = [
        (group, step_id, *step)
        for group, steps in groups.items()
        for step_id, step in steps.items()
    ]
    steps = create_small_dataframe(
        session, rows, "day int, id bigint, origin bigint, destination bigint"
    )
    return sorted_rows(order_trails(steps, ["day"]).drop("day"))


def test_order_trails_finds_eulerian_trails_regardless_of_partitioning(spark):
    rng = Random(7)
    trails = [
        steps
        for size in range(1, 5)
        for steps in product(product(range(3), repeat=2), repeat=size)
    ]
    assert all(
        has_eulerian_trail(steps) == any(map(connects, permutations(steps)))
        for steps in trails
    )
    trails += [
        list(pairwise(rng.choices(range(4), k=size))) for size in (6, 9, 14, 2000)
    ]
    trails += [
        [(0, 1), (1, 0), (2, 3), (3, 2)],
        [(0, 1), (0, 1), (1, 2), (1, 3)],
        [(5, 5)] * 5,
        [(0, 1), (2, 3)],
    ]
    ids = iter(rng.sample(range(10**5), 10**5))
    groups = {
        group: {next(ids): step for step in steps} for group, steps in enumerate(trails)
    }
    ordered_rows = run_order_trails(spark, groups)
    other_session = spark.newSession()
    assert_valid_trail_order(groups, ordered_rows)
    other_session.conf.set("spark.sql.shuffle.partitions", "7")
    other_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    group_subset = dict(list(groups.items())[-500:])
    assert set(run_order_trails(other_session, group_subset)) <= set(ordered_rows)
