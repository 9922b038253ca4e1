"""Test SimHash fingerprints, threshold allocation and clustering against brute-force references."""

from itertools import product
from random import Random

import numpy as np
import pytest
import xxhash

from ledgerhouse.llm.hamming import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_components,
)
from ledgerhouse.llm.simhash import drop_near_duplicates, cluster_by_simhash
from tests.comparing import sorted_rows
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    reference_components,
    sort_nulls_last,
    min_ids_by_component,
    make_edge_case_texts,
    generate_text,
    split_words,
    with_conflicting_columns,
)


def signed(value):
    return value - (value >> 63 << 64)


def fingerprint(text):
    words = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
        for word in split_words(text)
    ]
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def find_pairs_within_hamming_distance(fingerprints, distance):
    values = np.array(fingerprints, np.int64).view(np.uint64)
    return np.argwhere(np.bitwise_count(values[:, None] ^ values) <= distance).tolist()


@pytest.fixture(scope="module")
def rows():
    rng = Random(4)
    originals = [generate_text(rng, 400) for _ in range(8)]
    texts = [
        f"{text} {generate_text(rng, suffix_len)}"
        for text in originals
        for suffix_len in (0, 1, 2, 6)
    ] + [originals[0].upper()]
    return [*zip(rng.sample(range(100), len(texts)), texts), *make_edge_case_texts()]


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = list(np.random.default_rng(0).random((4, 50, 4)).cumsum(axis=2))
    for index, thresholds in enumerate(allocate_thresholds(costs).T):
        feasible = [units for units in product(range(4), repeat=4) if sum(units) == 3]
        optimal = min(
            feasible,
            key=lambda units: sum(
                cost[index, unit] for cost, unit in zip(costs, units)
            ),
        )
        assert tuple(thresholds + 1) == optimal


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(1)
    bits = np.tile(rng.random((500, 4)), 16) + rng.random((500, 64)) / 2 > 0.75
    groups = group_correlated_bits(np.corrcoef(bits.T), 4)
    assert sorted(map(sorted, groups)) == [
        list(range(start, 64, 4)) for start in range(4)
    ]


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_components_match_brute_force_for_dense_cells_and_long_chains(
    scattered, distance
):
    rng = Random(distance)

    def flip_random_bits(value, bits, count):
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 30)
    fingerprints = [
        flip_random_bits(centre, variable_bits, rng.randrange(7)) for _ in range(700)
    ]
    fingerprints += [rng.getrandbits(18) for _ in range(500)] + [0, 2**64 - 1, 2**63]
    for _ in range(400):
        fingerprints.append(
            flip_random_bits(
                fingerprints[-1],
                range(64),
                rng.choice([distance, distance, distance + 1]),
            )
        )
    fingerprints = sorted(set(map(signed, fingerprints)))
    actual_df = find_hamming_components(
        scattered("fingerprint bigint", zip(fingerprints)), distance, max_cell=48
    )
    roots = reference_components(
        len(fingerprints), find_pairs_within_hamming_distance(fingerprints, distance)
    )
    assert sorted_rows(actual_df) == [
        (value, fingerprints[root])
        for value, root in zip(fingerprints, roots)
        if fingerprints[root] != value
    ]


def test_clusters_match_brute_force_including_edge_cases(frame, rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [fingerprint(text) for _, text in rows]
    cluster_ids = min_ids_by_component(
        ids, find_pairs_within_hamming_distance(fingerprints, 2)
    )
    assert len(set(cluster_ids)) < len(set(fingerprints))
    clusters_df = cluster_by_simhash(
        with_conflicting_columns(frame(TEXTS_SCHEMA, rows))
    )
    assert sorted_rows(clusters_df) == sort_nulls_last(
        list(zip(ids, fingerprints, cluster_ids))
    )


def test_deduplication_keeps_one_row_per_cluster(frame, rows):
    rows = sort_nulls_last(rows)
    roots = reference_components(
        len(rows),
        find_pairs_within_hamming_distance([fingerprint(text) for _, text in rows], 2),
    )
    docs_df = with_conflicting_columns(frame(TEXTS_SCHEMA, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        rows[root] for root in sorted(set(roots))
    ]


def test_handles_empty_input(frame):
    assert (
        cluster_by_simhash(frame(TEXTS_SCHEMA, [])).count()
        == drop_near_duplicates(frame(TEXTS_SCHEMA, [])).count()
        == 0
    )
