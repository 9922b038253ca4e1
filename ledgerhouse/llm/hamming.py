"""Hamming distance similarity join for 64-bit fingerprints, using the general pigeonhole principle.

Based on Qin et al., "GPH: Similarity Search in Hamming Space" (2018). The bits are split into ``m`` partitions, each
with a threshold of at least -1, such that the thresholds sum to ``distance + 1 - m``. Any two fingerprints within the
distance are then within the threshold of at least one partition. This holds for any such allocation, so each
fingerprint uses the thresholds that minimise its estimated number of candidates.

A *cell* is a hash bucket holding the fingerprints that share a value in one bit partition, plus those that probe it.
Oversized cells are split on their varying bits by the same principle, which bounds the number of fingerprints compared
pairwise without missing any matches.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.batches import rebatch_by_key
from ledgerhouse.operators.components import connected_components, compute_star_edges
from ledgerhouse.operators.joins import lookup
from ledgerhouse.operators.tasks import register_pickle_by_value
from ledgerhouse.sources.scratch import IntermediateResults

register_pickle_by_value(__name__)

BITS = 64
MAX_CELL_SIZE = 256
_BITS_PER_HISTOGRAM = 11

_ENTRIES_SCHEMA = "cell bigint, fingerprint bigint, indexed boolean, probing boolean"


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, split into blocks, with a histogram of all fingerprints for each block.

    ``nearby[b][value, d]`` is the fraction of fingerprints at Hamming distance ``d`` from ``value`` in block ``b``.
    """

    blocks: list[list[int]]
    nearby: list[np.ndarray]

    @property
    def bits(self) -> list[int]:
        """The bit positions in this partition."""
        return [bit for block in self.blocks for bit in block]

    def costs(self, prints: np.ndarray, total: int) -> np.ndarray:
        """Estimate the cost (probes plus candidates) for each fingerprint and each threshold, starting at -1."""
        width = self.nearby[0].shape[1]
        pmf = np.tile(np.eye(1, width), (len(prints), 1))
        for block, histogram in zip(self.blocks, self.nearby):
            block_pmf = histogram[_values(prints, block)]
            pmf = np.stack(
                [
                    (pmf[:, : d + 1] * block_pmf[:, d::-1]).sum(axis=1)
                    for d in range(width)
                ],
                axis=1,
            )
        probes = [math.comb(len(self.bits), radius) for radius in range(width)]
        return np.pad(np.cumsum(total * pmf + probes, axis=1), ((0, 0), (1, 0)))


def find_hamming_components(
    prints: DataFrame, max_distance: int, *, max_cell: int = MAX_CELL_SIZE
) -> DataFrame:
    """Map each matched ``fingerprint`` to its connected ``component``, identified by its smallest fingerprint.

    ``prints`` must be materialized and have a unique, non-null bigint ``fingerprint`` column. The smallest fingerprint
    of each component is omitted from the result. Tasks emit only enough edges to preserve connectivity, not all pairs.
    ``max_cell`` controls how the work is split and does not affect the result.
    """
    if max_distance < 0 or max_cell < 2 ** (max_distance + 1):
        raise ValueError(
            "The distance cannot be negative, and a cell needs room for 2 ** (distance + 1) fingerprints"
        )
    total, partitions = _fit_partitions(prints, max_distance)
    entries = prints.mapInArrow(
        partial(
            _generate_probes, partitions=partitions, total=total, distance=max_distance
        ),
        _ENTRIES_SCHEMA,
    )
    with IntermediateResults(prints.sparkSession) as scratch:
        levels = []
        while not levels or not entries.isEmpty():
            entries = scratch.write("entries", entries)
            levels.append(
                scratch.write(f"cells-{len(levels)}", _filter_shared_cells(entries))
            )
            entries = _split_oversized_cells(
                levels[-1].filter(F.col("members") > max_cell), max_distance
            )
        cells = (
            reduce(DataFrame.union, levels)
            .filter(F.col("members") <= max_cell)
            .drop("members", "varying")
        )
        verify = partial(_verify_candidates, distance=max_distance)
        edges = (
            cells.repartition("cell")
            .sortWithinPartitions("cell")
            .mapInArrow(verify, "node bigint, parent bigint")
        )
        return connected_components(edges, "node", "parent").withColumnRenamed(
            "node", "fingerprint"
        )


def group_correlated_bits(correlation: np.ndarray, num_groups: int) -> list[list[int]]:
    """Split the bits into evenly sized groups. Seed each group with the most correlated remaining pair, then
    greedily add the bit most correlated with its members until it is full.

    This concentrates data skew in a few partitions, which a fingerprint can skip when its value there is frequent.
    """
    abs_corr = np.abs(correlation) * (1 - np.eye(len(correlation)))
    remaining = list(range(len(correlation)))
    groups = []
    for size in map(len, np.array_split(remaining, num_groups)):
        group = [
            remaining.pop(
                int(abs_corr[np.ix_(remaining, remaining)].max(axis=1).argmax())
            )
        ]
        while len(group) < size:
            group.append(
                remaining.pop(
                    int(abs_corr[np.ix_(remaining, group)].sum(axis=1).argmax())
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Find each fingerprint's minimum-cost thresholds by dynamic programming, returning one row per partition.

    ``costs[p][f, u]`` is the cost of threshold ``u - 1`` in partition ``p`` for fingerprint ``f``. The chosen ``u``
    values must sum to ``distance + 1``, the index of the last column.
    """
    num_fingerprints, width = costs[0].shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[:, : budget + 1] + min_costs[:, budget::-1] for budget in range(width)
        ]
        choices.append(np.stack([option.argmin(axis=1) for option in options], axis=1))
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)
    remaining = np.full(num_fingerprints, width - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(num_fingerprints), remaining])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1


def _fit_partitions(prints: DataFrame, distance: int) -> tuple[int, list[BitPartition]]:
    """Count the fingerprints, then fit bit partitions in two passes that collect fixed-size tables to the driver."""
    total = prints.count()
    joint_probs = _sum_count_vectors(prints, _count_bit_pairs, BITS * BITS).reshape(
        BITS, BITS
    ) / max(total, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal()) + 1e-12
    # A partition with fewer than log2(total) bits would have too many fingerprints in every cell.
    num_partitions = int(np.clip(BITS // max(total.bit_length(), 1), 2, distance + 2))
    groups = group_correlated_bits(
        covariance / np.outer(stddev, stddev), num_partitions
    )

    layout = [
        [
            part.tolist()
            for part in np.array_split(bits, -(-len(bits) // _BITS_PER_HISTOGRAM))
        ]
        for bits in groups
    ]
    blocks = [block for partition in layout for block in partition]
    counts = _sum_count_vectors(
        prints,
        partial(_count_block_values, blocks=blocks),
        len(blocks) << _BITS_PER_HISTOGRAM,
    )
    histograms = iter(counts.reshape(len(blocks), -1) / max(total, 1))
    return total, [
        BitPartition(
            partition,
            [_histogram_by_distance(next(histograms), distance) for _ in partition],
        )
        for partition in layout
    ]


def _sum_count_vectors(
    prints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors returned by ``count_fn`` over all fingerprint batches."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(_unsigned_fingerprints(batch)) for batch in batches),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    sums = (
        prints.mapInArrow(sum_batches, "place bigint, count bigint")
        .groupBy("place")
        .sum("count")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), size)


def _count_bit_pairs(prints: np.ndarray) -> np.ndarray:
    bits = ((prints[:, None] >> np.arange(BITS, dtype=np.uint64)) & 1).astype(
        np.float64
    )
    return (bits.T @ bits).astype(np.int64).ravel()


def _count_block_values(prints: np.ndarray, blocks: list[list[int]]) -> np.ndarray:
    return np.concatenate(
        [
            np.bincount(_values(prints, bits), minlength=1 << _BITS_PER_HISTOGRAM)
            for bits in blocks
        ]
    )


def _histogram_by_distance(histogram: np.ndarray, distance: int) -> np.ndarray:
    values = np.arange(len(histogram), dtype=np.uint64)
    bits = list(range(_BITS_PER_HISTOGRAM))
    return np.stack(
        [
            histogram[values[:, None] ^ _flip_masks(bits, d)].sum(axis=1)
            for d in range(distance + 1)
        ],
        axis=1,
    )


def _generate_probes(
    batches: Iterator[pa.RecordBatch],
    partitions: list[BitPartition],
    total: int,
    distance: int,
) -> Iterator[pa.RecordBatch]:
    """For each bit partition, index every fingerprint in its own cell and probe the cells within its threshold."""
    for prints in map(_unsigned_fingerprints, batches):
        thresholds = allocate_thresholds(
            [partition.costs(prints, total) for partition in partitions]
        )
        for partition, threshold in zip(partitions, thresholds):
            # Fill the other bits with a partition-specific salt to avoid cell key collisions across partitions.
            mask = sum(1 << bit for bit in partition.bits)
            cells = prints & np.uint64(mask) | np.uint64(
                mask * 0x9E3779B97F4A7C15 % (2**BITS - 1) & ~mask
            )
            yield _entries(cells, prints, True, threshold >= 0)
            for radius in range(1, threshold.max(initial=0) + 1):
                flip_masks = _flip_masks(partition.bits, radius)
                should_probe = threshold >= radius
                probe_cells = (cells[should_probe, None] ^ flip_masks).ravel()
                yield _entries(
                    probe_cells,
                    prints[should_probe].repeat(len(flip_masks)),
                    False,
                    True,
                )


def _entries(
    cells: np.ndarray, prints: np.ndarray, indexed: bool, probing: np.ndarray | bool
) -> pa.RecordBatch:
    flags = {
        "indexed": np.full(len(cells), indexed),
        "probing": np.full(len(cells), probing),
    }
    return pa.record_batch(
        {"cell": cells.view(np.int64), "fingerprint": prints.view(np.int64), **flags}
    )


def _filter_shared_cells(entries: DataFrame) -> DataFrame:
    """Keep entries of cells where a probe can match a different fingerprint, adding the cell size and varying bits."""
    cell_stats = entries.groupBy("cell").agg(
        F.count("*").alias("members"),
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying"),
        (F.bool_or("indexed") & F.bool_or("probing")).alias("probed"),
    )
    return lookup(
        entries,
        cell_stats.filter("probed AND varying <> 0").drop("probed"),
        "cell",
        "inner",
    )


def _split_oversized_cells(entries: DataFrame, distance: int) -> DataFrame:
    """Split each cell by assigning its varying bits round-robin to ``distance + 1`` bands.

    Fingerprints within the distance match exactly on at least one band.
    """
    bit_masks = F.array(
        *(F.shiftleft(F.lit(1).cast("bigint"), bit) for bit in range(BITS))
    )
    varying_bits = F.filter(
        bit_masks, lambda bit: bit.bitwiseAND(F.col("varying")) != 0
    )

    def build_subcell_key(band: int) -> Column:
        band_bits = F.filter(F.col("bits"), lambda _, i: i % (distance + 1) == band)
        mask = F.aggregate(
            band_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )
        return F.xxhash64("cell", F.lit(band), mask.bitwiseAND(F.col("fingerprint")))

    cells = F.explode(F.array(*map(build_subcell_key, range(distance + 1)))).alias(
        "cell"
    )
    return entries.withColumn("bits", varying_bits).select(
        cells, "fingerprint", "indexed", "probing"
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each cell, vectorized across the batch, and yield star edges for the matches."""
    for batch, starts in rebatch_by_key(batches, "cell"):
        prints = _unsigned_fingerprints(batch)
        sizes = np.diff(starts, append=len(batch))
        ends = np.repeat(starts + sizes, sizes)
        rows = np.arange(len(batch))
        edges = [np.empty((2, 0), np.uint64)]
        for offset in range(1, sizes.max()):
            rows = rows[rows + offset < ends[rows]]
            pairs = np.stack([prints[rows], prints[rows + offset]])
            edges.append(pairs[:, np.bitwise_count(pairs[0] ^ pairs[1]) <= distance])
        yield compute_star_edges(np.hstack(edges).view(np.int64))


def _unsigned_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _values(prints: np.ndarray, bits: list[int]) -> np.ndarray:
    """Extract the given bits from each fingerprint and pack them into an integer."""
    return sum(
        ((prints >> np.uint64(bit)) & 1).astype(np.int64) << position
        for position, bit in enumerate(bits)
    )


def _flip_masks(bits: list[int], num_flips: int) -> np.ndarray:
    """Return every mask with exactly ``num_flips`` of the given bits set."""
    return np.array(
        [sum(1 << bit for bit in subset) for subset in combinations(bits, num_flips)],
        np.uint64,
    )
