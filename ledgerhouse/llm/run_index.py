"""A run-length compressed index (r-index) over the few megabytes of text that a task holds in memory at a time.

The index is the run-length encoded Burrows-Wheeler transform (BWT), with suffix array samples only at run
boundaries (Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs Bounded
Space", 2020). Matching statistics are streamed over it as in Boucher et al., "PHONI: Streamed Matching Statistics
with Multi-Genome References" (2021).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from ledgerhouse.llm.batches import find_run_starts
from ledgerhouse.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Reserved symbols: 0 pads past the end of the text, 1 terminates it and 2 separates segments. Data symbols start at 3.
_END, _SEPARATOR, _FIRST_SYMBOL = 1, 2, 3
_WORD_BITS = 63


class RunIndex:
    """An index over concatenated text segments. ``starts[i]`` is the offset of the first symbol of segment ``i``.

    Each symbol is ``width`` bytes: 1, 2, 4 or 8. Segments must contain whole symbols, and all positions and lengths
    are measured in symbols.
    """

    def __init__(self, segments: Sequence[bytes], width: int = 1):
        self.width = width
        self.lengths = np.array([len(segment) // width for segment in segments])
        self._ends = np.cumsum(self.lengths + 1) - 1
        self.starts = self._ends - self.lengths
        symbols = _encode_symbols(bytes(width).join([*segments, b""]), width)
        symbols[self._ends] = _SEPARATOR
        symbols[-1] = _END
        self._bits = int(symbols.max()).bit_length()
        self._words = _pack_symbols(symbols, self._bits)

        suffix_array, ranks = _build_suffix_array(self._words, _WORD_BITS // self._bits)
        bwt = symbols[suffix_array - 1]
        self._end_rows = ranks[self._ends]
        self._first_rows = find_run_starts(bwt).astype(np.int32)
        self._last_rows = np.append(self._first_rows[1:], np.int32(len(symbols))) - 1
        self._heads = bwt[self._first_rows]
        self._first_samples, self._last_samples = (
            suffix_array[self._first_rows],
            suffix_array[self._last_rows],
        )

    @property
    def runs(self) -> int:
        """The number of BWT runs, which grows with the amount of distinct content rather than with duplicates."""
        return len(self._heads)

    def matching_statistics(self, max_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's longest common prefix (LCP) lengths with the previous and next sorted suffixes.

        The larger value is the position's longest match elsewhere in the text. Both are capped at ``max_length``.

        All segments are scanned backwards in lockstep. Within a run, adjacent rows are preceded by the same symbol,
        so both matches extend by one. At a run boundary, the match jumps to the nearest run of that symbol and is
        truncated to the LCP of the two boundary samples.
        """
        runs_by_symbol = np.argsort(self._heads, kind="stable")
        run_lengths = (self._last_rows - self._first_rows + 1)[runs_by_symbol]
        lf_offsets = np.empty(self.runs, np.int32)
        lf_offsets[runs_by_symbol] = (
            np.cumsum(run_lengths) - run_lengths - self._first_rows[runs_by_symbol]
        )

        is_same_symbol = (
            self._heads[runs_by_symbol[:-1]] == self._heads[runs_by_symbol[1:]]
        )
        prev_runs = runs_by_symbol[:-1][is_same_symbol]
        next_runs = runs_by_symbol[1:][is_same_symbol]
        prev_run_lcp, next_run_lcp = np.full((2, self.runs), -1, np.int32)
        boundary_lcp = self._common_prefix(
            self._last_samples[prev_runs], self._first_samples[next_runs], max_length
        )
        prev_run_lcp[next_runs], next_run_lcp[prev_runs] = boundary_lcp, boundary_lcp

        longest_first = np.argsort(-self.lengths)
        row = self._end_rows[longest_first]
        end = self._ends[longest_first]
        steps = np.arange(1, self.lengths.max() + 1)
        active_counts = np.searchsorted(
            -self.lengths[longest_first], -steps, side="right"
        )
        prev_lcp, next_lcp = np.zeros((2, len(self._words)), np.int32)
        prev_len, next_len = np.zeros((2, len(row)), np.int32)
        for step, count in zip(steps.tolist(), active_counts.tolist()):
            row = row[:count]
            prev_len = prev_len[:count]
            next_len = next_len[:count]
            position = end[:count] - step
            run = self._last_rows.searchsorted(row)
            prev_len = (
                np.where(
                    row == self._first_rows[run],
                    np.minimum(prev_len, prev_run_lcp[run]),
                    prev_len,
                )
                + 1
            )
            next_len = (
                np.where(
                    row == self._last_rows[run],
                    np.minimum(next_len, next_run_lcp[run]),
                    next_len,
                )
                + 1
            )
            prev_lcp[position], next_lcp[position] = prev_len, next_len
            row = row + lf_offsets[run]
        return np.minimum(prev_lcp, max_length), np.minimum(next_lcp, max_length)

    def _common_prefix(
        self, left: np.ndarray, right: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return the LCP length for each pair of distinct positions, exact up to at least ``max_length``."""
        lcp = np.full(len(left), max_length, np.int32)
        pending = np.arange(len(left))
        symbols_per_word = _WORD_BITS // self._bits
        powers = 1 << (self._bits * np.arange(symbols_per_word))
        for offset in range(0, max_length, symbols_per_word):
            diff = (
                self._words[left[pending] + offset]
                ^ self._words[right[pending] + offset]
            )
            is_mismatch = diff != 0
            lcp[pending[is_mismatch]] = (
                offset
                + symbols_per_word
                - powers.searchsorted(diff[is_mismatch], side="right")
            )
            pending = pending[~is_mismatch]
        return lcp


def _encode_symbols(data: bytes, width: int) -> np.ndarray:
    """Encode symbols as small integers. Multi-byte symbols are dictionary-encoded so several fit in a machine word."""
    values = np.frombuffer(data, f"u{width}")
    if width > 1:
        values = np.unique(values, return_inverse=True)[1]
    return (
        values.astype(np.min_scalar_type(int(values.max()) + _FIRST_SYMBOL))
        + _FIRST_SYMBOL
    )


def _pack_symbols(symbols: np.ndarray, bits_per_symbol: int) -> np.ndarray:
    """Pack the symbols starting at each position into one integer, preserving lexicographic order."""
    words = np.zeros(len(symbols), np.int64)
    for offset in range(_WORD_BITS // bits_per_symbol):
        words <<= bits_per_symbol
        words[: max(len(symbols) - offset, 0)] |= symbols[offset:]
    return words


def _build_suffix_array(
    words: np.ndarray, symbols_per_word: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling. Each pass sorts only suffixes that are still tied."""
    suffix_array = np.argsort(words).astype(np.int32)
    ranks = np.empty(len(words), np.int32)
    rows = np.arange(len(words), dtype=np.int32)
    tied = suffix_array
    keys = words[suffix_array]
    depth = symbols_per_word
    while len(rows):
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank = np.maximum.accumulate(rows * is_boundary[:-1])
        ranks[tied] = rank
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        rows, tied = rows[is_tied], tied[is_tied]
        keys = (rank[is_tied].astype(np.int64) << 32) | ranks[tied + depth]
        order = np.argsort(keys, kind="stable")
        tied = tied[order]
        keys = keys[order]
        depth = 2 * depth
        suffix_array[rows] = tied
    return suffix_array, ranks
