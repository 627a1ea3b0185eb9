"""Longest common prefix (LCP) array construction from the Burrows-Wheeler transform (BWT).

Implements Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based
on the Burrows-Wheeler transform" (2013), with early termination at a maximum prefix length.
"""

import numpy as np

from cabstand.llm.batches import concat_ranges, find_run_starts

_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


def build_suffix_and_lcp_arrays(
    data: np.ndarray, max_lcp: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of the bytes `data` and each suffix's LCP with its predecessor.

    The empty suffix comes first. LCP values are capped at `max_lcp`, and the relative order of
    suffixes that share a prefix of that length is unspecified.
    """
    symbols = np.append(data.astype(np.uint16) + 1, np.uint16(0))
    suffix_array = _sort_suffixes(symbols, max_lcp)
    bwt = _RunLengthBWT(symbols[suffix_array - 1])

    lcp = np.full(len(symbols) + 1, max_lcp, np.int32)
    lcp[0] = 0
    lefts = np.array([0])
    rights = np.array([len(symbols)])
    for length in range(max_lcp):
        # The suffix after the interval of a string of length + 1 has an LCP of at most `length`.
        # It is exactly `length` unless a shorter string's interval has already ended there.
        lefts, rights = bwt.extend_backwards(lefts, rights)
        is_unset = lcp[rights] == max_lcp
        lefts, rights = lefts[is_unset], rights[is_unset]
        if not len(rights):
            break
        lcp[rights] = length
    return suffix_array, lcp[:-1]


def _sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by prefix doubling, far enough for backward extension to `depth` symbols."""
    num_symbols = len(symbols)
    padded = np.pad(symbols, (0, _SYMBOLS_PER_KEY)).astype(np.int64)
    keys = np.zeros(num_symbols, np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + num_symbols]
    order = np.argsort(keys)
    prefix_length = _SYMBOLS_PER_KEY
    while prefix_length < min(depth, num_symbols):
        ranks = np.empty(num_symbols, np.int64)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
        keys = ranks * (num_symbols + 1)
        keys[:-prefix_length] += ranks[prefix_length:]
        order = np.argsort(keys)
        prefix_length = 2 * prefix_length
    return order


class _RunLengthBWT:
    """A run-length encoded BWT. Repetitive text produces long runs."""

    def __init__(self, last_column: np.ndarray):
        num_symbols = len(last_column)
        self._last_to_first = np.empty(num_symbols, np.int64)
        self._last_to_first[np.argsort(last_column, kind="stable")] = np.arange(
            num_symbols
        )
        self._starts = find_run_starts(last_column)
        self._ends = np.append(self._starts[1:], num_symbols)
        num_runs = len(self._starts)
        self._run_at = np.repeat(np.arange(num_runs), self._ends - self._starts)

        run_heads = last_column[self._starts]
        by_symbol = np.argsort(run_heads, kind="stable")
        same_symbol = run_heads[by_symbol[:-1]] == run_heads[by_symbol[1:]]
        prev_runs = by_symbol[:-1][same_symbol]
        next_runs = by_symbol[1:][same_symbol]
        self._previous_alike = np.full(num_runs, -1)
        self._next_alike = np.full(num_runs, num_runs)
        self._previous_alike[next_runs], self._next_alike[prev_runs] = (
            prev_runs,
            next_runs,
        )

    def extend_backwards(
        self, lefts: np.ndarray, rights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Apply one backward search step to disjoint suffix intervals, for every preceding symbol."""
        first_run = self._run_at[lefts]
        last_run = self._run_at[rights - 1]
        run_counts = last_run - first_run + 1
        runs = concat_ranges(first_run, run_counts)
        interval_ids = np.repeat(np.arange(len(lefts)), run_counts)
        first_indices = np.flatnonzero(
            self._previous_alike[runs] < first_run[interval_ids]
        )
        last_indices = np.flatnonzero(self._next_alike[runs] > last_run[interval_ids])
        first_positions = np.maximum(
            self._starts[runs[first_indices]], lefts[interval_ids[first_indices]]
        )
        last_positions = (
            np.minimum(
                self._ends[runs[last_indices]], rights[interval_ids[last_indices]]
            )
            - 1
        )
        # The new intervals are also disjoint, so sorting the endpoints separately pairs them up.
        return (
            np.sort(self._last_to_first[first_positions]),
            np.sort(self._last_to_first[last_positions]) + 1,
        )
