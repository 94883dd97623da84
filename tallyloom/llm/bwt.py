"""Capped longest common prefix (LCP) arrays, computed from a Burrows-Wheeler transform (BWT).

Uses the algorithm of Beller, Gog, Ohlebusch and Schnattinger (2013), stopped at a threshold and vectorized over
all intervals of a level. The text is treated as cyclic, so it needs no sentinel and may contain any byte.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (lengths.cumsum() - lengths), lengths
    )


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of a cyclic byte string, sorted by at least the first `depth` bytes of each suffix.

    Each pass packs the ranks of as many consecutive substrings as fit into one 64-bit sort key.
    """
    keys = (
        sliding_window_view(np.resize(text, len(text) + 7), 8)
        .view(">u8")[:, 0]
        .astype(np.uint64)
    )
    prefix_length = 8
    while True:
        order = np.argsort(keys)
        if prefix_length >= depth:
            return order
        sorted_keys = keys[order]
        ranks = np.zeros(len(text), np.uint64)
        ranks[order[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1])
        rank_bits = max(1, int(ranks[order[-1]]).bit_length())
        ranks_per_key = min(64 // rank_bits, -(-depth // prefix_length))
        keys = ranks
        for i in range(1, ranks_per_key):
            keys = keys << np.uint64(rank_bits) | np.roll(ranks, -i * prefix_length)
        prefix_length *= ranks_per_key


def compute_lcp_array(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at `threshold`.

    Level n holds suffix array intervals for substrings of n bytes. Prepending a byte to such a substring (a
    backward search step) gives the interval of a longer one. If the row after that interval has no LCP value
    yet, it is set to n and the interval is queued for the next level. Values are therefore assigned once each,
    in ascending order, and long repeats add no work beyond the threshold.
    """
    size = len(bwt)
    order = np.argsort(bwt, kind="stable")
    first_column = bwt[order]
    lf_mapping = np.empty(size, np.int64)
    lf_mapping[order] = np.arange(size)
    lcp = np.full(size + 1, threshold, np.min_scalar_type(threshold))
    lcp[0] = 0
    starts, stops = np.array([0]), np.array([size])
    for level in range(threshold):
        if not len(starts):
            break
        widths = stops - starts
        # Sorting groups the rows that extend the same interval by the same byte; each run is a new interval.
        packed_rows = np.sort(
            lf_mapping[concat_ranges(starts, widths)] << 32 | np.repeat(starts, widths)
        )
        rows = packed_rows >> 32
        run_keys = (packed_rows & 0xFFFFFFFF) << 8 | first_column[rows]
        run_ends = np.flatnonzero(np.append(run_keys[1:] != run_keys[:-1], True))
        starts = rows[np.append(0, run_ends[:-1] + 1)]
        stops = rows[run_ends] + 1
        is_unset = lcp[stops] == threshold
        starts, stops = starts[is_unset], stops[is_unset]
        lcp[stops] = level
    return lcp[:size]


def min_over_equal_substrings(
    text: np.ndarray, values: np.ndarray, length: int
) -> np.ndarray:
    """For each position, return the minimum of `values` over all positions starting with the same `length` bytes."""
    suffixes = suffix_array(text, length)
    group_starts = np.flatnonzero(
        compute_lcp_array(text[suffixes - 1], length) < length
    )
    min_values = np.empty_like(values)
    min_values[suffixes] = np.repeat(
        np.minimum.reduceat(values[suffixes], group_starts),
        np.diff(group_starts, append=len(text)),
    )
    return min_values
