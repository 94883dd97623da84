"""Executor-side computation of Kendall's tau: count concordant pairs within a bounded rank range (a strip)."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STRIP_SCHEMA = "a int, b int, score double"
TABLE_SCHEMA = "a int, b int, n bigint, spearman double, kendall double"


def score_strip(
    strip: pa.Table, layouts: list[tuple[int, ...]], width: int
) -> pa.Table:
    """Count concordant minus discordant pairs between the strip's axis and every other axis.

    Earlier axes are compared by strip index only, because pairs that share a strip on an earlier axis
    have already been counted there. Each entry of `layouts` maps axes to column indices.
    """
    col_indices = layouts[strip["layout"][0].as_py()]
    axis = strip["axis"][0].as_py()
    points = (
        strip["point"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(col_indices))
    )
    weights = strip["weight"].to_numpy().astype(float)
    axis_ranks = _dense_rank(points[:, axis])
    rows = []
    for other_axis, col_index in enumerate(col_indices):
        if other_axis != axis:
            other_ranks = _dense_rank(
                points[:, other_axis] // width
                if other_axis < axis
                else points[:, other_axis]
            )
            a, b = sorted((col_indices[axis], col_index))
            rows.append(
                {"a": a, "b": b, "score": concordance(axis_ranks, other_ranks, weights)}
            )
    return pa.Table.from_pylist(
        rows, pa.schema({"a": pa.int32(), "b": pa.int32(), "score": pa.float64()})
    )


def correlate_table(cells: pa.Table) -> pa.Table:
    """Compute Spearman's rho and Kendall's tau-b from a column pair's contingency table of (x, y, weight) cells."""
    x = _dense_rank(cells["x"].to_numpy())
    y = _dense_rank(cells["y"].to_numpy())
    weights = cells["weight"].to_numpy().astype(float)
    spearman = kendall = None
    if x.max() > 0 and y.max() > 0:
        (rank_x, untied_x), (rank_y, untied_y) = _marginal_rank_stats(
            x, weights
        ), _marginal_rank_stats(y, weights)
        denominator = np.sqrt(weights @ rank_x**2) * np.sqrt(weights @ rank_y**2)
        spearman = np.clip(weights @ (rank_x * rank_y) / denominator, -1, 1)
        kendall = np.clip(
            concordance(x, y, weights) / np.sqrt(untied_x * untied_y), -1, 1
        )
    return pa.table(
        {
            "a": cells["a"][:1],
            "b": cells["b"][:1],
            "n": [int(weights.sum())],
            "spearman": pa.array([spearman], pa.float64()),
            "kendall": pa.array([kendall], pa.float64()),
        }
    )


def concordance(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> float:
    """Count concordant minus discordant pairs among weighted points. `x` and `y` must be dense ranks."""
    if y.max() > x.max():
        x, y = y, x
    levels = int(y.max()) + 1
    if levels == 1:
        return 0.0
    cells, cell_indices = np.unique(x * levels + y, return_inverse=True)
    x_counts, y_counts, cell_counts = (
        np.bincount(codes, weights) for codes in (x, y, cell_indices)
    )
    untied = (
        cell_counts
        @ (
            weights.sum()
            - x_counts[cells // levels]
            - y_counts[cells % levels]
            + cell_counts
        )
        / 2
    )
    return float(untied - 2 * _count_weighted_inversions(cells % levels, cell_counts))


def _count_weighted_inversions(values: np.ndarray, weights: np.ndarray) -> float:
    """Return the total weight of inverted pairs, counting each at its most significant differing bit."""
    total = 0.0
    for bit in reversed(range(int(values.max()).bit_length())):
        is_bit_set = (values >> bit) & 1 == 1
        set_weights = weights * is_bit_set
        prefix_sums = np.cumsum(set_weights) - set_weights
        # Values with the same higher bits are contiguous after the earlier stable partitioning passes.
        is_run_start = np.diff(values >> (bit + 1), prepend=-1) != 0
        total += (weights - set_weights) @ (
            prefix_sums - np.maximum.accumulate(prefix_sums * is_run_start)
        )
        order = np.argsort(is_bit_set, kind="stable")
        values, weights = values[order], weights[order]
    return total


def _dense_rank(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _marginal_rank_stats(
    codes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return each cell's centred mean rank and the number of untied pairs."""
    counts = np.bincount(codes, weights)
    counts_below = np.cumsum(counts) - counts
    return (counts_below + (counts - counts.sum()) / 2)[codes], counts @ counts_below
