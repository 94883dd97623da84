"""Per-block computation of bootstrap resamples. Runs on executors and needs only NumPy and Arrow."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_COLUMNS = ["resample", "n", "min_x", "max_x", "dx", "dy", "sxx", "sxy"]
BLOCK_SCHEMA = ", ".join(f"{name} double" for name in _BLOCK_COLUMNS)


def block_draw_counts(
    block_id: int, block_size: int, n: int, n_resamples: int, seed: int
) -> np.ndarray:
    """Return how many of each resample's `n` draws fall into one block of consecutive rows.

    The range of blocks is bisected down to this block, splitting the draws binomially at each level. Every
    block reproduces the same seeded splits, so the counts sum to `n` without communication between tasks.
    """
    low = 0
    high = -(-n // block_size)
    draws = np.full(n_resamples, n)
    while high - low > 1:
        middle = (low + high) // 2
        left_probability = (
            (middle - low) * block_size / (min(n, high * block_size) - low * block_size)
        )
        left_draws = np.random.default_rng([seed % 2**64, low, high]).binomial(
            draws, left_probability
        )
        low, high, draws = (
            (low, middle, left_draws)
            if block_id < middle
            else (middle, high, draws - left_draws)
        )
    return draws


def resample_block(
    rows: pa.Table, block_size: int, n: int, n_resamples: int, seed: int
) -> pa.Table:
    """Compute each resample's moments for a block of (block, place, x, y) rows. Resample 0 is the original data."""
    rows, block_id = rows.sort_by("place"), rows["block"][0].as_py()
    xs = rows["x"].to_numpy()
    ys = rows["y"].to_numpy()
    rng = np.random.default_rng([seed % 2**64, block_id, block_id + 1])
    moments = [(0, *_moments(xs, ys))]
    for resample_id, count in enumerate(
        block_draw_counts(block_id, block_size, n, n_resamples, seed), start=1
    ):
        if count:
            indices = rng.integers(len(rows), size=count)
            moments.append((resample_id, *_moments(xs[indices], ys[indices])))
    return pa.table(list(np.array(moments).T), names=_BLOCK_COLUMNS)


def _moments(xs: np.ndarray, ys: np.ndarray) -> tuple[float, ...]:
    mean_x, mean_y = xs.mean(), ys.mean()
    deviations = xs - mean_x
    return (
        len(xs),
        xs.min(),
        xs.max(),
        mean_x,
        mean_y,
        (deviations**2).sum(),
        (deviations * (ys - mean_y)).sum(),
    )
