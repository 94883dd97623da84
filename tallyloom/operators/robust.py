"""Least absolute deviations (LAD) regression in a few passes, with a proven bound on the optimality gap.

Each pass bins the points into a bounded grid of cells by their x offset and their residual from the current
line, which gives that line's exact error. Replacing a cell's points with their mean never increases any line's
error, so the best fit to the means provides both a lower bound and the next candidate line (Park
and Klabjan, "An aggregate and iterative disaggregate algorithm with proven optimality", 2016).
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import quoted
from tallyloom.operators.cleaning import drop_incomplete
from tallyloom.scratch import materialize

# Each candidate line uses one bit of a cell's grouping key.
_MAX_PASSES = 60

# Cells are log-spaced and narrow toward zero. An octave is a factor of two in magnitude.
_CELLS_PER_OCTAVE = 2
_NUM_OCTAVES = 64

# Errors this small, relative to the terms of a residual, are floating-point noise.
_EPSILON = 1e-13


class Line(NamedTuple):
    """y = intercept + slope * x."""

    slope: float
    intercept: float


def fit_lad_regression(
    df: DataFrame, x: str, y: str, tolerance: float = 5e-4
) -> DataFrame:
    """Return one row of `n`, `slope`, `intercept` and `mean_abs_error`, optimal to within a relative `tolerance`.

    All columns except `n` are null if `x` has fewer than two distinct values.
    """
    points = materialize(
        drop_incomplete(df, [x, y]).selectExpr(
            f"double({quoted(x)}) AS x", f"double({quoted(y)}) AS y"
        )
    )
    line = _search_best_line(points, tolerance)
    slope, intercept = (
        (f"{value!r}d" for value in line) if line else ["double(NULL)"] * 2
    )
    return points.selectExpr(
        "count(*) AS n",
        f"{slope} AS slope",
        f"{intercept} AS intercept",
        f"avg(abs(y - ({intercept} + {slope} * x))) AS mean_abs_error",
    )


def _search_best_line(points: DataFrame, tolerance: float) -> Line | None:
    x_range, centre, max_abs_y, mean_abs_y, *least_squares = points.selectExpr(
        "max(x) - min(x)",
        "approx_percentile(x, 0.5, 100)",
        "max(abs(y))",
        "avg(abs(y))",
        "coalesce(regr_slope(y, x), 0)",
        "coalesce(regr_intercept(y, x), 0)",
    ).first()
    if not x_range:
        return None
    line = Line(*least_squares)
    errors: dict[Line, float] = {}
    for _ in range(_MAX_PASSES):
        max_residual = (
            max_abs_y
            + abs(line.intercept + line.slope * centre)
            + abs(line.slope) * x_range
        )
        weights, offsets, residuals = _aggregate_cells(
            points, [*errors, line], centre, x_range, max_residual
        )
        errors[line] = float(weights @ np.abs(residuals))
        slope_delta, intercept_delta, lower_bound = _find_best_correction(
            weights, offsets, residuals
        )
        best = min(errors, key=errors.get)
        line = Line(
            line.slope + slope_delta,
            line.intercept + intercept_delta - slope_delta * centre,
        )
        abs_tolerance = _EPSILON * (
            mean_abs_y + abs(best.intercept) + abs(best.slope * centre)
        )
        if errors[best] <= lower_bound * (1 + tolerance) + abs_tolerance:
            return best
        if line in errors:
            break
    raise RuntimeError(
        f"None of {len(errors)} lines was proven to be within {tolerance} of the least error"
    )


def _aggregate_cells(
    df: DataFrame, lines: list[Line], centre: float, x_range: float, max_residual: float
) -> np.ndarray:
    """Return each cell's fraction of the points, mean offset from `centre` and mean residual from the last line.

    No cell straddles any of the lines, so the lower bound is exact for all lines evaluated so far.
    """
    residuals = [f"(y - ({line.intercept!r}d + {line.slope!r}d * x))" for line in lines]
    sign_mask = " + ".join(
        f"if({residual} > 0, {2**bit}L, 0L)" for bit, residual in enumerate(residuals)
    )
    centred = df.selectExpr(
        f"x - {centre!r}d AS offset",
        f"{residuals[-1]} AS residual",
        f"{sign_mask} AS sides",
    )
    cells = centred.groupBy(
        "sides",
        F.expr(_log_bucket_sql("offset", x_range)),
        F.expr(_log_bucket_sql("residual", max_residual)),
    )
    table = cells.agg(F.count("*"), F.avg("offset"), F.avg("residual")).toArrow()
    counts, mean_offsets, mean_residuals = (
        column.to_numpy() for column in table.columns[-3:]
    )
    return np.array([counts / counts.sum(), mean_offsets, mean_residuals])


def _log_bucket_sql(column: str, max_abs: float) -> str:
    octaves = f"greatest(0, log2(abs({column}) / {max_abs or 1.0!r}d) + {_NUM_OCTAVES})"
    return f"int(sign({column}) * {_CELLS_PER_OCTAVE} * {octaves})"


def _find_best_correction(
    weights: np.ndarray, offsets: np.ndarray, residuals: np.ndarray
) -> tuple[float, float, float]:
    """Return the slope and centred intercept updates that best fit the cell means, and the remaining error.

    With the optimal intercept for each slope, the error is convex in the slope, so a golden-section search
    finds the minimum.
    """

    def compute_median_and_error(values: np.ndarray) -> tuple[float, float]:
        order = np.argsort(values)
        median = values[order[np.searchsorted(np.cumsum(weights[order]), 0.5)]]
        return float(median), float(weights @ np.abs(values - median))

    def compute_error(slope_delta: float) -> float:
        return compute_median_and_error(residuals - slope_delta * offsets)[1]

    # Bound the search: a larger slope change would add more error than it could remove.
    high = 2 * compute_error(0.0) / compute_median_and_error(offsets)[1]
    low, inv_phi = -high, (math.sqrt(5) - 1) / 2
    for _ in range(80):
        left = high - inv_phi * (high - low)
        right = low + inv_phi * (high - low)
        low, high = (
            (low, right)
            if compute_error(left) <= compute_error(right)
            else (left, high)
        )
    return low, *compute_median_and_error(residuals - low * offsets)
