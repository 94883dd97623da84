"""Least-squares and logistic regression, fitted from Spark aggregates over all rows."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import quoted
from tallyloom.operators.cleaning import drop_incomplete
from tallyloom.operators.moments import (
    CORRELATION,
    first_complete_row,
    pair_moments,
    scatter_matrix,
    shift_origin,
)
from tallyloom.scratch import materialize

# Least-squares coefficients, as SQL over the columns of `pair_moments`.
SLOPE = "(try_divide(sxy, sxx) * (unit_y / unit_x))"
INTERCEPT = f"mean_y - {SLOPE} * mean_x"

# Minimal L2 regularisation to keep logistic coefficients finite under perfect separation.
_LOGISTIC_RIDGE = 1e-12
_MAX_NEWTON_STEPS = 200


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def predict(self) -> Column:
        """Return the linear prediction for each row."""
        terms = (F.col(quoted(name)) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Return the probability for each row, treating the prediction as log odds."""
        return 1 / (1 + F.exp(-self.predict()))


def linear_fit(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Regress `y` on `x` per group and return `n`, `slope`, `intercept`, `r2` and `slope_stderr`."""
    residual_ss = "greatest(0, syy - try_divide(sxy, sxx) * sxy)"
    return pair_moments(df, x, y, by).selectExpr(
        *map(quoted, by),
        "n",
        f"{SLOPE} AS slope",
        f"{INTERCEPT} AS intercept",
        f"pow({CORRELATION}, 2) AS r2",
        f"if(n > 2, sqrt(try_divide({residual_ss}, (n - 2) * sxx)) * (unit_y / unit_x), NULL) AS slope_stderr",
    )


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str, min_rows: int = 1
) -> LinearModel | None:
    """Regress `target` on `features` over the complete rows, or return None if there are fewer than `min_rows`.

    Constant features get zero weight, and collinear features share their weight.
    """
    complete_df = drop_incomplete(df.select(*map(quoted, [*features, target])))
    origin = first_complete_row(complete_df)
    summary = scatter_matrix(shift_origin(complete_df, origin)).first()
    if summary.n < max(min_rows, 1):
        return None
    scatter = np.array(summary.scatter)
    if not np.isfinite(scatter).all():
        return _fit_rescaled(complete_df, features, target)
    means = np.array(summary.means) + np.array(list(origin.values()), dtype=float)
    # Standardise the features so that the `rcond` cutoff does not discard those on a much smaller scale.
    scale = np.where(summary.varies, np.sqrt(np.abs(np.diag(scatter))), np.inf)[:-1]
    solution = np.linalg.lstsq(
        scatter[:-1, :-1] / np.outer(scale, scale),
        scatter[-1, :-1] / scale,
        rcond=1e-12,
    )
    weights = solution[0] / scale
    return LinearModel(
        float(means[-1] - weights @ means[:-1]),
        dict(zip(features, weights.tolist(), strict=True)),
    )


def fit_logistic(
    df: DataFrame, feature: str, target: str, ridge: float = _LOGISTIC_RIDGE
) -> LinearModel | None:
    """Fit a logistic regression of boolean `target` on one feature. Return None unless both classes occur.

    Rows are pre-aggregated to trial and success counts per value. Each Newton step is one aggregation of those.
    """
    value = F.col(quoted(feature)).cast("double").alias("value")
    per_value = drop_incomplete(df, [feature, target]).groupBy(value)
    counts = materialize(
        per_value.agg(
            F.count("*").alias("trials"), F.count_if(target).alias("successes")
        )
    )
    trials, successes, mean, scale = counts.selectExpr(
        "sum(trials)",
        "sum(successes)",
        "sum(value * trials) / sum(trials)",
        "max(value) - min(value)",
    ).first()
    if not successes or successes == trials:
        return None
    scale = scale or 1.0
    scaled_df = counts.selectExpr(
        f"(value - {mean!r}d) / {scale!r}d AS x",
        f"trials / {trials} AS share",
        "successes / trials AS rate",
    )
    intercept, slope = _maximise_likelihood(scaled_df, ridge)
    return LinearModel(
        float(intercept - slope * mean / scale), {feature: float(slope / scale)}
    )


def _fit_rescaled(df: DataFrame, features: Sequence[str], target: str) -> LinearModel:
    """Fit least squares with max-abs scaling, for values whose squares would overflow."""
    max_abs = df.selectExpr(
        *(f"greatest(1, max(abs(double({quoted(name)}))))" for name in df.columns)
    )
    scales = dict(zip(df.columns, max_abs.first(), strict=True))
    scaled_df = df.withColumns(
        {name: F.col(quoted(name)) / scale for name, scale in scales.items()}
    )
    model = fit_least_squares(scaled_df, features, target)
    weights = {
        name: weight * (scales[target] / scales[name])
        for name, weight in model.weights.items()
    }
    return LinearModel(model.intercept * scales[target], weights)


def _maximise_likelihood(df: DataFrame, ridge: float) -> np.ndarray:
    """Minimise the log loss over (x, share, rate) rows using Newton's method with step halving."""
    weights = np.zeros(2)
    loss, gradient, hessian = _log_loss(df, weights, ridge)
    for _ in range(_MAX_NEWTON_STEPS):
        step = np.linalg.solve(hessian, gradient)
        while (
            gradient @ step >= 1e-14
            and (candidate := _log_loss(df, weights - step, ridge))[0] > loss
        ):
            step /= 2
        if gradient @ step < 1e-14:
            break
        weights -= step
        loss, gradient, hessian = candidate
    return weights


def _log_loss(
    df: DataFrame, weights: np.ndarray, ridge: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the regularised log loss, its gradient and its Hessian at the given intercept and slope."""
    intercept, slope = weights.tolist()
    predictions = df.selectExpr(
        "*", f"{intercept!r}d + {slope!r}d * x AS odds", "1 / (1 + exp(-odds)) AS p"
    )
    terms = [
        "greatest(odds, 0) + log1p(exp(-abs(odds))) - rate * odds",
        *(f"(p - rate) * pow(x, {power})" for power in range(2)),
        *(f"p * (1 - p) * pow(x, {power})" for power in range(3)),
    ]
    sums = np.array(
        predictions.selectExpr(*(f"sum(share * ({term}))" for term in terms)).first()
    )
    hessian = np.array([sums[3:5], sums[4:6]]) + ridge * np.eye(2)
    return sums[0] + ridge * weights @ weights / 2, sums[1:3] + ridge * weights, hessian
