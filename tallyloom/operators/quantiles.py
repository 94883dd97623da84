"""Exact quantiles and box plot statistics.

Spark's built-in `percentile` holds all distinct values of a group in one task's memory. These operators
look up ranks in a distributed cumulative count instead, so they scale to groups of any size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.cleaning import drop_incomplete
from tallyloom.operators.joins import join_summary
from tallyloom.operators.ordering import add_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Tukey's fences lie this many interquartile ranges below Q1 and above Q3.
FENCE_DISTANCE = 1.5

_LOW_FENCE = f"q1 - {FENCE_DISTANCE}d * (q3 - q1)"
_HIGH_FENCE = f"q3 + {FENCE_DISTANCE}d * (q3 - q1)"


def exact_quantiles(
    df: DataFrame,
    column: str,
    levels: Mapping[str, float] = QUARTILES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each group's finite value count `n` and the named quantiles, using linear interpolation."""
    return _quantiles(_cumulative_counts(df, column, by), levels, by)


def box_stats(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's `n`, quartiles, whiskers (min and max within the fences) and `n_outliers`."""
    distribution = _cumulative_counts(df, column, by)
    within_fences = f"_value BETWEEN {_LOW_FENCE} AND {_HIGH_FENCE}"
    agg_exprs = [
        "coalesce(sum(_count), 0) AS n",
        *(f"max({name}) AS {name}" for name in QUARTILES),
        f"min(if({within_fences}, _value, NULL)) AS whisker_low",
        f"max(if({within_fences}, _value, NULL)) AS whisker_high",
        f"coalesce(sum(if({within_fences}, 0, _count)), 0) AS n_outliers",
    ]
    with_quartiles = join_summary(
        distribution, _quantiles(distribution, QUARTILES, by), by
    )
    return with_quartiles.groupBy(*by).agg(*map(F.expr, agg_exprs))


def find_outliers(
    df: DataFrame, column: str, by: Sequence[str] = (), boxes: DataFrame | None = None
) -> DataFrame:
    """Return the rows strictly outside their group's Tukey fences, with `side` set to 'low' or 'high'.

    Pass an existing `box_stats` result as `boxes` to reuse its quartiles.
    """
    if boxes is None:
        boxes = exact_quantiles(df, column, by=by)
    fences = boxes.select(
        *by, F.expr(f"{_LOW_FENCE} AS _low"), F.expr(f"{_HIGH_FENCE} AS _high")
    )
    value = F.col(column)
    side = F.when(value < F.col("_low"), "low").when(value > F.col("_high"), "high")
    with_fences = join_summary(drop_incomplete(df, [column]), fences, by)
    return (
        with_fences.withColumn("side", side)
        .filter("side IS NOT NULL")
        .drop("_low", "_high")
    )


def _cumulative_counts(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return each group's distinct values with their counts and inclusive cumulative counts."""
    grouped = drop_incomplete(df, [column]).groupBy(*by, F.col(column).alias("_value"))
    return add_running_totals(
        grouped.agg(F.count("*").alias("_count")),
        {"_through": "_count"},
        by,
        ["_value"],
    )


def _quantiles(
    distribution: DataFrame, levels: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    if not all(0 <= level <= 1 for level in levels.values()):
        raise ValueError(f"Quantile levels lie between 0 and 1, unlike {dict(levels)}")
    sizes = distribution.groupBy(*by).agg(F.max("_through").alias("_size"))
    quantiles = [
        F.expr(_interpolated_quantile_sql(level)).alias(name)
        for name, level in levels.items()
    ]
    return (
        join_summary(distribution, sizes, by)
        .groupBy(*by)
        .agg(F.expr("coalesce(max(_size), 0) AS n"), *quantiles)
    )


def _interpolated_quantile_sql(level: float) -> str:
    """Build the quantile SQL. The value at zero-based rank r is the smallest with a cumulative count above r."""
    rank = f"(_size - 1) * {float(level)!r}d"
    lower = f"double(min(if(_through > floor({rank}), _value, NULL)))"
    upper = f"double(min(if(_through > ceil({rank}), _value, NULL)))"
    return f"{lower} + ({upper} - {lower}) * max({rank} % 1)"
