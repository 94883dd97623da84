"""Means and sums of squared deviations, used to compute correlations and least-squares fits."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import quoted
from tallyloom.operators.cleaning import drop_incomplete
from tallyloom.operators.joins import join_summary
from tallyloom.scratch import checkpoint

# Pearson correlation from the output of `pair_moments`, clamped to [-1, 1] to guard against rounding error.
CORRELATION = (
    "CASE WHEN sxx > 0 AND syy > 0 AND sxx + syy < double('inf') "
    "THEN greatest(-1, least(1, sxy / sxx * sqrt(sxx / syy))) END"
)

# Sums of squared deviations outside this range have overflowed or lost precision to underflow.
_SAFE_SQUARES_RANGE = "BETWEEN 1e-140 AND 1e140"


def pair_moments(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the moments of `x` and `y` per group, over rows where both are finite.

    Returns `n`, `mean_x`, `mean_y`, and the centred sums of squares and cross-products `sxx`, `syy` and `sxy`.
    The sums are in units of `unit_x` and `unit_y`, and are exactly 0 for a constant column.

    One pass is usually enough. If any group loses precision to a large offset, or its squares overflow or
    underflow a double, a second pass recomputes the moments with min-max scaling per group.
    """
    points_df = drop_incomplete(df, [x, y]).selectExpr(
        *map(quoted, by), f"{quoted(x)} AS _x", f"{quoted(y)} AS _y"
    )
    unscaled_df = points_df.selectExpr(
        "*", "0 AS origin_x", "0 AS origin_y", "1d AS unit_x", "1d AS unit_y"
    )
    first_pass_df = checkpoint(_moments(unscaled_df, by))
    stability_check = (
        "(min_{0} = max_{0} OR s{0}{0} {1} AND abs(mean_{0}) < 1e5 * sqrt(s{0}{0} / n))"
    )
    if first_pass_df.filter(
        " OR ".join(
            "NOT " + stability_check.format(a, _SAFE_SQUARES_RANGE) for a in "xy"
        )
    ).isEmpty():
        return first_pass_df
    origins = (f"min_{a} AS origin_{a}" for a in "xy")
    scales = (
        f"coalesce(nullif(least({_difference(f'max_{a}', f'min_{a}')}, 1e308), 0), 1) AS unit_{a}"
        for a in "xy"
    )
    return _moments(
        join_summary(
            points_df, first_pass_df.selectExpr(*map(quoted, by), *origins, *scales), by
        ),
        by,
    )


def _moments(points_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the moments of `_x` and `_y`, shifted and scaled by each row's `origin_*` and `unit_*` columns."""
    scaled_exprs, agg_exprs = [], ["count(*) AS n"]
    for a in "xy":
        # Divide before subtracting when the subtraction itself could overflow.
        fallback = f"_{a} / unit_{a} - origin_{a} / unit_{a}"
        scaled_exprs.append(
            f"if(unit_{a} < 1e308, {_difference(f'_{a}', f'origin_{a}')} / unit_{a}, {fallback}) AS _d{a}"
        )
        agg_exprs += [
            f"min(_{a}) AS min_{a}",
            f"max(_{a}) AS max_{a}",
            f"max(unit_{a}) AS unit_{a}",
            f"max(origin_{a}) + max(unit_{a}) * avg(_d{a}) AS mean_{a}",
            f"if(min(_{a}) < max(_{a}), var_pop(_d{a}) * count(*), 0) AS s{a}{a}",
        ]
    agg_exprs.append(
        "if(min(_x) < max(_x) AND min(_y) < max(_y), covar_pop(_dx, _dy) * count(*), 0) AS sxy"
    )
    return (
        points_df.selectExpr("*", *scaled_exprs)
        .groupBy(*by)
        .agg(*map(F.expr, agg_exprs))
    )


def scale_free_scatter(df: DataFrame) -> DataFrame:
    """Compute `scatter_matrix`, applying max-abs scaling if the squares overflow or underflow a double."""
    scatter_df = checkpoint(scatter_matrix(df))
    in_safe_range = f"forall(transform(varies, (v, i) -> NOT v OR scatter[i][i] {_SAFE_SQUARES_RANGE}), fit -> fit)"
    if scatter_df.selectExpr(in_safe_range).first()[0]:
        return scatter_df
    max_abs = df.selectExpr(
        *(f"max(abs(double({quoted(name)})))" for name in df.columns)
    ).first()
    scaled_cols = (
        F.col(quoted(name)) / (scale or 1.0)
        for name, scale in zip(df.columns, max_abs, strict=True)
    )
    return scatter_matrix(df.select(*scaled_cols))


def scatter_matrix(df: DataFrame) -> DataFrame:
    """Aggregate a numeric DataFrame without nulls into one row of statistics, with arrays in column order.

    The row holds `n`, `means`, `varies` (whether a column is non-constant) and `scatter`, the matrix of centred
    sums of squares and cross-products. The arrays are empty if `df` is empty. Plain sums are much cheaper
    than a `covar_pop` per pair, but require values centred near zero; see `shift_origin`.
    """
    names = [f"_{index}" for index in range(len(df.columns))]
    doubles_df = df.toDF(*names).selectExpr(
        *(f"double({name}) AS {name}" for name in names)
    )
    agg_exprs = [
        "count(*) AS n",
        "sum(value) AS total",
        "min(value) < max(value) AS varies",
        f"array({', '.join(f'sum(value * {name})' for name in names)}) AS products",
    ]
    # Grouping by column keeps the generated code small; one aggregate per pair would be too large to compile.
    long_df = doubles_df.selectExpr(
        "*", f"posexplode(array({', '.join(names)})) AS (position, value)"
    )
    stats_df = long_df.groupBy("position").agg(*map(F.expr, agg_exprs))
    return stats_df.selectExpr(
        "sort_array(collect_list(struct(*))) AS sums"
    ).selectExpr(
        "coalesce(get(sums.n, 0), 0) AS n",
        "transform(sums, a -> a.total / a.n) AS means",
        "sums.varies AS varies",
        "transform(sums, a -> transform(sums, b -> a.products[b.position] - a.total * b.total / a.n)) AS scatter",
    )


def first_complete_row(df: DataFrame) -> dict[str, float]:
    """Return an arbitrary row without missing values as the origin for `shift_origin`, or zeros if none exists."""
    row = drop_incomplete(df).first()
    return row.asDict() if row else dict.fromkeys(df.columns, 0)


def shift_origin(df: DataFrame, origin: Mapping[str, float]) -> DataFrame:
    """Subtract each offset in `origin` from its column and cast the result to double.

    This preserves deviations while avoiding precision loss from a large common offset. Integers are
    subtracted before they are cast.
    """
    shifted_cols = {}
    for name, offset in origin.items():
        column = quoted(name)
        literal = f"CAST('{offset}' AS {df.schema[name].dataType.simpleString()})"
        shifted_cols[name] = F.expr(_difference(column, literal))
    return df.withColumns(shifted_cols)


def _difference(value: str, origin: str) -> str:
    return f"coalesce(try_subtract({value}, {origin}), double({value}) - {origin})"
