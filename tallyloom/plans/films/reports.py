"""Reports on the cleaned film data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import sum_as_long
from tallyloom.operators.correlation import (
    correlate,
    correlate_centred,
    correlate_codes,
    is_strong,
)
from tallyloom.operators.encoding import encode_first_seen, encode_sorted, mean_ranks
from tallyloom.operators.moments import (
    CORRELATION,
    first_complete_row,
    pair_moments,
    shift_origin,
)
from tallyloom.operators.ordering import number_rows, top_k
from tallyloom.operators.quantiles import find_outliers
from tallyloom.operators.regression import INTERCEPT, SLOPE, linear_fit
from tallyloom.plans.films.cleaning import ROW_ID

DEFAULT_TOP_K = 15


def rank_by_gross(films: DataFrame) -> DataFrame:
    """Rank all films by descending gross, adding the rank as `place`."""
    return number_rows(films, [F.desc("gross"), ROW_ID])


def gross_outliers(films: DataFrame, box_stats: DataFrame | None = None) -> DataFrame:
    """Return films whose gross is outside the box-plot fences. Pass `box_stats` to reuse precomputed quartiles."""
    return find_outliers(films, "gross", boxes=box_stats).select(
        ROW_ID, "title", "company", "gross", "side"
    )


def budget_fit(films: DataFrame) -> DataFrame:
    """Fit a least-squares regression of budget on gross."""
    return linear_fit(films, x="gross", y="budget")


def genre_fit(films: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlations and the least-squares fit of budget on gross per genre."""
    rank_columns = {"gross": "gross_rank", "budget": "budget_rank"}
    # Twice a mean rank is an integer, so ranks and amounts can be stacked as bigint. A double would round the amounts.
    stack_expr = "stack(2, false, gross, budget, true, bigint(2 * gross_rank), bigint(2 * budget_rank)) AS (of_ranks, x, y)"
    points = mean_ranks(
        films.select("genre", *rank_columns), rank_columns, by=["genre"]
    ).selectExpr("genre", stack_expr)
    agg_exprs = [
        "max(n) AS n",
        f"max({CORRELATION}) FILTER (WHERE NOT of_ranks) AS pearson",
        f"max({CORRELATION}) FILTER (WHERE of_ranks) AS spearman",
        f"max({SLOPE}) FILTER (WHERE NOT of_ranks) AS slope",
        f"max({INTERCEPT}) FILTER (WHERE NOT of_ranks) AS intercept",
    ]
    return (
        pair_moments(points, "x", "y", by=["genre", "of_ranks"])
        .groupBy("genre")
        .agg(*map(F.expr, agg_exprs))
    )


def numeric_correlations(films: DataFrame, method: str) -> DataFrame:
    """Compute the correlation matrix of the numeric features."""
    return correlate(films.drop(ROW_ID), method=method)


def encoded_correlations(films: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Compute the Pearson matrix of all features and flag strong positive correlations.

    String columns are label-encoded in sorted order.
    """
    features = films.drop(ROW_ID)
    numeric_features = features.select(
        *(name for name, data_type in features.dtypes if data_type != "string")
    )
    pairs = correlate_centred(
        shift_origin(encode_sorted(features), first_complete_row(numeric_features))
    )
    return pairs.withColumn("is_strong", is_strong(threshold))


def factorized_correlations(films: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Compute the Pearson matrix of all features and flag strong correlations of either sign.

    Every feature is label-encoded in order of first appearance.
    """
    pairs = correlate_codes(encode_first_seen(films, ROW_ID).drop(ROW_ID))
    return pairs.withColumn("is_strong", is_strong(threshold, either_sign=True))


def filter_strong_pairs(matrix: DataFrame) -> DataFrame:
    """Return the pairs flagged `is_strong`, sorted by ascending correlation."""
    return (
        matrix.filter("is_strong").drop("is_strong").orderBy("corr", "col_a", "col_b")
    )


def company_year_gross(films: DataFrame) -> DataFrame:
    """Sum gross by company and catalogue year."""
    return _total_gross(films, "company", "film_year")


def top_companies(films: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` companies by total gross."""
    return _top_k_by_gross(_total_gross(films, "company"), k)


def top_company_years(films: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` (company, year) pairs by total gross."""
    return _top_k_by_gross(company_year_gross(films), k)


def _total_gross(films: DataFrame, *by: str) -> DataFrame:
    return films.groupBy(*by).agg(sum_as_long("gross").alias("gross"))


def _top_k_by_gross(totals: DataFrame, k: int) -> DataFrame:
    *group_columns, gross_column = totals.columns
    return top_k(totals, k, [F.desc(name) for name in (gross_column, *group_columns)])
