"""Correlation matrices in long format: one row (`col_a`, `col_b`, `corr`) per ordered pair of columns."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyloom.functions.columns import quoted
from tallyloom.functions.numbers import finite
from tallyloom.operators.cleaning import FLOATING_TYPES, drop_incomplete, map_columns
from tallyloom.operators.encoding import (
    mean_ranks,
    unpivot_values,
    apply_dictionary,
    value_column_names,
)
from tallyloom.operators.joins import union_by_name
from tallyloom.operators.kendall import binned_rank_triangle, kendall_triangle
from tallyloom.operators.moments import (
    CORRELATION,
    first_complete_row,
    pair_moments,
    scale_free_scatter,
    scatter_matrix,
    shift_origin,
)
from tallyloom.operators.ordering import add_running_totals

METHODS = ("pearson", "spearman", "kendall")


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, which can be correlated without encoding."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def correlate(
    df: DataFrame, columns: Sequence[str] | None = None, method: str = "pearson"
) -> DataFrame:
    """Compute the exact correlation matrix of `columns` (default: all numeric columns) over complete rows.

    The correlation is null if either column has fewer than two distinct values.
    """
    columns = list(columns or numeric_columns(df))
    complete_df = drop_incomplete(_alias_by_position(df, columns))
    if method == "pearson":
        return correlate_centred(
            shift_origin(complete_df, first_complete_row(complete_df)).toDF(*columns)
        )
    if method == "spearman":
        return correlate_codes(
            mean_ranks(complete_df, {name: name for name in complete_df.columns}).toDF(
                *columns
            )
        )
    if method == "kendall":
        return _mirror_triangle(kendall_triangle(complete_df), columns)
    raise ValueError(f"Unknown method {method!r}; choose from {METHODS}")


def correlate_codes(df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation matrix of encoded or ranked columns in a single pass."""
    return _correlate_from_scatter(scatter_matrix(df), df.columns)


def correlate_centred(df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation matrix for values of any scale. `df` must have no nulls or large offsets."""
    return _correlate_from_scatter(scale_free_scatter(df), df.columns)


def correlate_pairwise(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute `pearson`, `spearman` and the row count `n` per column pair, over rows where both values are finite."""
    columns = list(columns or numeric_columns(df))
    clean_df = map_columns(_alias_by_position(df, columns), finite, FLOATING_TYPES)
    ranked_df = shift_origin(
        _with_pairwise_ranks(clean_df), first_complete_row(clean_df)
    )
    pair_structs = ", ".join(
        f"struct({a} AS a, {b} AS b, {use_ranks} AS of_ranks)"
        for a, b in combinations_with_replacement(range(len(columns)), 2)
        for use_ranks in (False, True)
    )
    arrays_df = ranked_df.select(
        F.array(*clean_df.columns).alias("value"),
        F.array(*(f"_ranks{c}" for c in clean_df.columns)).alias("rank"),
    )
    pairs_df = arrays_df.selectExpr("*", f"inline(array({pair_structs}))").selectExpr(
        "a",
        "b",
        "of_ranks",
        "if(of_ranks, rank[a][b], value[a]) AS x",
        "if(of_ranks, rank[b][a], value[b]) AS y",
    )
    upper_df = pair_moments(pairs_df, "x", "y", by=["a", "b", "of_ranks"]).selectExpr(
        "a",
        "b",
        "n",
        f"if(of_ranks, NULL, {CORRELATION}) AS pearson",
        f"if(of_ranks, {CORRELATION}, NULL) AS spearman",
    )
    return _mirror_triangle(upper_df, columns).fillna(0, ["n"])


def estimate_rank_correlations(
    df: DataFrame, columns: Sequence[str] | None = None, bins: int = 200
) -> DataFrame:
    """Estimate `spearman` and `kendall` for each pair of distinct columns, with the complete row count `n`.

    Values are assigned to `bins` quantile bins instead of being ranked, which bounds the amount of data
    each task shuffles. The worst-case error is of the order of `2 / bins`.
    """
    columns = list(columns or numeric_columns(df))
    if len(columns) < 2:
        raise ValueError(f"There is no pair of columns in {columns}")
    complete_df = drop_incomplete(_alias_by_position(df, columns))
    pairs_df = _mirror_triangle(binned_rank_triangle(complete_df, bins), columns)
    return pairs_df.filter("col_a < col_b").fillna(0, ["n"])


def is_strong(threshold: float = 0.5, either_sign: bool = False) -> Column:
    """Check whether `corr` (its absolute value if `either_sign`) exceeds `threshold`. Null evaluates to false."""
    corr = F.abs("corr") if either_sign else F.col("corr")
    return F.coalesce(corr > threshold, F.lit(False))


def strong_pairs(
    pairs_df: DataFrame,
    threshold: float = 0.5,
    either_sign: bool = False,
    unique: bool = False,
) -> DataFrame:
    """Return strongly correlated pairs by ascending `corr`. `unique` drops the diagonal and symmetric duplicates."""
    strong_df = pairs_df.filter(is_strong(threshold, either_sign)).select(
        "col_a", "col_b", "corr"
    )
    return (strong_df.filter("col_a < col_b") if unique else strong_df).orderBy(
        "corr", "col_a", "col_b"
    )


def pairs_to_matrix(
    pairs_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Pivot to wide format for a heat map: one row per group and `col_a`, and one column per name in `columns`."""
    return pairs_df.groupBy(*by, "col_a").pivot("col_b", list(columns)).max("corr")


def matrix_to_pairs(matrix_df: DataFrame) -> DataFrame:
    """Unpivot a correlation matrix to long format. This is the inverse of `pairs_to_matrix`."""
    return matrix_df.unpivot("col_a", None, "col_b", "corr")


def _correlate_from_scatter(scatter_df: DataFrame, columns: list[str]) -> DataFrame:
    names = F.lit(columns)
    pairs_df = (
        scatter_df.select("*", F.posexplode(names).alias("a", "col_a"))
        .select("*", F.posexplode(names).alias("b", "col_b"))
        .selectExpr("*", "least(a, b) AS low", "greatest(a, b) AS high")
    )
    moments_df = pairs_df.selectExpr(
        "col_a",
        "col_b",
        "if(get(varies, low), scatter[low][low], 0) AS sxx",
        "if(get(varies, high), scatter[high][high], 0) AS syy",
        "get(scatter, high)[low] AS sxy",
    )
    return moments_df.selectExpr("col_a", "col_b", f"{CORRELATION} AS corr")


def _alias_by_position(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    if not columns:
        raise ValueError("There are no columns to correlate")
    return df.selectExpr(
        *(f"{quoted(name)} AS _{index}" for index, name in enumerate(columns))
    )


def _with_pairwise_ranks(df: DataFrame) -> DataFrame:
    """Add array columns where `_ranks_a[b]` is the mean rank of `_a` among rows with a non-null `_b`.

    Each value has a non-null count for every paired column, so a single sort covers all pairs.
    """
    columns = df.columns
    value_cols = value_column_names(df, df.columns)
    counts_df = (
        unpivot_values(df, columns, beside=columns)
        .groupBy("_column", *value_cols)
        .agg(*(F.expr(f"count({name}) AS _count{name}") for name in columns))
    )
    running_total_cols = {f"_through{name}": f"_count{name}" for name in columns}
    ranks_sql = ", ".join(
        f"_through{name} - (_count{name} - 1) / 2" for name in columns
    )
    dictionary_df = add_running_totals(
        counts_df, running_total_cols, ["_column"], value_cols
    )
    return apply_dictionary(
        df,
        dictionary_df,
        f"array({ranks_sql})",
        {name: f"_ranks{name}" for name in columns},
    )


def _mirror_triangle(upper_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Expand an upper triangle (indices `a` <= `b`) to all pairs of column names, with nulls for missing pairs."""
    metrics = [name for name in upper_df.columns if name not in ("a", "b")]
    num_cols = len(columns)
    names = F.lit(list(columns))
    all_pairs_df = upper_df.sparkSession.range(
        num_cols * num_cols, numPartitions=1
    ).selectExpr(f"int(id div {num_cols}) AS a", f"int(id % {num_cols}) AS b")
    symmetric_df = upper_df.selectExpr("stack(2, a, b, b, a) AS (a, b)", *metrics)
    pairs_df = (
        union_by_name([symmetric_df, all_pairs_df])
        .groupBy("a", "b")
        .agg(*(F.max(c).alias(c) for c in metrics))
    )
    return pairs_df.select(
        F.get(names, "a").alias("col_a"), F.get(names, "b").alias("col_b"), *metrics
    )
