"""Distributed Kendall's tau-b without pairwise row comparisons.

Each column's rank axis is range-partitioned into strips with a bounded number of rows. If two rows share a
strip on either axis of a column pair, the task processing that strip counts them. Otherwise their strip
indices alone determine their order. That case is the same problem on a much smaller weighted grid, so the
process repeats until a single strip is left.

Both operators take a numeric DataFrame without missing values. Their output identifies columns by
index, with `a` <= `b`.
"""

import math
from collections.abc import Iterator
from itertools import combinations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tallyloom.operators.concordance import (
    STRIP_SCHEMA,
    TABLE_SCHEMA,
    correlate_table,
    score_strip,
)
from tallyloom.operators.encoding import build_rank_dictionary, apply_dictionary
from tallyloom.operators.joins import union_by_name
from tallyloom.operators.moments import shift_origin
from tallyloom.operators.sketches import sketch_quantiles
from tallyloom.scratch import materialize

# Strips hold at most three times this many rows. Above 270 million input rows, strip size grows as sqrt(n).
STRIP_ROWS = 2**16


def kendall_triangle(df: DataFrame, strip_rows: int = STRIP_ROWS) -> DataFrame:
    """Compute the exact Kendall's tau-b for every column pair, returned as `corr`."""
    dictionary_df = build_rank_dictionary(df, df.columns)
    stats_df = dictionary_df.groupBy("_column").agg(
        F.sum("_count").alias("n"),
        F.expr("sum(double(_count) * (_through - _count)) AS untied"),
    )
    column_stats = sorted(stats_df.collect())
    num_rows = column_stats[0].n if column_stats else 0
    width = max(strip_rows, 4 * math.isqrt(num_rows))
    untied_counts = F.lit(
        [row.untied for row in column_stats] or [0.0] * len(df.columns)
    )
    # When a column is compared with itself, every untied pair is concordant.
    diagonal_df = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(untied_counts).alias("a", "score")
    )
    partial_scores = _iter_partial_scores(
        _to_rank_points(df, dictionary_df, width), len(df.columns), num_rows, width
    )
    scores_df = union_by_name(
        [diagonal_df.selectExpr("a", "a AS b", "score"), *partial_scores]
    )
    tau = F.try_divide(
        F.sum("score"), F.sqrt(F.get(untied_counts, "a") * F.get(untied_counts, "b"))
    )
    return scores_df.groupBy("a", "b").agg(tau.alias("corr"))


def binned_rank_triangle(df: DataFrame, bins: int) -> DataFrame:
    """Compute `n`, `spearman` and `kendall` for every pair of distinct columns after quantile binning."""
    pairs = list(combinations(range(len(df.columns)), 2))
    stack_args = ", ".join(f"{a}, {b}, int(bin_{a}), int(bin_{b})" for a, b in pairs)
    return (
        _add_quantile_bins(df, bins)
        .selectExpr(f"stack({len(pairs)}, {stack_args}) AS (a, b, x, y)")
        .groupBy("a", "b", "x", "y")
        .agg(F.count("*").alias("weight"))
        # Each contingency table has at most (2 * bins + 1) ** 2 cells, regardless of the row count.
        .groupBy("a", "b")
        .applyInArrow(correlate_table, TABLE_SCHEMA)
    )


def _to_rank_points(df: DataFrame, dictionary_df: DataFrame, width: int) -> DataFrame:
    """Convert each row to a `point` of integer midranks, with `fills` flagging values that span an entire strip."""
    midrank = "(_through - 1 - _count div 2)"
    strip_start = f"({midrank} - {midrank} % {width})"
    spans_strip = (
        f"_through - _count <= {strip_start} AND _through >= {strip_start} + {width}"
    )
    entry_expr = f"struct({midrank} AS middle, {spans_strip} AS fills)"
    return apply_dictionary(
        df, dictionary_df, entry_expr, {name: name for name in df.columns}
    ).selectExpr(
        "0 AS layout",
        f"array({', '.join(f'{name}.middle' for name in df.columns)}) AS point",
        f"array({', '.join(f'{name}.fills' for name in df.columns)}) AS fills",
        "1L AS weight",
    )


def _iter_partial_scores(
    points_df: DataFrame, num_cols: int, grid_size: int, strip_rows: int
) -> Iterator[DataFrame]:
    """Yield partial scores (`a`, `b`, `score`) from successively coarser grids. Coordinates start below `grid_size`."""
    layouts = [tuple(range(num_cols))]
    width = strip_rows
    while grid_size > width and num_cols > 1:
        points_df = materialize(points_df)
        yield _score_strips(points_df, layouts, width)
        points_df = _coarsen(points_df, len(layouts[0]), width)
        layouts = list(combinations(range(num_cols), 2))
        grid_size = math.ceil(grid_size / width)
        width = max(2, strip_rows // grid_size)
    yield _score_strips(points_df, layouts, width)


def _score_strips(
    points_df: DataFrame, layouts: list[tuple[int, ...]], width: int
) -> DataFrame:
    # A strip spanned by one value contains only ties. Skipping it keeps frequent values from skewing tasks.
    strips_df = (
        points_df.selectExpr("*", "posexplode(point) AS (axis, position)")
        .filter("NOT fills[axis]")
        .selectExpr(
            f"position div {width} AS strip", "axis", "layout", "point", "weight"
        )
    )
    return strips_df.groupBy("strip", "axis", "layout").applyInArrow(
        lambda strip: score_strip(strip, layouts, width), STRIP_SCHEMA
    )


def _coarsen(points_df: DataFrame, num_dims: int, width: int) -> DataFrame:
    """For every pair of axes, sum the weights per grid cell (the intersection of two strips)."""
    cell_structs = ", ".join(
        f"struct(layout + {offset} AS layout, point[{a}] div {width} AS x, point[{b}] div {width} AS y)"
        for offset, (a, b) in enumerate(combinations(range(num_dims), 2))
    )
    grouped = points_df.selectExpr(f"inline(array({cell_structs}))", "weight").groupBy(
        "layout", "x", "y"
    )
    return grouped.agg(F.sum("weight").alias("weight")).selectExpr(
        "layout", "array(x, y) AS point", "array(false, false) AS fills", "weight"
    )


def _add_quantile_bins(df: DataFrame, bins: int) -> DataFrame:
    """Add `bin_0`, `bin_1`, ..., with one bin per approximate quantile and one per interval between quantiles.

    A frequent value therefore gets its own bin, which preserves its ties exactly.
    """
    quantiles = {
        row.position: [row.low, *row.cuts]
        for row in sketch_quantiles(df, bins, 10 * bins).collect()
    }
    edges_by_col = {
        name: quantiles.get(index, [0]) for index, name in enumerate(df.columns)
    }
    # Centre on the median so that large integers stay distinct when cast to double.
    origin = {
        name: (
            min(int(edges[len(edges) // 2]), 2**63 - 1)
            if isinstance(df.schema[name].dataType, LongType)
            else 0
        )
        for name, edges in edges_by_col.items()
    }
    splits = []
    for name, edges in edges_by_col.items():
        left_edges = {float(edge - origin[name]) + 0.0 for edge in edges}
        splits.append(
            sorted(
                {
                    -math.inf,
                    *left_edges,
                    *(math.nextafter(x, math.inf) for x in left_edges),
                    math.inf,
                }
            )
        )
    output_cols = [f"bin_{axis}" for axis in range(len(df.columns))]
    # Adding 0 normalises -0.0 to 0.0; Bucketizer's binary search would otherwise order it below 0.0.
    shifted_df = shift_origin(df, origin).selectExpr(
        *(f"{name} + 0d AS {name}" for name in df.columns)
    )
    return Bucketizer(
        splitsArray=splits, inputCols=df.columns, outputCols=output_cols
    ).transform(shifted_df)
