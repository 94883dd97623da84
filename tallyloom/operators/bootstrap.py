"""Bootstrap confidence bands for a least-squares regression line.

Each resample draws as many rows as the input has, with replacement. Rows are partitioned into blocks of bounded
size, each block computes its share of every resample, and only the moments of the sampled rows go downstream.
"""

from statistics import median_low

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import quoted
from tallyloom.operators.cleaning import drop_incomplete
from tallyloom.operators.moments import shift_origin
from tallyloom.operators.ordering import number_rows
from tallyloom.operators.resampling import BLOCK_SCHEMA, resample_block

BLOCK_ROWS = 16_384

_BAND_SCHEMA = (
    "point_no bigint, x double, fitted double, band_low double, band_high double"
)

# Resample 0 includes every row exactly once, so it gives the fit for the full dataset.
_IS_ORIGINAL_SAMPLE = "resample = 0"


def bootstrap_band(
    df: DataFrame,
    x: str,
    y: str,
    row_id: str,
    points: int = 100,
    resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the `fitted` line and its band (`band_low`, `band_high`) at `points` evenly spaced values of `x`.

    Sampling depends on the order of the unique `row_id` and on the parameters, not on the input partitioning.
    The result is empty if `x` is constant.
    """
    pairs = (
        drop_incomplete(df, [x, y])
        .select(*map(quoted, (row_id, x, y)))
        .toDF("row_id", "x", "y")
    )
    numbered = number_rows(pairs, ["row_id"]).drop("row_id")
    first_rows_sql = "collect_list(struct(x, y)) FILTER (WHERE place <= 101)"
    n, min_x, max_x, first_rows = numbered.selectExpr(
        "count(*)", "min(x)", "max(x)", first_rows_sql
    ).first()
    if min_x == max_x:
        return (
            df.sparkSession.createDataFrame([], _BAND_SCHEMA)
            .limit(0)
            .withColumnRenamed("x", x)
        )

    # Centre the data on a typical point to avoid losing precision when values share a large offset.
    origin = {name: median_low(row[name] for row in first_rows) for name in ("x", "y")}
    blocks = (
        shift_origin(numbered, origin)
        .withColumn("block", F.expr(f"(place - 1) div {block_rows}"))
        .groupBy("block")
    )
    fits = _fit_resamples(
        blocks.applyInArrow(
            lambda rows: resample_block(rows, block_rows, n, resamples, seed),
            BLOCK_SCHEMA,
        )
    )
    grid = fits.select(
        "*", F.explode(F.expr(f"sequence(0L, {points - 1})")).alias("point_no")
    )
    fraction = F.col("point_no") / max(points - 1, 1)
    offset = (1 - fraction) * float(min_x - origin["x"]) + fraction * float(
        max_x - origin["x"]
    )
    y_pred = F.col("dy") + F.col("slope") * (offset - F.col("dx")) + float(origin["y"])
    predictions = grid.withColumns(
        {"x": (1 - fraction) * float(min_x) + fraction * float(max_x), "height": y_pred}
    )
    return _percentile_band(predictions, confidence).withColumnRenamed("x", x)


def _fit_resamples(block_moments: DataFrame) -> DataFrame:
    """Fit a line to each resample from its per-block moments, returning its `slope` and centroid (`dx`, `dy`)."""
    sxx, sxy = (
        f"sum(sx{axis}) + if(count(*) > 1, sum(n * dx * d{axis}) - sum(n * dx) * sum(n * d{axis}) / sum(n), 0)"
        for axis in "xy"
    )
    fits = block_moments.groupBy("resample").agg(
        F.expr(f"if(min(min_x) < max(max_x), try_divide({sxy}, {sxx}), NULL) AS slope"),
        F.expr("sum(n * dx) / sum(n) AS dx"),
        F.expr("sum(n * dy) / sum(n) AS dy"),
    )
    return fits.filter("slope IS NOT NULL")


def _percentile_band(predictions: DataFrame, confidence: float) -> DataFrame:
    """Compute the percentile interval at each grid point. Each point has only one prediction per resample."""
    tail = (1 - confidence) / 2
    band = predictions.groupBy("point_no", "x").agg(
        F.expr(f"max(height) FILTER (WHERE {_IS_ORIGINAL_SAMPLE}) AS fitted"),
        F.expr(
            f"percentile(height, array({tail}d, {1 - tail}d)) FILTER (WHERE NOT {_IS_ORIGINAL_SAMPLE}) AS band"
        ),
    )
    return band.selectExpr(
        "point_no", "x", "fitted", "band[0] AS band_low", "band[1] AS band_high"
    )
