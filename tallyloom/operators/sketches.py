"""Approximate quantiles from sketches, merged in two stages to scale to any number of scan tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import quoted

# Per-task sketches are merged into this many salt buckets. Each bucket emits `accuracy` points per column.
NUM_SALT_BUCKETS = 256


def sketch_quantiles(df: DataFrame, parts: int, accuracy: int) -> DataFrame:
    """Return `position`, `n`, `low`, `high` and quantile `cuts` for each numeric column with a non-null value.

    Values are cast to double, and nulls are skipped. The `parts` - 1 cuts split a column into equal-frequency
    bins. Each is an actual value with a rank error of at most `n / accuracy`: half from a salt bucket's sketch,
    and half from approximating the bucket by evenly spaced quantiles.
    """
    # Spark constant-folds this string into one array, which is much faster to plan than thousands of literals.
    levels = ",".join(f"{(step + 0.5) / accuracy:.9g}" for step in range(accuracy))
    summaries = ", ".join(
        f"struct(count({value}) AS n, min({value}) AS low, max({value}) AS high, "
        f"approx_percentile({value}, cast(split('{levels}', ',') AS array<double>), {2 * accuracy}) AS points)"
        for value in (f"double({quoted(name)})" for name in df.columns)
    )
    salted_df = df.withColumn("_lane", F.spark_partition_id() % NUM_SALT_BUCKETS)
    sketches = salted_df.groupBy("_lane").agg(
        F.expr(f"array({summaries}) AS summaries")
    )
    points = sketches.selectExpr("posexplode(summaries) AS (position, s)").selectExpr(
        "position",
        "cast(s.n AS decimal(19, 0)) AS weight",
        "s.low",
        "s.high",
        "explode(s.points) AS value",
    )
    cumulative_weights = points.selectExpr(
        "*",
        "sum(weight) OVER (PARTITION BY position ORDER BY value ROWS UNBOUNDED PRECEDING) AS through",
        "sum(weight) OVER (PARTITION BY position) AS total",
    )
    # Emit a point as a cut once for each quantile boundary that its weight spans.
    n_boundaries = (
        f"int(through * {parts} div total - (through - weight) * {parts} div total)"
    )
    cuts = f"sort_array(flatten(collect_list(array_repeat(value, nullif({n_boundaries}, 0)))))"
    return cumulative_weights.groupBy("position").agg(
        F.expr(f"max(total) div {accuracy} AS n"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.expr(f"slice({cuts}, 1, {parts - 1}) AS cuts"),
    )
