"""Single-pass profiling of multiple columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import quoted
from tallyloom.functions.numbers import finite, nan_to_null, integer_percent
from tallyloom.operators.cleaning import FLOATING_TYPES, map_columns
from tallyloom.operators.sketches import sketch_quantiles


def missing_report(df: DataFrame) -> DataFrame:
    """Return each column's `data_type`, `n_missing` (null or NaN) and `missing_pct` (an integer percentage)."""
    count_sql = ", ".join(f"count({quoted(name)})" for name in df.columns)
    counts = map_columns(df, nan_to_null, FLOATING_TYPES).selectExpr(
        "count(*) AS n", f"array({count_sql}) AS present"
    )
    per_column = counts.selectExpr("n", "posexplode(present) AS (position, n_present)")
    n_missing = F.col("n") - F.col("n_present")
    return per_column.select(
        F.get(F.lit(df.columns), "position").alias("column_name"),
        F.get(F.lit([data_type for _, data_type in df.dtypes]), "position").alias(
            "data_type"
        ),
        n_missing.alias("n_missing"),
        integer_percent(n_missing, "n").alias("missing_pct"),
    )


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], accuracy: int = 5000
) -> DataFrame:
    """Return the count, min, max and approximate quartiles of each numeric column's finite values.

    Each quartile is an actual value from the column, with a rank error of at most `n / accuracy`.
    """
    values = df.select(
        *(finite(F.col(quoted(name)).cast("double")).alias(name) for name in columns)
    )
    names = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(list(columns)))
    )
    per_column = names.toDF("position", "column_name").join(
        sketch_quantiles(values, 4, accuracy), "position", "left"
    )
    return per_column.orderBy("position").selectExpr(
        "column_name",
        "coalesce(n, 0) AS n",
        "low AS min_value",
        "cuts[0] AS q1",
        "cuts[1] AS median",
        "cuts[2] AS q3",
        "high AS max_value",
    )
