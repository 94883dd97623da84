"""Hash-ordered row positions within arbitrarily large groups, computed with DataFrame operations only."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_summary
from tallyloom.session import get_shuffle_partitions

# Number of positions per bin in the range join between rows and runs.
_RANGE_JOIN_BIN_SIZE = 64


def hash_range_bucket(spark: SparkSession, hash_col: str) -> Column:
    """Bucket a 64-bit hash by its leading bits, into enough uniform, ordered ranges to spread a group over all tasks."""
    return F.shiftright(hash_col, 63 - get_shuffle_partitions(spark).bit_length())


def exclusive_prefix_sum(
    df: DataFrame, value: Column, group_col: str, hash_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the sum of `value` over the rows in the same group that have a smaller `hash_col`.

    The hash must be unique within its group. Each hash bucket computes a local prefix sum and adds the total of
    the preceding buckets, so a window holds at most one bucket's rows, or one row per bucket. `df` is read twice.
    """
    bucketed = df.withColumns(
        {"_lane": hash_range_bucket(df.sparkSession, hash_col), "_value": value}
    )
    bucket_totals = bucketed.groupBy(group_col, "_lane").agg(
        F.sum("_value").alias("_value")
    )

    def sum_preceding(partition_by: list[str], order_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_value").over(window) - F.col("_value")

    with_offsets = join_summary(
        bucketed,
        bucket_totals.select(
            group_col, "_lane", sum_preceding([group_col], "_lane").alias("_carry")
        ),
        [group_col, "_lane"],
    )
    return with_offsets.withColumn(
        output_col, F.col("_carry") + sum_preceding([group_col, "_lane"], hash_col)
    ).drop("_lane", "_value", "_carry")


def range_join_runs(
    df: DataFrame, runs: DataFrame, group_col: str, position_col: str
) -> DataFrame:
    """Join each row to the run in its group that contains its integer position, adding the run's other columns.

    A run covers `length` positions starting at `first`. The join key includes the binned position, so each row
    is compared with few runs and a large group is spread over many keys.
    """
    bins = F.expr(
        f"sequence(first div {_RANGE_JOIN_BIN_SIZE}, (first + length - 1) div {_RANGE_JOIN_BIN_SIZE})"
    )
    binned_runs = runs.filter("length > 0").withColumn("_stretch", F.explode(bins))
    binned_rows = df.withColumn(
        "_stretch", F.expr(f"{position_col} div {_RANGE_JOIN_BIN_SIZE}")
    )
    in_range = F.col(position_col).between(
        F.col("first"), F.col("first") + F.col("length") - 1
    )
    return (
        join_summary(binned_rows, binned_runs, [group_col, "_stretch"], "inner")
        .filter(in_range)
        .drop("_stretch", "first", "length")
    )
