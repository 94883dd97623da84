"""Shard assignment by best-fit decreasing bin packing, without splitting any group across shards.

Spark computes a bounded histogram of group sizes. Bin packing on that histogram assigns runs of equal-sized
groups to shards, and each group is joined to its run by its position among the groups of the same size.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName, as_column
from tallyloom.llm.packing import best_fit_decreasing, find_min_capacity
from tallyloom.llm.positions import range_join_runs, exclusive_prefix_sum
from tallyloom.llm.rows import annotate_documents, text_bytes
from tallyloom.operators.joins import join_summary
from tallyloom.operators.ordering import number_rows
from tallyloom.scratch import materialize

# Storage overhead per document in bytes, on top of its text.
RECORD_OVERHEAD = 16

# Sizes are rounded up to this many significant bits: under 0.03% error, and at most 4,096 values per power of two.
SIZE_BITS = 13


def document_size(text: ColumnOrName) -> Column:
    """Return the text's UTF-8 byte length (0 for null) plus the record overhead."""
    return F.length(text_bytes(text)).cast("long") + RECORD_OVERHEAD


def text_group_key(text: ColumnOrName) -> Column:
    """Return a grouping key shared by identical texts. Null is treated as empty text."""
    return F.xxhash64(text_bytes(text))


def assign_shards(
    rows: DataFrame,
    group: ColumnOrName,
    size: ColumnOrName,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add a zero-based `shard` column that is the same for all rows of a group. Pass either `capacity` or `shards`.

    With `capacity`, best fit creates only as many shards as it needs, and a shard exceeds the capacity only if a
    single group does. With `shards`, a group larger than an even share gets its own shard, and every other shard
    is within one group of an even share of the remainder. Shards are empty only if they outnumber the groups.

    Nulls form a regular group, a null size counts as 0, and a group's size is at least 1. Duplicate rows are
    preserved and counted. Equal-sized groups are assigned in hash order, so the result is deterministic.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    group_key = F.xxhash64(group)
    row_sizes = rows.select(
        group_key.alias("group_key"), as_column(size).cast("long").alias("size")
    )
    group_sizes = row_sizes.groupBy("group_key").agg(
        F.greatest(F.sum("size"), F.lit(1)).alias("size")
    )
    excess_bits = f"greatest(0, length(bin(size)) - {SIZE_BITS})"
    rounded_size = f"shiftleft(shiftright(size - 1, {excess_bits}) + 1, {excess_bits})"
    groups = materialize(group_sizes.withColumn("size", F.expr(rounded_size)))

    histogram = dict(groups.groupBy("size").count().collect())
    packed_runs = best_fit_decreasing(
        histogram, capacity or find_min_capacity(histogram, shards), shards
    )
    columns = [
        pa.array([run[index] for run in packed_runs], pa.int64()) for index in range(4)
    ]
    runs = rows.sparkSession.createDataFrame(
        pa.table(columns, names=["size", "first", "length", "shard"])
    )
    assignments = range_join_runs(
        exclusive_prefix_sum(groups, F.lit(1), "size", "group_key", "position"),
        runs,
        "size",
        "position",
    )
    return annotate_documents(
        rows,
        {"group_key": group_key},
        materialize(assignments.select("group_key", F.col("shard").cast("int"))),
    )


def assign_slots(sharded: DataFrame, order_by: list[str]) -> DataFrame:
    """Add `slot`, a consecutive zero-based row number within each shard. A large shard spans many tasks.

    Rows that tie on `order_by` get adjacent slots.
    """
    packed = sharded.select(
        F.struct("*").alias("row"), "shard", F.struct(*order_by).alias("turn")
    )
    numbered = number_rows(
        packed.withColumn("origin", F.spark_partition_id()), ["shard", "turn", "origin"]
    )
    shard_offsets = materialize(
        numbered.groupBy("shard").agg(F.min("place").alias("start"))
    )
    row_with_slot = F.col("row").withField("slot", F.col("place") - F.col("start"))
    return (
        join_summary(numbered, shard_offsets, ["shard"])
        .select(row_with_slot.alias("row"))
        .select("row.*")
    )


def write_shards(
    sharded: DataFrame, path: str, order_by: Sequence[ColumnOrName] = ()
) -> None:
    """Write a new Parquet table partitioned by shard, with each file's rows sorted by `order_by`.

    A large shard is written by multiple tasks.
    """
    sorted_df = sharded.hint("rebalance", "shard").sortWithinPartitions(
        "shard", *order_by
    )
    sorted_df.write.partitionBy("shard").parquet(path)
