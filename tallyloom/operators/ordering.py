"""Row numbers and running totals that avoid sorting an entire large group in a single task."""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName, as_column, quoted
from tallyloom.operators.joins import join_summary, hot_key_predicate, join_null_safe
from tallyloom.scratch import checkpoint, materialize

# `monotonically_increasing_id` stores the row counter in this many low bits, with the partition ID above them.
_ROW_BITS = 33

# Skew threshold: the largest groups above this row count bypass regular window functions.
WINDOW_ROWS = 10_000


def sort_rows(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort rows, breaking ties by partition ID so that a skewed sort key is not sent to a single task."""
    return df.orderBy(*order_by, F.spark_partition_id())


def get_first_rows(df: DataFrame, k: int, id_col: str) -> DataFrame:
    """Return the `k` rows with the lowest `id_col`, in order. `id_col` must not contain nulls.

    The cutoff is computed from that column alone, so the full scan can skip data with no matching rows.
    """
    last_id = df.select(id_col).orderBy(id_col).limit(k).agg(F.max(id_col)).scalar()
    return df.filter(F.col(id_col) <= last_id).orderBy(id_col).limit(k)


def top_k(
    df: DataFrame, k: int, order_by: Sequence[ColumnOrName], rank_col: str = "place"
) -> DataFrame:
    """Return the first `k` rows in the given order, numbered from 1. Each task emits only its local top `k`."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).cast("bigint").alias(rank_col),
        "*",
    )


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "place"
) -> DataFrame:
    """Sort all rows and add a global row number starting at 1.

    Rows are numbered within each sorted partition, then checkpointed to keep the numbers stable. Only one
    row count per partition is collected, to compute the partition offsets.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_slot", F.monotonically_increasing_id())
    )
    partition_id = f"int(shiftright(_slot, {_ROW_BITS}))"
    sizes = dict(sorted_df.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = f"array({', '.join(f'{value}L' for value in offsets)})[{partition_id}]"
    return sorted_df.selectExpr(
        f"{offset} + _slot % {2**_ROW_BITS} AS {quoted(output_col)}", "* EXCEPT (_slot)"
    )


def add_running_totals(
    df: DataFrame,
    totals: Mapping[str, ColumnOrName],
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Add a running total per group for each entry of `totals`, which maps output names to input columns.

    Rows are range-partitioned by (group, order), so a skewed group spans many tasks. Each partition computes
    local running totals, which are then offset by the group's total from preceding partitions. Tied rows
    share a partition and a total; use `add_running_sum` if there can be a large number of ties.
    """
    ranged = df.repartitionByRange(*partition_by, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    terms = {
        f"_term_{index}": as_column(column)
        for index, column in enumerate(totals.values())
    }
    term_by_output = dict(zip(totals, terms, strict=True))
    local_window = Window.partitionBy("_range", *partition_by).orderBy(*order_by)
    sums = {
        name: F.sum(term).over(local_window) for name, term in term_by_output.items()
    }
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    partial_sums = materialize(ranged.withColumns(terms).withColumns(sums))
    offsets = _compute_range_offsets(partial_sums, list(terms), partition_by)
    result = partial_sums.drop(*terms)
    if offsets is not None:
        adjusted = {
            name: add_null_safe(name, term) for name, term in term_by_output.items()
        }
        result = join_null_safe(
            result, F.broadcast(offsets), ["_range", *partition_by], "left"
        ).withColumns(adjusted)
    return result.drop("_range", *terms)


def add_running_sum(
    df: DataFrame,
    value: ColumnOrName,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    name: str,
) -> DataFrame:
    """Add the running sum of `value` per group, scaling to any number of ties.

    Rows with the same sort key share one total. Nulls are skipped, and the total is null until the first
    non-null value.
    """
    keys = [*partition_by, *order_by]

    def sum_with_preaggregation(rows: DataFrame) -> DataFrame:
        sums = rows.groupBy(*keys).agg(F.sum(value).alias("_step"))
        return join_summary(
            rows,
            add_running_totals(sums, {name: "_step"}, partition_by, order_by).drop(
                "_step"
            ),
            keys,
        )

    total = F.sum(value).over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return _apply_skew_aware_window(
        df, partition_by, {name: total}, sum_with_preaggregation
    )


def row_number(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str = "row_num",
) -> DataFrame:
    """Number each group's rows from 1. `order_by` must be unique within each group."""
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*partition_by).orderBy(*order_by))
        .cast("bigint")
    )
    return _apply_skew_aware_window(
        df,
        partition_by,
        {name: row_number},
        lambda rows: add_running_totals(rows, {name: F.lit(1)}, partition_by, order_by),
    )


def add_null_safe(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Add two partial sums, ignoring nulls. The result is null if both are null."""
    return F.coalesce(as_column(left) + as_column(right), left, right)


def _apply_skew_aware_window(
    df: DataFrame,
    partition_by: Sequence[str],
    window_cols: dict[str, Column],
    fallback: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add `window_cols` to small groups in one shuffle, using the equivalent `fallback` for hot keys."""
    if not partition_by:
        return fallback(df)
    is_hot_key = hot_key_predicate(df, partition_by, WINDOW_ROWS)
    if not is_hot_key:
        return df.withColumns(window_cols)
    return (
        df.filter(f"NOT {is_hot_key}")
        .withColumns(window_cols)
        .unionByName(fallback(df.filter(is_hot_key)))
    )


def _compute_range_offsets(
    df: DataFrame, terms: Sequence[str], partition_by: Sequence[str]
) -> DataFrame | None:
    """Return the totals from preceding ranges for each range's first group, or None if no group spans ranges.

    Groups are contiguous in the sort order, so there is at most one row per range, regardless of input size.
    """
    if df.filter("_range > 0").isEmpty():
        return None
    if partition_by:
        # Only a range's last group can continue into the next range, so skip aggregating the others.
        last_keys = (
            df.groupBy("_range")
            .agg(F.max(F.struct(*partition_by)).alias("_last"))
            .select("_last.*")
        )
        df = join_null_safe(df, F.broadcast(last_keys), partition_by, "semi")
    preceding = (
        Window.partitionBy(*partition_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals = df.groupBy("_range", *partition_by).agg(
        *(F.sum(term).alias(term) for term in terms)
    )
    offsets = subtotals.withColumns(
        {term: F.sum(term).over(preceding) for term in terms}
    )
    table = offsets.filter(F.coalesce(*terms).isNotNull()).toArrow()
    return (
        df.sparkSession.createDataFrame(table, offsets.schema)
        if table.num_rows
        else None
    )
