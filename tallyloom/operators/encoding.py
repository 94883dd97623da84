"""Dictionary encoding of column values as integer codes or ranks.

All columns of a table share one dictionary, built in a single pass over the unpivoted columns. The
dictionary is a DataFrame because a column's cardinality can be as high as its row count. A column's entries
are broadcast if their measured size is small enough. All other columns are looked up together, so the number
of shuffles does not grow with the number of columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import quoted
from tallyloom.operators.cleaning import FLOATING_TYPES
from tallyloom.operators.joins import join_summary, join_null_safe
from tallyloom.operators.ordering import add_running_totals
from tallyloom.scratch import materialize
from tallyloom.session import get_broadcast_threshold

MISSING_CODE = -1

# Estimated size of a dictionary entry, excluding its key.
_ENTRY_BYTES = 16


def encode_sorted(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Encode `columns` (default: all string columns) as zero-based codes in ascending value order."""
    if columns is None:
        columns = [name for name, data_type in df.dtypes if data_type == "string"]
    if not columns:
        return df
    values_df = unpivot_values(df, columns).distinct()
    return _encode(df, columns, values_df, value_column_names(df, columns))


def encode_first_seen(
    df: DataFrame, id_col: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Encode `columns` as zero-based codes, ordering values by the lowest `id_col` at which they occur.

    Values in `id_col` must be unique. By default all other columns are encoded.
    """
    if columns is None:
        columns = [name for name in df.columns if name != id_col]
    if not columns:
        return df
    long_df = unpivot_values(df, columns, beside=[id_col])
    values_df = long_df.groupBy("_column", *value_column_names(df, columns)).agg(
        F.min(id_col).alias("_first")
    )
    return _encode(df, columns, values_df, ["_first"])


def mean_ranks(
    df: DataFrame, output_cols: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Rank values within each group. `output_cols` maps each input column to its rank column.

    Ranks start at 1, ties get the mean of their ranks, and null and NaN values get a null rank.
    """
    dictionary_df = build_rank_dictionary(df, list(output_cols), by)
    return apply_dictionary(
        df, dictionary_df, "_through - (_count - 1) / 2", output_cols, by
    )


def build_rank_dictionary(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count `_count` and inclusive cumulative count `_through` per column, group and value."""
    value_cols = value_column_names(df, columns)
    counts_df = (
        unpivot_values(df, columns, beside=by)
        .groupBy("_column", *by, *value_cols)
        .agg(F.count("*").alias("_count"))
    )
    return add_running_totals(
        counts_df, {"_through": "_count"}, ["_column", *by], value_cols
    )


def unpivot_values(
    df: DataFrame, columns: Sequence[str], beside: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per non-null, non-NaN value, with `_column` as the source column's index in `columns`.

    To avoid casts, each value is stored in the value column for its data type; the other value columns are null.
    """
    value_cols = value_column_names(df, columns)
    stack_args = []
    for index, name in enumerate(columns):
        value_expr = quoted(name)
        if isinstance(df.schema[name].dataType, FLOATING_TYPES):
            value_expr = f"if(isnan({value_expr}), NULL, {value_expr})"
        stack_args += [
            str(index),
            *(
                value_expr if c == _value_column_name(df, name) else "NULL"
                for c in value_cols
            ),
        ]
    stack_expr = f"stack({len(columns)}, {', '.join(stack_args)}) AS (_column, {', '.join(value_cols)})"
    return df.selectExpr(*map(quoted, beside), stack_expr).filter(
        " OR ".join(f"{c} IS NOT NULL" for c in value_cols)
    )


def value_column_names(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the names of the value columns produced by `unpivot_values`."""
    return sorted({_value_column_name(df, name) for name in columns})


def apply_dictionary(
    df: DataFrame,
    dictionary_df: DataFrame,
    entry_expr: str,
    output_cols: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Look up each input column in the dictionary and write the SQL expression `entry_expr` to its output column.

    `output_cols` maps input columns to output columns. Its keys must be the columns that `dictionary_df` was
    built from, in the same order.
    """
    columns = list(output_cols)
    oversized = _find_oversized_columns(
        dictionary_df, [*by, *value_column_names(df, columns)]
    )
    result_df = df
    batched = oversized if len(oversized) > 1 else []
    if batched:
        result_df = _look_up_unpivoted(
            df,
            dictionary_df.withColumn("_entry", F.expr(entry_expr)),
            columns,
            batched,
            by,
        )
    for index, name in enumerate(columns):
        if index in batched:
            continue
        lookup_df = dictionary_df.filter(f"_column = {index}").selectExpr(
            *map(quoted, by),
            f"{_value_column_name(df, name)} AS {quoted(name)}",
            f"{entry_expr} AS _entry_{index}",
        )
        if index in oversized:
            result_df = join_summary(result_df, lookup_df, [*by, name], keys_from=df)
        else:
            result_df = join_null_safe(
                result_df, F.broadcast(lookup_df), [*by, name], "left"
            )
    temp_cols = {
        target: f"_entry_{index}" for index, target in enumerate(output_cols.values())
    }
    return result_df.withColumns(
        {target: F.col(name) for target, name in temp_cols.items()}
    ).drop(*temp_cols.values())


def _find_oversized_columns(dictionary_df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the indices of the columns whose dictionary entries exceed the session's broadcast threshold."""
    key_size_expr = " + ".join(
        f"coalesce(octet_length(string({quoted(key)})), 0)" for key in keys
    )
    sizes = (
        dictionary_df.groupBy("_column")
        .agg(F.expr(f"sum({_ENTRY_BYTES} + {key_size_expr})"))
        .collect()
    )
    return sorted(
        index
        for index, size in sizes
        if size > get_broadcast_threshold(dictionary_df.sparkSession)
    )


def _look_up_unpivoted(
    df: DataFrame,
    dictionary_df: DataFrame,
    columns: Sequence[str],
    col_indices: Sequence[int],
    by: Sequence[str],
) -> DataFrame:
    """Add `_entry_<index>` for each of `col_indices` by unpivoting non-null values, joining once and pivoting back."""
    # Materialize so that row IDs stay stable, even across task retries.
    indexed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    in_batch = F.col("_column").isin(*col_indices)
    keys = ["_column", *by, *value_column_names(df, columns)]
    long_df = unpivot_values(indexed_df, columns, beside=["_row", *by]).filter(in_batch)
    joined_df = join_summary(
        long_df,
        dictionary_df.filter(in_batch).select(*map(quoted, keys), "_entry"),
        keys,
        "inner",
    )
    entry_aggs = (
        F.expr(f"max(_entry) FILTER (WHERE _column = {index}) AS _entry_{index}")
        for index in col_indices
    )
    return indexed_df.join(
        joined_df.groupBy("_row").agg(*entry_aggs), "_row", "left"
    ).drop("_row")


def _encode(
    df: DataFrame, columns: Sequence[str], values_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    dictionary_df = add_running_totals(
        values_df, {"_place": F.lit(1)}, ["_column"], order_by
    )
    encoded_df = apply_dictionary(
        df, dictionary_df, "_place - 1", {name: name for name in columns}
    )
    return encoded_df.fillna(MISSING_CODE, [quoted(name) for name in columns])


def _value_column_name(df: DataFrame, column: str) -> str:
    type_name = df.schema[column].dataType.simpleString()
    return "_value_" + "".join(char if char.isalnum() else "_" for char in type_name)
