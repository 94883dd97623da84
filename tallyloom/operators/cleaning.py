"""Column transformations and missing value handling. Every function returns a new DataFrame."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from tallyloom.functions.columns import quoted
from tallyloom.operators.joins import join_summary, match
from tallyloom.scratch import materialize
from tallyloom.session import get_shuffle_partitions

FLOATING_TYPES = (DoubleType, FloatType)

# Approximate rows per side in each tile of the salted join between a key's null rows and their peers.
_TILE_ROWS = 512


def add_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add null columns of the given types."""
    if existing := types.keys() & df.columns:
        raise ValueError(f"Columns {sorted(existing)} exist already")
    return df.withColumns(
        {name: F.lit(None).cast(data_type) for name, data_type in types.items()}
    )


def update_columns(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Overwrite existing columns, preserving their declared types."""
    _require_columns(df, list(values))
    return df.withColumns(
        {name: value.cast(df.schema[name].dataType) for name, value in values.items()}
    )


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike `DataFrame.drop`, raise an error if a column does not exist."""
    _require_columns(df, names)
    return df.drop(*names)


def map_columns(
    df: DataFrame,
    transform: Callable[[Column], Column],
    of_type: type[DataType] | tuple[type[DataType], ...] = DataType,
) -> DataFrame:
    """Apply `transform` to every column, or to those of the given types."""
    names = [field.name for field in df.schema if isinstance(field.dataType, of_type)]
    return df.withColumns({name: transform(F.col(quoted(name))) for name in names})


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with null, NaN or infinity in any of `columns` (all columns by default)."""
    conditions = [
        (
            f"abs({quoted(name)}) < double('inf')"
            if isinstance(df.schema[name].dataType, FLOATING_TYPES)
            else f"{quoted(name)} IS NOT NULL"
        )
        for name in columns or df.columns
    ]
    return df.filter(" AND ".join(conditions))


def fill_from_peers(
    df: DataFrame, column: str, key: str, *, once: bool = False
) -> DataFrame:
    """Fill each null in `column` with the minimum value among rows with the same non-null `key`.

    Only rows where `column` is null are joined. Set `once` to materialize them if the result is read repeatedly.
    """
    is_null = F.col(column).isNull()
    # Aggregating strings requires a sort, which is faster when the grouping key starts with a hash.
    non_null_groups = df.filter(~is_null & F.col(key).isNotNull()).groupBy(
        F.xxhash64(key).alias("_hash"), key
    )
    fill_values = non_null_groups.agg(F.min(column).alias("_donor")).drop("_hash")
    filled = (
        join_summary(df.filter(is_null), fill_values, [key])
        .withColumn(column, F.col("_donor"))
        .drop("_donor")
    )
    return df.filter(~is_null).unionByName(materialize(filled) if once else filled)


def peers_of_gaps(df: DataFrame, column: str, key: str, row_id: str) -> DataFrame:
    """Pair each row whose `column` is null with every other row that has the same non-null `key`.

    Returns `key`, `row_id`, `peer_id` and `peer_value`. The output has (null rows * peers) rows per key, so it
    is for review only; `fill_from_peers` does not need it. Both sides of the join are salted in proportion to
    their row counts per key, so larger keys are spread across more tasks.
    """
    is_null = F.col(column).isNull()
    count_exprs = {"_gap": F.count_if(is_null), "_peer": F.count("*")}
    salt_counts = df.groupBy(key).agg(
        *(
            F.ceil(count / _TILE_ROWS).alias(f"{side}s")
            for side, count in count_exprs.items()
        )
    )
    rows = materialize(
        match(df.select(key, row_id, column), salt_counts.filter("_gaps > 0"), [key])
    )

    def add_salts(side: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(row_id), F.col(f"{salt_col}s")).alias(salt_col)
        return side.select(
            "*",
            salt,
            F.expr(f"explode(sequence(0L, {other_salt_col}s - 1)) AS {other_salt_col}"),
        )

    join_keys = [key, *count_exprs]
    null_rows = add_salts(rows.filter(is_null), "_gap", "_peer").select(
        *join_keys, row_id
    )
    peers = (
        add_salts(rows, "_peer", "_gap")
        .select(*join_keys, row_id, column)
        .toDF(*join_keys, "peer_id", "peer_value")
    )
    # An explicit partition count stops AQE from coalescing partitions whose output is much larger than their input.
    pairs = peers.repartition(get_shuffle_partitions(df.sparkSession), *join_keys).join(
        null_rows.hint("merge"), join_keys
    )
    return pairs.filter(F.col(row_id) != F.col("peer_id")).select(
        key, row_id, "peer_id", "peer_value"
    )


def _require_columns(df: DataFrame, names: Sequence[str]) -> None:
    if unknown := set(names) - set(df.columns):
        raise ValueError(f"No columns {sorted(unknown)} among {df.columns}")
