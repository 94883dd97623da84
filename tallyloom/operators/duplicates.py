"""Duplicate detection and removal. Comparisons are null-safe, and values in `id_col` must be unique."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import quoted
from tallyloom.operators.joins import join_summary
from tallyloom.operators.ordering import row_number
from tallyloom.scratch import checkpoint, materialize


def get_first_id_per_key(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return one row per key with its minimum `id_col` and its row count, `n_entries`."""
    return df.groupBy(*map(quoted, keys)).agg(
        F.min(id_col).alias(id_col), F.count("*").alias("n_entries")
    )


def deduplicate_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate on all columns except `id_col`, keeping the row with the lowest ID."""
    keys = [name for name in df.columns if name != id_col]
    return get_first_id_per_key(df, keys, id_col).select(*map(quoted, df.columns))


def mark_duplicates(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Add `is_duplicate` (false only on each key's first row) and the row count `n_entries` (set only on that row).

    Only duplicated keys, which are usually few, are joined back.
    """
    dupes_df = materialize(
        get_first_id_per_key(df, keys, id_col)
        .filter("n_entries > 1")
        .withColumnRenamed(id_col, "_first")
    )
    is_duplicate = F.coalesce(F.col(id_col) != F.col("_first"), F.lit(False))
    new_cols = {
        "n_entries": F.when(~is_duplicate, F.coalesce("n_entries", F.lit(1))),
        "is_duplicate": is_duplicate,
    }
    return join_summary(df, dupes_df, keys).withColumns(new_cols).drop("_first")


def find_duplicates(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return all rows except the first for each key, with `row_num` as the row number within the key.

    Only key hashes are counted. Rows with a repeated hash, usually few, are then compared on the actual keys.
    """
    hashed_df = df.withColumn("_hash", F.xxhash64(*map(quoted, keys)))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("_hash").count().filter("count > 1").drop("count")
    )
    candidates_df = checkpoint(
        join_summary(hashed_df, duplicate_hashes_df, ["_hash"], "semi").drop("_hash")
    )
    return row_number(candidates_df, keys, [id_col]).filter("row_num > 1")
