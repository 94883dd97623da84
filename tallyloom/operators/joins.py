"""Join and key-matching utilities for skewed data."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import quoted
from tallyloom.session import (
    get_broadcast_threshold,
    get_shuffle_partitions,
    is_skew_join_enabled,
)

# Treat at most this many of the most frequent keys as hot; any other key has under 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 2000

# In a salted join, a key with more than HOT_ROWS rows is spread over SALT_BUCKETS tasks.
HOT_ROWS = 1_000_000
SALT_BUCKETS = 1024


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
    always_count: bool = False,
) -> DataFrame:
    """Join `df` to `summary_df`, which has few rows per key, using null-safe equality.

    Skew in `df` is handled by adaptive query execution (AQE) if the session enables it, and otherwise by
    counting the keys and salting the hot ones. Pass `keys_from` to count keys on a cheaper DataFrame.
    AQE detects skew by compressed size, so set `always_count` if a key's rows may be nearly identical.
    Spark broadcasts `summary_df` only if it turns out to be small.

    If `keys` is empty, `summary_df` must have a single row, whose columns are added to every row of `df`.
    """
    if not keys:
        scalar_subquery = summary_df.select(F.struct("*")).scalar()
        return (
            df.withColumn("_summary", scalar_subquery)
            .select("*", "_summary.*")
            .drop("_summary")
        )
    if is_skew_join_enabled(df.sparkSession) and not always_count:
        return join_null_safe(df, summary_df, keys, how)
    # Hot keys are identified by hash, and hashes match across both sides only if the key types do.
    types_match = all(
        df.schema[key].dataType == summary_df.schema[key].dataType for key in keys
    )
    is_hot = types_match and hot_key_predicate(
        df if keys_from is None else keys_from, keys, HOT_ROWS
    )
    if not is_hot:
        return join_null_safe(df, summary_df, keys, how)
    # Salting by input partition ID spreads even identical rows and is deterministic across task retries.
    salted_df = df.selectExpr(
        "*", f"if({is_hot}, spark_partition_id() % {SALT_BUCKETS}, 0) AS _piece"
    )
    replicated_df = summary_df.selectExpr(
        "*", f"explode(sequence(0, if({is_hot}, {SALT_BUCKETS - 1}, 0))) AS _piece"
    )
    return join_null_safe(salted_df, replicated_df, [*keys, "_piece"], how).drop(
        "_piece"
    )


def match(df: DataFrame, summary_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join using `join_summary`, excluding rows with a null join key."""
    keys_not_null = " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
    return join_summary(
        df.filter(keys_not_null), summary_df.filter(keys_not_null), keys, "inner"
    )


def with_hash_join_hint(df: DataFrame) -> DataFrame:
    """Make `df`, which has one row per key, the build side of a hash join to avoid sorting the other side.

    Spark still broadcasts it if its estimated size is small. Otherwise each task holds only one partition of it.
    """
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df
        if estimated_bytes <= get_broadcast_threshold(df.sparkSession)
        else df.hint("shuffle_hash")
    )


def repartition_with_id(df: DataFrame, key: str) -> DataFrame:
    """Repartition `df` by `key` and add each row's partition ID as `lane`.

    Joins and windows whose keys include `lane` reuse this partitioning; after a plain `repartition`, a join on
    additional keys would shuffle again. All rows for a key go to one task, so exclude hot keys first.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return df.withColumn(
        "lane", F.pmod(F.hash(quoted(key)), num_partitions)
    ).repartitionById(num_partitions, "lane")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns.

    This also forces a separate shuffle on each side. A plain join would reuse the partitioning of an
    aggregate upstream of `right`, which prevents AQE from splitting skewed partitions.
    """
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(aliases), F.expr(join_condition), how
    ).drop(*aliases.values())


def hot_key_predicate(df: DataFrame, keys: Sequence[str], min_rows: int) -> str | None:
    """Return a SQL predicate matching the most frequent keys with over `min_rows` rows, or None if there are none.

    Callers use it to choose between two exact methods, so it never affects results.
    """
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    counts_df = df.groupBy(F.expr(key_hash)).count().filter(f"count > {min_rows}")
    hashes = [
        f"{value}L"
        for value, _ in counts_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    ]
    return f"{key_hash} IN ({', '.join(hashes)})" if hashes else None


def count_keys_by_table(
    tables: Mapping[str, DataFrame], keys: Sequence[str], daily: str | None = None
) -> DataFrame:
    """Return one row per key found in any table, including null keys, with a count column named after each table.

    This replaces any number of semi and anti joins with one shuffle, and partial aggregation reduces a hot
    key to a single row per task before that shuffle.

    In a daily time series nearly every key is unique, so partial aggregation does not help. Pass the
    timestamp_ntz key column as `daily` to shuffle each week's counts as one row. The result is the same.
    """
    key_cols = [quoted(key) for key in keys]
    tagged_df = union_by_name(
        df.selectExpr(*key_cols, f"{tag} AS _table")
        for tag, df in enumerate(tables.values())
    )
    # With a time zone, subtracting days and adding them back may not return the original timestamp.
    if daily and dict(tagged_df.dtypes)[daily] == "timestamp_ntz":
        return _count_keys_by_week(tagged_df, list(tables), keys, daily)
    counts = [
        F.expr(f"count_if(_table = {tag}) AS {quoted(name)}")
        for tag, name in enumerate(tables)
    ]
    return tagged_df.groupBy(*key_cols).agg(*counts)


def _count_keys_by_week(
    tagged_df: DataFrame, tables: Sequence[str], keys: Sequence[str], daily: str
) -> DataFrame:
    """Group by each week's Monday, preserving time of day, then count per weekday and table and unpivot to days."""
    ts_col = quoted(daily)
    key_cols = [quoted(key) for key in keys]
    count_cols = [quoted(name) for name in tables]

    def build_day_counts(day: int) -> Column:
        counts = (
            F.expr(f"count_if(_day = {day} AND _table = {tag}) AS {name}")
            for tag, name in enumerate(count_cols)
        )
        return F.struct(F.lit(day).alias("_day"), *counts)

    # Use a zero offset for nulls and for timestamps so early that their Monday may be out of range.
    offset_df = tagged_df.selectExpr(
        "*", f"if({ts_col} > timestamp_ntz'0001-01-01', weekday({ts_col}), 0) AS _day"
    )
    week_start_df = offset_df.withColumn(
        daily, F.expr(f"{ts_col} - _day * INTERVAL 1 DAY")
    )
    weekly_df = week_start_df.groupBy(*key_cols).agg(
        F.array(*map(build_day_counts, range(7))).alias("_week")
    )
    daily_df = weekly_df.select(*key_cols, F.inline("_week")).filter(
        f"{' + '.join(count_cols)} > 0"
    )
    # Use try_add: a pushed-down filter may also be evaluated on empty days, which can overflow the timestamp range.
    return daily_df.withColumn(
        daily, F.expr(f"try_add({ts_col}, _day * INTERVAL 1 DAY)")
    ).drop("_day")
