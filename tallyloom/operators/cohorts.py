"""Select cohorts by key membership in other tables and compute their outcome rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import rounded_ratio
from tallyloom.operators.joins import join_summary, count_keys_by_table


def filter_by_membership(
    df: DataFrame,
    key: str,
    within: Sequence[DataFrame] = (),
    outside: Sequence[DataFrame] = (),
) -> DataFrame:
    """Keep rows whose key exists in every table in `within` and in no table in `outside`.

    Null keys never match, and duplicate keys in those tables do not cause join fan-out. All the tables
    are aggregated together to one row per key, so `df` is joined only once.
    """
    required = {f"_within_{index}": table for index, table in enumerate(within)}
    excluded = {f"_outside_{index}": table for index, table in enumerate(outside)}
    if not required and not excluded:
        return df
    key_counts = count_keys_by_table(required | excluded, [key]).filter(
        F.col(key).isNotNull()
    )
    if not required:
        return join_summary(df, key_counts.select(key), [key], "left_anti")
    predicate = " AND ".join(
        [*(f"{name} > 0" for name in required), *(f"{name} = 0" for name in excluded)]
    )
    return join_summary(
        df, key_counts.filter(predicate).select(key), [key], "left_semi"
    )


def cohort_rate(
    cohort: DataFrame,
    outcome: Column,
    by: Sequence[str],
    keep_empty: bool = False,
    places: int = 4,
) -> DataFrame:
    """Compute `n_outcome` (rows matching `outcome`), `n_cohort` (all rows) and their ratio `rate` per group.

    Groups with no matching rows or with a null key are included only if `keep_empty` is set.
    """
    counts = cohort.groupBy(*by).agg(
        F.count_if(outcome).alias("n_outcome"), F.count("*").alias("n_cohort")
    )
    if not keep_empty:
        counts = counts.filter("n_outcome > 0").dropna(subset=list(by))
    return counts.withColumn("rate", rounded_ratio("n_outcome", "n_cohort", places))
