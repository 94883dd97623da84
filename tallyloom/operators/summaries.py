"""Counts, proportions and means per group. Each is a single aggregation with a map-side combine."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName, as_column, quoted
from tallyloom.functions.mapping import bin_index
from tallyloom.functions.numbers import rounded_ratio
from tallyloom.operators.joins import union_by_name


def unpivot_counts(
    counts: DataFrame, label_col: str, count_col: str = "n"
) -> DataFrame:
    """Unpivot a single row of counts into one row per count, labelled with its column name."""
    return counts.unpivot(
        [], [quoted(name) for name in counts.columns], label_col, count_col
    )


def count_rows(
    tables: Mapping[str, DataFrame],
    label_col: str,
    tallies: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the row count `n` of each table, including empty tables.

    For pre-aggregated tables, `tallies` maps the table name to a count column to sum instead of counting rows.
    """
    weights = dict.fromkeys(tables, "1") | {
        name: quoted(column) for name, column in (tallies or {}).items()
    }
    tagged = union_by_name(
        df.selectExpr(f"{tag} AS _table", f"{weights[name]} AS _n")
        for tag, (name, df) in enumerate(tables.items())
    )
    counts = [
        f"coalesce(sum(if(_table = {tag}, _n, 0)), 0) AS {quoted(name)}"
        for tag, name in enumerate(tables)
    ]
    return unpivot_counts(tagged.selectExpr(*counts), label_col)


def count_conditions(
    df: DataFrame,
    conditions: Mapping[str, Column],
    label_col: str,
    count_col: str = "n",
) -> DataFrame:
    """Return one row per named condition, with the number of matching rows."""
    counts = df.agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return unpivot_counts(counts, label_col, count_col)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the occurrences of each value. The null group has `n` = 0, since only non-null values are counted."""
    return df.groupBy(column).agg(F.count(column).alias("n"))


def count_of_counts(
    df: DataFrame, entity_col: str, measure: Column, count_col: str
) -> DataFrame:
    """Count the entities with each value of `measure`, an aliased aggregate expression."""
    per_entity = df.groupBy(entity_col).agg(measure).drop(entity_col)
    return per_entity.groupBy(*per_entity.columns).agg(F.count("*").alias(count_col))


def share_of_total(
    df: DataFrame,
    count_col: str,
    population: DataFrame | None = None,
    decimals: int = 4,
) -> DataFrame:
    """Add `prop`: `count_col` divided by its total over all groups, or by the row count of `population` if given."""
    total = (
        df.select(F.sum(count_col))
        if population is None
        else population.select(F.count("*"))
    )
    return df.withColumn("prop", rounded_ratio(count_col, total.scalar(), decimals))


def category_shares(
    df: DataFrame,
    column: str,
    categories: Mapping[str, Any],
    by: Sequence[str],
    decimals: int = 2,
) -> DataFrame:
    """Return each group's row count `n` and, for each named value in `categories`, the share of matching rows.

    Unlisted values count only toward `n`, so the shares may not sum to 1.
    """
    value, row_count = F.col(column), F.count("*")
    shares = [
        rounded_ratio(F.count_if(value == category), row_count, decimals).alias(name)
        for name, category in categories.items()
    ]
    return df.groupBy(*by).agg(row_count.alias("n"), *shares)


def weighted_mean(
    value: ColumnOrName,
    weight: ColumnOrName,
    skip_null_values: bool = False,
    subtotals: bool = False,
) -> Column:
    """Return an aggregate expression for the weighted mean: sum(weight * value) / sum(weight).

    A null value is treated as 0 and still contributes its weight, unless `skip_null_values` is set.
    Set `subtotals` for pre-aggregated rows whose `value` already holds sum(weight * value).
    """
    value = as_column(value)
    weight = as_column(weight).cast("double")
    effective_weight = F.when(value.isNotNull(), weight) if skip_null_values else weight
    return F.try_divide(
        F.sum(value if subtotals else weight * value), F.sum(effective_weight)
    )


def histogram(df: DataFrame, column: ColumnOrName, edges: Sequence[float]) -> DataFrame:
    """Count the values in each [`bin_lo`, `bin_hi`) bin, including empty bins. The last bin is closed."""
    binned = df.select(
        bin_index(column, edges).alias("bin"), F.lit(1).alias("hit")
    ).filter("bin IS NOT NULL")
    all_bins = df.sparkSession.range(len(edges) - 1, numPartitions=1).selectExpr(
        "int(id) AS bin"
    )
    counts = (
        union_by_name([binned, all_bins]).groupBy("bin").agg(F.count("hit").alias("n"))
    )
    bounds = F.lit([float(edge) for edge in edges])
    return counts.select(
        F.get(bounds, "bin").alias("bin_lo"),
        F.get(bounds, F.col("bin") + 1).alias("bin_hi"),
        "n",
    ).orderBy("bin_lo")
