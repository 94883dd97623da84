"""Value mapping: recoding, lookups, binning and SQL function registration."""

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName, as_column, quoted

Scale = Mapping[str, float] | Callable[[str | None], float | None]


def map_lookup(value: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Look up the value in `mapping` by exact match, returning null if it is not found."""
    value = as_column(value)
    return _first_match([(value == key, result) for key, result in mapping.items()])


def recode(value: ColumnOrName, replacements: Mapping[Any, Any]) -> Column:
    """Replace values that exactly match a key in `replacements`, leaving all others unchanged."""
    return map_lookup(value, replacements).otherwise(as_column(value))


def label_bins(value: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return the label of the bin containing the value, such as '[0,1)'. Consecutive `edges` define the bins.

    The last bin includes its upper edge. Out-of-range values return null.
    """
    labels = [f"[{low:g},{high:g})" for low, high in pairwise(edges)]
    labels[-1] = labels[-1].replace(")", "]")
    return F.get(F.lit(labels), bin_index(value, edges))


def bin_index(value: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return the value's 0-based bin index, using the same bins as `label_bins`."""
    if len(edges) < 2 or any(low >= high for low, high in pairwise(edges)):
        raise ValueError(
            f"Bins need at least two edges in ascending order, not {list(edges)}"
        )
    value = as_column(value)
    branches = [(value < high, index) for index, high in enumerate(edges[1:-1])]
    return _first_match(
        [(value < edges[0], None), *branches, (value <= edges[-1], len(branches))]
    )


def register_scale(
    spark: SparkSession, name: str, scale: Scale, returns: str = "bigint"
) -> None:
    """Register a label-to-score scale as the session-scoped SQL function `name(column)`.

    A mapping becomes a SQL UDF, which Spark inlines into the generated code. A callable runs as an
    Arrow-optimized Python UDF and is also called for nulls, which it receives as None.
    """
    if (
        not callable(scale)
        and returns.endswith("int")
        and any(score % 1 for score in scale.values())
    ):
        raise ValueError(f"The scale has fractions, which a {returns} would lose")
    spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {quoted(name)}")
    if callable(scale):
        spark.udf.register(name, F.udf(scale, returns, useArrow=True))
        return
    when_clauses = " ".join(
        f"WHEN {_sql_string_literal(label)} THEN {float(score)!r}"
        for label, score in scale.items()
    )
    body = f"CASE label {when_clauses} END" if scale else "NULL"
    spark.sql(
        f"CREATE TEMPORARY FUNCTION {quoted(name)}(label STRING) RETURNS {returns} "
        f"RETURN CAST({body} AS {returns})"
    )


def _first_match(branches: Sequence[tuple[Column, Any]]) -> Column:
    case_expr = F.when(F.lit(False), None)
    for condition, result in branches:
        case_expr = case_expr.when(condition, result)
    return case_expr


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
