"""Type inference for string columns. Every value is checked, so one non-numeric value keeps a column a string."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType

from tallyloom.functions.columns import quoted
from tallyloom.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    full_match_pattern,
)
from tallyloom.sources.delimited import read_csv

# Tokens treated as null in files without a declared schema.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null")

# Ordered from narrowest to widest.
_TYPES = (LongType(), DoubleType(), StringType())


def read_csv_inferred(
    spark: SparkSession, path: str, null_values: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Read trusted CSV files, taking column names from the header and inferring their types."""
    raw_df = read_csv(spark, path).replace(list(null_values), None)
    return apply_types(raw_df, infer_types(raw_df, raw_df.columns))


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, DataType]:
    """Infer the narrowest type (bigint, double or string) that fits all values of each column, in one pass.

    A column with no non-null values remains a string.
    """
    type_indices = df.selectExpr(
        *(f"max({_narrowest_type_index(quoted(name))})" for name in columns)
    ).first()
    return {
        name: _TYPES[-1 if index is None else index]
        for name, index in zip(columns, type_indices, strict=True)
    }


def apply_types(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast string columns to their inferred types."""
    return df.withColumns(
        {name: F.col(quoted(name)).cast(data_type) for name, data_type in types.items()}
    )


def _narrowest_type_index(expr: str) -> str:
    """Build a SQL expression for the index in `_TYPES` of the narrowest type that fits a value."""
    return (
        f"CASE WHEN {expr} RLIKE r'{full_match_pattern(INTEGER_PATTERN)}' AND try_cast({expr} AS bigint) IS NOT NULL THEN 0 "
        f"WHEN {expr} RLIKE r'{full_match_pattern(DECIMAL_PATTERN)}' THEN 1 "
        f"WHEN {expr} IS NOT NULL THEN 2 END"
    )
