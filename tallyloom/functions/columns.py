"""Helpers for referencing columns and quoting identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a SQL identifier with backticks, so that spaces and periods are treated as part of the name."""
    return "`" + name.replace("`", "``") + "`"
