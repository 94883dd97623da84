"""Date helpers for TIMESTAMP_NTZ values. All are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName, as_column


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def year_month_key(timestamp: ColumnOrName) -> Column:
    """Return the year and month as a sortable YYYYMM integer, such as 202104."""
    date_col = to_calendar_date(timestamp)
    return F.year(date_col) * 100 + F.month(date_col)


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a Python date or datetime to a TIMESTAMP_NTZ literal. `F.lit` would apply the local time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")
