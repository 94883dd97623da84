"""Table cleaning, statistics, running totals and cohort reports on PySpark."""

__version__ = "0.1.0"
