"""Analyses and jobs, with one package per domain.

In each package, `queries` runs the analyses on a data directory, and `sql` defines the equivalent
DuckDB queries that the tests use as a reference.
"""
