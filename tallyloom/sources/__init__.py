"""Readers and writers for Parquet and catalog tables, CSV files and published outputs."""
