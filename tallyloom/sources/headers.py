"""Load CSV files of unknown schema, taking column names from headers and inferring types from values."""

import re
from collections import defaultdict
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import (
    parse_integer,
    full_match_pattern,
    sum_as_decimal,
)
from tallyloom.operators.joins import join_summary
from tallyloom.scratch import materialize
from tallyloom.sources.delimited import parse_fields
from tallyloom.sources.inference import MISSING_TOKENS
from tallyloom.sources.releases import OutputFolder

# External files may omit the digits on one side of the decimal point.
_NUMBER_PATTERN = "[+-]?([0-9]++[.]?[0-9]*+|[.][0-9]++)([eE][+-]?[0-9]++)?"

_FILE_KEY = ["dataset", "file_name"]


def load_by_header(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write raw lines to one typed output per `dataset` plus a `rejected` output, and return a column profile.

    A dataset's files are aligned by lowercase column name, in any order, and columns absent from a file are null
    for its rows. A file must have one parseable header with distinct, non-empty names. A line is rejected if it
    is unparseable or has more fields than its header. Each line is parsed once.
    """
    parsed = materialize(_parse(lines), partition_by=["dataset_key"])
    profile = materialize(_profile_columns(parsed))
    schemas = defaultdict(dict)
    for row in profile.orderBy("position", "column_name").collect():
        schemas[row.dataset][row.column_name] = row.inferred_type
    outputs = {
        output_name(dataset): partial(_typed, parsed, dataset, types)
        for dataset, types in schemas.items()
    }
    outputs["rejected"] = lambda: parsed.filter("line_text IS NOT NULL").select(
        *_FILE_KEY, "line_no", "line_text"
    )
    with OutputFolder(lines.sparkSession, output_dir).replacing() as staged_release:
        staged_release.write_all(outputs)
    return profile.drop("position")


def output_name(dataset: str) -> str:
    """Return a dataset's output name, encoding characters that are unsafe in paths as code points."""
    return "table_" + re.sub("[^a-z0-9_]", lambda match: f"-{ord(match[0])}-", dataset)


def _parse(lines: DataFrame) -> DataFrame:
    """Add header `names` to each line and `fields` to valid data lines. Only rejected lines retain their text."""
    lowercased = F.translate("line_text", ascii_uppercase, ascii_lowercase)
    single_header = F.when(F.count("*") == 1, F.max(parse_fields(lowercased)))
    headers = (
        lines.filter("line_no = 1")
        .groupBy(*_FILE_KEY)
        .agg(single_header.alias("names"))
    )
    valid_headers = headers.filter("array_distinct(array_remove(names, '')) = names")
    joined_df = join_summary(
        lines.filter("line_no = 1 OR trim(line_text) != ''"),
        materialize(valid_headers),
        _FILE_KEY,
    )
    split_df = joined_df.withColumn("fields", parse_fields("line_text"))
    is_valid = F.coalesce(F.array_size("fields") <= F.array_size("names"), F.lit(False))
    normalized_fields = F.transform(
        "fields", lambda field: F.when(~field.isin(*MISSING_TOKENS), field)
    )
    return split_df.select(
        *_FILE_KEY,
        "line_no",
        "names",
        F.when(is_valid & (F.col("line_no") != 1), normalized_fields).alias("fields"),
        F.when(~is_valid, F.col("line_text")).alias("line_text"),
        F.xxhash64("dataset").alias("dataset_key"),
    )


def _profile_columns(parsed: DataFrame) -> DataFrame:
    cells = parsed.selectExpr(
        "dataset", "fields", "posexplode(names) AS (position, column_name)"
    )
    value = F.get("fields", "position")
    number = F.when(
        value.rlike(full_match_pattern(_NUMBER_PATTERN)), value.cast("double")
    )
    typed_df = cells.withColumns(
        {"value": value, "whole": parse_integer(value, padded=False), "number": number}
    )
    n_values = F.count("value")
    is_integer, is_numeric = (
        (n_values > 0) & (F.count(name) == n_values) for name in ("whole", "number")
    )
    stats = typed_df.groupBy("dataset", "column_name").agg(
        F.when(is_integer, "bigint")
        .when(is_numeric, "double")
        .otherwise("string")
        .alias("inferred_type"),
        n_values.alias("n_values"),
        F.when(is_integer, sum_as_decimal("whole").cast("double"))
        .when(is_numeric, F.sum("number"))
        .alias("total"),
        F.min("position").alias("position"),
    )
    profile = join_summary(
        stats,
        parsed.groupBy("dataset").agg(F.count("fields").alias("n_rows")),
        ["dataset"],
    )
    return profile.selectExpr(
        *stats.columns[:3],
        "n_rows",
        "n_rows - n_values AS n_missing",
        "total",
        "position",
    )


def _typed(parsed: DataFrame, dataset: str, types: dict[str, str]) -> DataFrame:
    dataset_df = parsed.filter(
        (F.col("dataset_key") == F.xxhash64(F.lit(dataset)))
        & (F.col("dataset") == dataset)
    )
    columns = {}
    for name, data_type in types.items():
        # Spark cannot write columns whose names differ only in the case of non-ASCII letters.
        alias = name
        while alias.lower() in columns:
            alias += "_"
        value = F.get("fields", (F.array_position("names", name) - 1).cast("int"))
        columns[alias.lower()] = value.cast(data_type).alias(alias)
    return dataset_df.filter("fields IS NOT NULL").select(*columns.values())
