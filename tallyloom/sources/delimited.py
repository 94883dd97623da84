"""CSV readers, writers and parsers.

Trusted files use Spark's built-in CSV reader. That reader is lenient about malformed quoting and cannot
report why a line failed, so inputs that need line-level validation are read as raw lines instead and
parsed with strict rules: a field may be fully enclosed in double quotes, with inner quotes doubled, and any
other double quote makes the line unparseable.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType, StructType

from tallyloom.functions.columns import ColumnOrName, as_column, quoted
from tallyloom.functions.numbers import parse_decimal, parse_integer
from tallyloom.operators.cleaning import map_columns
from tallyloom.operators.joins import join_summary
from tallyloom.operators.ordering import add_running_totals
from tallyloom.scratch import materialize

# Possessive quantifiers keep matching time linear and stack depth constant for lines of any length.
_FIELD_PATTERN = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# RFC 4180 quoting, with whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The null marker and the backslash and line break escape sequences used in exported tables.
NULL_FIELD = r"\N"
_ESCAPES = {"\\": r"\\", "\n": r"\n", "\r": r"\r"}


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, **options: str | bool
) -> DataFrame:
    """Read CSV files with a header. `schema` is applied by position; without it, all columns are strings."""
    return spark.read.options(**_CSV_OPTIONS | options).csv(path, schema)


def write_csv(df: DataFrame, path: str, **options: str | bool) -> None:
    """Write CSV files to a new directory, in the format `read_csv` expects."""
    df.write.options(**_CSV_OPTIONS | options).csv(path)


def export_table(df: DataFrame, path: str) -> None:
    """Write CSV files that round-trip through `import_table`. Line breaks are escaped to keep one row per line."""

    def escape(column: Column) -> Column:
        for char, escape_sequence in _ESCAPES.items():
            column = F.replace(column, F.lit(char), F.lit(escape_sequence))
        return column

    write_csv(map_columns(df, escape, StringType), path, nullValue=NULL_FIELD)


def import_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read splittable CSV files with one row per line, reversing the escaping applied by `export_table`.

    The query fails if a line has the wrong number of fields or a value that cannot be cast to its type.
    """

    def unescape(column: Column) -> Column:
        (backslash, escaped_backslash), *line_break_escapes = _ESCAPES.items()

        def unescape_newlines(segment: Column) -> Column:
            for char, escape_sequence in line_break_escapes:
                segment = F.replace(segment, F.lit(escape_sequence), F.lit(char))
            return segment

        decoded = F.array_join(
            F.transform(
                F.split(column, re.escape(escaped_backslash)), unescape_newlines
            ),
            backslash,
        )
        return F.when(column.contains(backslash), decoded).otherwise(column)

    return map_columns(
        read_csv(spark, path, schema, nullValue=NULL_FIELD, mode="FAILFAST"),
        unescape,
        StringType,
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files as raw lines: `line_id` (increasing across files), `file_name`, `line_no` and `line_text`.

    Large files are read in parallel. Each task numbers the lines in its own split, and offsets come from
    running totals of the split sizes, which avoids sorting the lines.
    """
    lines = materialize(
        spark.read.text(path, recursiveFileLookup=True).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS slot",
            "value AS line_text",
        )
    )
    splits = lines.groupBy("file_name", "split").agg(
        F.count("*").alias("size"), F.max("slot").alias("last_slot")
    )
    splits = add_running_totals(splits, {"last_no": "size"}, ["file_name"], ["split"])
    splits = add_running_totals(splits, {"last_id": "size"}, [], ["file_name", "split"])
    return join_summary(lines, splits, ["file_name", "split"]).selectExpr(
        "last_id - (last_slot - slot) AS line_id",
        "file_name",
        "last_no - (last_slot - slot) AS line_no",
        "line_text",
    )


def split_records(
    lines: DataFrame, columns: Sequence[str], null_values: Sequence[str] = ("",)
) -> DataFrame:
    """Split raw lines into the given string `columns` by position, and add `n_fields`.

    Headers and blank lines are skipped. Missing fields and values in `null_values` become null, and
    extra fields are ignored. All new columns are null for an unparseable line.
    """
    # Wrapping the fields in a generator stops downstream filters from each re-parsing the line.
    fields = F.explode(F.array(split_raw_fields("line_text")))
    records = lines.filter("line_no != 1 AND trim(line_text) != ''").withColumn(
        "_fields", fields
    )
    raw_df = records.selectExpr(
        "* EXCEPT (_fields)",
        "array_size(_fields) AS n_fields",
        *(
            f"get(_fields, {position}) AS {quoted(name)}"
            for position, name in enumerate(columns)
        ),
    )
    unquoted_df = raw_df.withColumns(
        {name: _unquote(F.col(quoted(name))) for name in columns}
    )
    return unquoted_df.replace(
        list(null_values), None, subset=[quoted(name) for name in columns]
    )


def parse_records(lines: DataFrame, schema: str) -> DataFrame:
    """Parse raw lines, adding the columns of `schema` and an `is_malformed` flag.

    A line is malformed if it is unparseable, has the wrong number of fields or contains a value that cannot
    be cast to its type. Such a value becomes null, and the line's other values are preserved.
    """
    fields = StructType.fromDDL(schema).fields
    records = split_records(lines, [field.name for field in fields])
    casts = {
        field.name: cast_field(F.col(quoted(field.name)), field.dataType)
        for field in fields
        if not isinstance(field.dataType, StringType)
    }
    non_null_count = F.expr(
        " + ".join(["0", *(f"int({quoted(name)} IS NOT NULL)" for name in casts)])
    )
    typed_df = records.withColumns({"_n_present": non_null_count, **casts})
    is_malformed = ~F.col("n_fields").eqNullSafe(len(fields)) | (
        non_null_count < F.col("_n_present")
    )
    return typed_df.withColumn("is_malformed", is_malformed).drop("_n_present")


def split_raw_fields(line: ColumnOrName) -> Column:
    """Split a line into fields, preserving quotes. Return null if the line is unparseable."""
    line = as_column(line)
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), regex_fields
    )


def parse_fields(line: ColumnOrName) -> Column:
    """Split a line into unquoted fields. Return null if the line is unparseable."""
    return F.transform(split_raw_fields(line), _unquote)


def cast_field(column: Column, data_type: DataType) -> Column:
    """Cast a field to `data_type`, returning null if it is invalid. Numbers with surrounding spaces are invalid."""
    if isinstance(data_type, IntegralType):
        return parse_integer(column, padded=False).try_cast(data_type)
    if isinstance(data_type, DoubleType):
        return parse_decimal(column)
    return column.try_cast(data_type)


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
