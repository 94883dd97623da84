"""Load raw university files using their declared schemas and track malformed lines."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.operators.joins import union_by_name
from tallyloom.plans.university.records import TABLES
from tallyloom.scratch import materialize
from tallyloom.sources.delimited import cast_field, parse_records, split_records
from tallyloom.sources.releases import OutputFolder
from tallyloom.sources.tables import SCHEMAS


def with_dataset(lines: DataFrame) -> DataFrame:
    """Add a `dataset` column from the file name prefix, such as 'grades' for grades_007.csv."""
    return lines.withColumn(
        "dataset",
        F.regexp_extract(F.substring_index("file_name", "/", -1), "^[a-z]*", 0),
    )


def parse_typed_rows(lines: DataFrame, table: str) -> DataFrame:
    """Parse raw lines into the typed columns of `table`, plus an `is_malformed` flag."""
    return parse_records(lines, SCHEMAS[table]).select(
        *_get_column_names(table), "is_malformed"
    )


def load_raw_files(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write raw lines, labelled by `dataset`, to one typed output per table and a `malformed` output.

    Returns the row count, malformed row count and null value count for each dataset.
    """
    parsed = materialize(_parse_all(lines), partition_by=["dataset", "is_malformed"])
    outputs = {table: partial(_extract_table, parsed, table) for table in TABLES}
    outputs["malformed"] = lambda: parsed.filter("is_malformed").select("line.*")
    with OutputFolder(lines.sparkSession, output_dir).replacing() as staging:
        staging.write_all(outputs)
    all_datasets = lines.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(TABLES))).alias("dataset")
    )
    agg_exprs = [
        "count(n_nulls) AS n_rows",
        "count_if(is_malformed) AS n_malformed",
        "sum(n_nulls) AS n_null_values",
    ]
    return (
        union_by_name([parsed, all_datasets])
        .groupBy("dataset")
        .agg(*map(F.expr, agg_exprs))
        .fillna(0)
    )


def _parse_all(lines: DataFrame) -> DataFrame:
    """Parse all datasets in one pass into `fields` (null where invalid), keeping the raw `line` if malformed."""
    schemas = {table: StructType.fromDDL(SCHEMAS[table]) for table in TABLES}
    raw_cols = [
        f"_field_{position}" for position in range(max(map(len, schemas.values())))
    ]
    fields = F.lit(None)
    for table, schema in schemas.items():
        typed_cols = (
            cast_field(F.col(name), field.dataType)
            for name, field in zip(raw_cols, schema, strict=False)
        )
        fields = F.when(
            F.col("dataset") == table, F.array(*(x.cast("string") for x in typed_cols))
        ).otherwise(fields)
    records = split_records(
        lines.filter(F.col("dataset").isin(*TABLES)), raw_cols
    ).withColumn("fields", fields)
    n_parsed, n_raw = (
        F.size(F.array_compact(array)) for array in ("fields", F.array(*raw_cols))
    )
    is_malformed = ~F.col("n_fields").eqNullSafe(F.size("fields")) | (n_parsed < n_raw)
    flagged = records.withColumns(
        {"is_malformed": is_malformed, "n_nulls": F.size("fields") - n_parsed}
    )
    line = F.when(F.col("is_malformed"), F.struct(*lines.columns)).alias("line")
    return flagged.select("fields", "n_nulls", line, "dataset", "is_malformed")


def _extract_table(parsed: DataFrame, table: str) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[table])
    typed_cols = (
        F.col("fields")[i].cast(field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    )
    return parsed.filter(F.col("dataset") == table).select(*typed_cols)


def _get_column_names(table: str) -> list[str]:
    return StructType.fromDDL(SCHEMAS[table]).names
