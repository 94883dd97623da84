"""Read and manage catalog tables and views by qualified name."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import quoted
from tallyloom.scratch import new_scratch_path, unique_name
from tallyloom.sources.files import Folder
from tallyloom.sources.tables import table_path


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table, trimming the whitespace that spreadsheet imports leave around column names."""
    df = spark.table(name)
    return df.toDF(*(column.strip() for column in df.columns))


def register_external_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> str:
    """Create a new database with `tables` backed by the files in `data_dir`, and return its name.

    The tables are external: no data is copied, and dropping them does not delete the files.
    """
    database = unique_name("tallyloom")
    location, data_url = (
        Folder(spark, path).url()
        for path in (new_scratch_path(spark, "database"), data_dir)
    )
    spark.sql(f"CREATE DATABASE {database} LOCATION {{location}}", location=location)
    for table in tables:
        spark.catalog.createTable(
            f"{database}.{table}", table_path(data_url, table), "parquet"
        )
    return database


def recreate_table(
    spark: SparkSession, name: str, schema: str, location: str | None = None
) -> None:
    """Drop table `name` if it exists and create an empty table with the given schema.

    `location` must be a new directory and defaults to one in the scratch directory, so the new table never
    exposes rows from the previous one. The previous table's files are not deleted.
    """
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "MANAGED"
    ):
        raise ValueError(
            f"{name} is a managed table, not a staging table; dropping it would delete its files"
        )
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})
    url = Folder(spark, location or new_scratch_path(spark, "table")).url()
    spark.createDataFrame([], schema).limit(0).write.saveAsTable(
        name, format="parquet", path=url
    )


def insert_select(df: DataFrame, name: str) -> None:
    """Append `df` to table `name` by column position. Values that cannot be cast to the target type become null."""
    target_schema = df.sparkSession.table(name).schema
    if len(df.columns) != len(target_schema):
        raise ValueError(
            f"{name} has {len(target_schema)} columns, but {len(df.columns)} were given"
        )
    typed_cols = [
        F.col(quoted(field.name)).try_cast(field.dataType) for field in target_schema
    ]
    df.toDF(*target_schema.names).select(*typed_cols).write.insertInto(name)


def create_or_replace_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace view `name` from a SQL `query` over catalog tables, and return it as a DataFrame."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)
