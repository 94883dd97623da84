"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "epi_deaths": (
        "continent string, location_name string, report_date timestamp_ntz, population double, "
        "total_cases double, new_cases double, total_deaths string, new_deaths string, "
        "loaded_at timestamp_ntz"
    ),
    "epi_vaccinations": (
        "location_name string, report_date timestamp_ntz, new_vaccinations string, loaded_at timestamp_ntz"
    ),
    "housing": (
        "unique_id bigint, parcel_id string, property_address string, sale_date timestamp_ntz, "
        "sale_price bigint, legal_reference string, sold_as_vacant string, owner_address string, "
        "tax_district string"
    ),
    "movies": (
        "row_id bigint, title string, genre string, rating string, director string, company string, "
        "film_year bigint, released string, budget double, gross double, score double, votes bigint, "
        "runtime double"
    ),
    "accepted": "acc_term_id string, sid bigint, first_name string, last_name string, major string",
    "alumni": "sid bigint",
    "courses": "dept string, course string, prereq string, credits string",
    "expelled": "sid bigint",
    "faculty": "fid bigint, first_name string, last_name string, dept string",
    "grades": "term_id string, course string, sid bigint, fid bigint, grade string",
    "unretained": "sid bigint",
    "csv_lines": "line_id bigint, dataset string, file_name string, line_no bigint, line_text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` under `data_dir`, either a Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files with the declared schema of table `name`, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir`."""
    return read_parquet(spark, table_path(data_dir, name), name)


def read_raw_lines(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read the raw lines of all source files for a dataset, such as 'grades' or 'movies'."""
    return read_table(spark, data_dir, "csv_lines").filter(F.col("dataset") == dataset)
