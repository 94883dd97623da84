"""Reading files, managing catalog tables and views, and adding, updating or dropping columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import to_calendar_date
from tallyloom.operators.cleaning import (
    add_columns,
    drop_columns,
    fill_from_peers,
    update_columns,
)
from tallyloom.plans.epidemic.reports import deaths_by_country, deaths_by_region
from tallyloom.plans.films.loading import ParsedFilms
from tallyloom.plans.university.loading import parse_typed_rows
from tallyloom.scratch import new_scratch_path
from tallyloom.sources.catalog import (
    register_external_tables,
    insert_select,
    create_or_replace_view,
    recreate_table,
    scan_table,
)
from tallyloom.sources.headers import load_by_header
from tallyloom.sources.tables import read_raw_lines, read_table


def delivered_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw admission files using their declared schema."""
    return parse_typed_rows(read_raw_lines(spark, data_dir, "accepted"), "accepted")


def delivered_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw film files using schema inference."""
    return ParsedFilms(read_raw_lines(spark, data_dir, "movies")).films()


def deliveries_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw files by their headers and report each column with its inferred type."""
    return load_by_header(
        read_table(spark, data_dir, "csv_lines"), new_scratch_path(spark, "deliveries")
    )


def catalog_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sales from the catalog by qualified table name."""
    return scan_table(
        spark, f"{register_external_tables(spark, data_dir, ['housing'])}.housing"
    )


def price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate a staging table with an explicit schema and load sale prices into it."""
    table = f"{register_external_tables(spark, data_dir, [])}.prices"
    recreate_table(spark, table, "unique_id bigint, sold_on date, price double")
    insert_select(
        read_table(spark, data_dir, "housing").select(
            "unique_id", "sale_date", "sale_price"
        ),
        table,
    )
    return spark.table(table)


def death_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the death counts table and append the counts by country, then by region."""
    table = f"{register_external_tables(spark, data_dir, [])}.death_counts"
    recreate_table(spark, table, "level string, place string, deaths bigint")
    deaths = read_table(spark, data_dir, "epi_deaths")
    for level, build_report in {
        "country": deaths_by_country,
        "region": deaths_by_region,
    }.items():
        insert_select(build_report(deaths).select(F.lit(level), "*"), table)
    return spark.table(table)


def vacant_sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace a catalog view of vacant land sales and return its rows."""
    database = register_external_tables(spark, data_dir, ["housing"])
    query = f"SELECT unique_id, parcel_id, sale_price FROM {database}.housing WHERE sold_as_vacant IN ('Y', 'Yes')"
    return create_or_replace_view(spark, f"{database}.vacant_sales", query)


def yearly_vacant_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vacant land sales as a percentage of each year's sales, using a CTE."""
    query = """
        WITH yearly (sale_year, n_sales, n_vacant) AS (
          SELECT bigint(year(sale_date)), count(*), count_if(sold_as_vacant IN ('Y', 'Yes')) FROM {sales} GROUP BY 1
        )
        SELECT *, n_vacant / n_sales * 100 AS vacant_pct FROM yearly
    """
    return spark.sql(query, sales=read_table(spark, data_dir, "housing"))


def sales_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add typed null columns to the sales for manual corrections."""
    return add_columns(
        read_table(spark, data_dir, "housing"),
        {"corrected_address": "string", "checked_on": "date"},
    )


def sales_with_tidy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim parcel IDs and truncate sale timestamps to midnight, preserving column types."""
    updates = {
        "parcel_id": F.trim("parcel_id"),
        "sale_date": to_calendar_date("sale_date"),
    }
    return update_columns(read_table(spark, data_dir, "housing"), updates)


def filled_tax_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null tax districts from other sales of the same parcel."""
    sales = read_table(spark, data_dir, "housing").select(
        "unique_id", "parcel_id", "tax_district"
    )
    return fill_from_peers(sales, "tax_district", key="parcel_id")


def sales_without_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the sales columns that could identify an owner."""
    return drop_columns(
        read_table(spark, data_dir, "housing"), ["owner_address", "legal_reference"]
    )
