"""Selecting, filtering, sorting and numbering rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.numbers import finite
from tallyloom.operators.cleaning import drop_incomplete
from tallyloom.operators.duplicates import find_duplicates
from tallyloom.operators.ordering import (
    get_first_rows,
    row_number,
    add_running_sum,
    top_k,
)
from tallyloom.plans.epidemic.reports import LOCATION_DATE_KEY, filter_countries
from tallyloom.plans.films.cleaning import ROW_ID, clean_films
from tallyloom.sources.tables import read_table


def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each sale's ID, address and price, aliased for a price list."""
    sales = read_table(spark, data_dir, "housing")
    return sales.selectExpr(
        "unique_id AS sale_no", "property_address AS address", "sale_price AS price"
    )


def films_with_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a `profit` column (gross minus budget) to the cleaned films."""
    return clean_films(read_table(spark, data_dir, "movies")).withColumn(
        "profit", F.try_subtract("gross", "budget")
    )


def sales_lacking_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales that have a parcel ID but a null property address."""
    return read_table(spark, data_dir, "housing").filter(
        "property_address IS NULL AND parcel_id IS NOT NULL"
    )


def reports_matching(
    spark: SparkSession, data_dir: str, pattern: str = "%states%"
) -> DataFrame:
    """Return death reports for countries whose name matches a case-insensitive LIKE pattern."""
    reports = filter_countries(read_table(spark, data_dir, "epi_deaths"))
    return reports.filter(F.col("location_name").ilike(pattern)).select(
        "continent", *LOCATION_DATE_KEY, "new_deaths"
    )


def acclaimed_hits(
    spark: SparkSession, data_dir: str, min_score: float = 7.0
) -> DataFrame:
    """Return cleaned films that grossed more than their budget and scored at least `min_score`."""
    films = clean_films(read_table(spark, data_dir, "movies"))
    hits = films.filter(
        (F.col("gross") > F.col("budget")) & (F.col("score") >= min_score)
    )
    return hits.select(ROW_ID, "title", "budget", "gross", "score")


def complete_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with no missing values."""
    return drop_incomplete(read_table(spark, data_dir, "housing"))


def cases_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running total of daily cases per location, for reconciliation with the reported total."""
    deaths = read_table(spark, data_dir, "epi_deaths")
    daily_cases = deaths.select(
        *LOCATION_DATE_KEY,
        *(finite(name).alias(name) for name in ("new_cases", "total_cases"))
    )
    return add_running_sum(
        daily_cases, "new_cases", ["location_name"], ["report_date"], "cases_to_date"
    )


def numbered_parcel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sale a row number, partitioned by parcel and ordered by `unique_id`."""
    sales = read_table(spark, data_dir, "housing").select("unique_id", "parcel_id")
    return row_number(sales, ["parcel_id"], ["unique_id"])


def relisted_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate films by title, director and year, excluding the first occurrence."""
    key_columns = ["title", "director", "film_year"]
    return find_duplicates(
        read_table(spark, data_dir, "movies").select(ROW_ID, *key_columns),
        key_columns,
        ROW_ID,
    )


def sales_by_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort sales by `parcel_id`, then `unique_id`."""
    return read_table(spark, data_dir, "housing").orderBy("parcel_id", "unique_id")


def sales_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort sales by date in descending order."""
    return read_table(spark, data_dir, "housing").orderBy(
        F.desc("sale_date"), F.desc("unique_id")
    )


def first_sales(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the first `k` sales, ordered by `unique_id`."""
    return get_first_rows(read_table(spark, data_dir, "housing"), k, "unique_id")


def dearest_sales(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` sales by price, with their rank."""
    sales = read_table(spark, data_dir, "housing").select(
        "unique_id", "property_address", "sale_price"
    )
    return top_k(sales, k, [F.desc("sale_price"), "unique_id"])
