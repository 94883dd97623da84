"""Property sales queries over a data directory. Queries that write output use a new directory on shared storage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import timestamp_ntz_literal
from tallyloom.functions.text import position_of, rtrimmed_length
from tallyloom.plans.housing import cleaning, job, price_index, reports
from tallyloom.plans.housing.incremental import CleanedSalesTable
from tallyloom.scratch import new_scratch_path
from tallyloom.sources.catalog import register_external_tables
from tallyloom.sources.tables import read_table


def standard_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale date both as a timestamp truncated to midnight and as a date."""
    standardised_sales = cleaning.standardise_dates(_sales(spark, data_dir))
    return standardised_sales.select("unique_id", "sale_date", "sale_date_converted")


def address_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the candidates for each missing address, taken from other sales of the same parcel."""
    return reports.address_candidates(_sales(spark, data_dir))


def fill_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing addresses from other sales of the same parcel."""
    return cleaning.fill_addresses(_sales(spark, data_dir))


def split_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each filled address into street and city, and report its length and first comma position."""
    return cleaning.split_property_address(fill_addresses(spark, data_dir)).select(
        "unique_id",
        position_of("property_address", ",").alias("comma_position"),
        rtrimmed_length("property_address").alias("address_length"),
        "property_split_address",
        "property_split_city",
    )


def split_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each owner address into street, city and state."""
    return cleaning.split_owner_address(_sales(spark, data_dir)).select(
        "unique_id", *cleaning.OWNER_PARTS
    )


def vacancy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw value of the vacancy flag, least frequent first."""
    return reports.vacancy_counts(_sales(spark, data_dir))


def recode_vacancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's vacancy flag before and after recoding."""
    flags = _sales(spark, data_dir).selectExpr(
        "unique_id", "sold_as_vacant AS raw_flag", "sold_as_vacant"
    )
    return cleaning.recode_vacancy(flags)


def duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate records of each sale, excluding the first occurrence."""
    return reports.duplicates(
        cleaning.prepare_for_deduplication(_sales(spark, data_dir), once=True)
    )


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned table without writing any output."""
    return cleaning.clean(_sales(spark, data_dir))


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the first record of each sale. Duplicates go to a separate output."""
    return job.remove_duplicates(
        _sales(spark, data_dir), new_scratch_path(spark, "deduplicated")
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each cleaning step would change or cannot handle."""
    return reports.cleaning_audit(_sales(spark, data_dir))


def city_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sale price quartiles and outlier counts per city."""
    return reports.city_price_stats(_sales(spark, data_dir))


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index from parcels that sold more than once."""
    return price_index.repeat_sales_index(_sales(spark, data_dir))


def incremental_clean(
    spark: SparkSession, data_dir: str, built_on: date = date(2019, 1, 1)
) -> DataFrame:
    """Build the cleaned table from sales before `built_on`, merge in the remaining sales and return the result."""
    sales = _sales(spark, data_dir)
    is_before_cutoff = F.col("sale_date") < timestamp_ntz_literal(built_on)
    table = CleanedSalesTable(spark, new_scratch_path(spark, "cleaned_sales"))
    table.rebuild(sales.filter(is_before_cutoff))
    table.merge(sales.filter(~is_before_cutoff | F.col("sale_date").isNull()))
    return table.read()


def cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full cleaning job and return the cleaned table it writes."""
    table = f"{register_external_tables(spark, data_dir, ['housing'])}.housing"
    return job.run_cleaning(spark, table, new_scratch_path(spark, "cleaned"))


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "housing")
