"""Cleaning transformations. Each takes and returns a sales DataFrame, so they chain into a single query plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import to_calendar_date
from tallyloom.functions.mapping import recode
from tallyloom.functions.text import part_from_right, split_first
from tallyloom.operators.cleaning import drop_columns, fill_from_peers, update_columns
from tallyloom.operators.duplicates import mark_duplicates

# Maps abbreviated sold-as-vacant flags to their full values.
VACANCY_FLAGS = {"Y": "Yes", "N": "No"}

# Deduplication key, compared after addresses are filled and dates standardised.
SALE_KEY = [
    "parcel_id",
    "property_address",
    "sale_price",
    "sale_date_converted",
    "legal_reference",
]

# Delimiters for splitting the owner address, and the position of each part counted from the right.
OWNER_SEPARATORS = ",."
OWNER_MAX_PARTS = 4
OWNER_PARTS = {"owner_split_address": 3, "owner_split_city": 2, "owner_split_state": 1}

# Columns dropped from the cleaned table.
RAW_COLUMNS = ["owner_address", "tax_district", "property_address", "sale_date"]


def with_converted_sale_date(sales: DataFrame) -> DataFrame:
    """Add `sale_date_converted`, the date part of `sale_date`."""
    return sales.withColumn("sale_date_converted", to_calendar_date("sale_date"))


def standardise_dates(sales: DataFrame) -> DataFrame:
    """Add `sale_date_converted` and truncate `sale_date` to midnight."""
    return update_columns(
        with_converted_sale_date(sales), {"sale_date": F.col("sale_date_converted")}
    )


def fill_addresses(sales: DataFrame, once: bool = False) -> DataFrame:
    """Fill null addresses with the parcel's minimum address. `once` materializes the rows being filled."""
    return fill_from_peers(sales, "property_address", key="parcel_id", once=once)


def split_property_address(sales: DataFrame, trim: bool = False) -> DataFrame:
    """Add street and city columns by splitting the property address on its first comma."""
    street, city = split_first("property_address", ",", trim)
    return sales.withColumns(
        {"property_split_address": street, "property_split_city": city}
    )


def split_owner_address(sales: DataFrame) -> DataFrame:
    """Add the owner's street, city and state."""
    return sales.withColumns(
        {
            name: part_from_right(
                "owner_address", position, OWNER_SEPARATORS, OWNER_MAX_PARTS
            )
            for name, position in OWNER_PARTS.items()
        }
    )


def recode_vacancy(sales: DataFrame) -> DataFrame:
    """Recode Y/N vacancy flags to Yes/No."""
    return update_columns(
        sales, {"sold_as_vacant": recode("sold_as_vacant", VACANCY_FLAGS)}
    )


def prepare_for_deduplication(sales: DataFrame, once: bool = False) -> DataFrame:
    """Fill addresses and convert dates for matching on `SALE_KEY`. Set `once` if the result is read repeatedly."""
    return with_converted_sale_date(fill_addresses(sales, once))


def clean(sales: DataFrame, deduplicate: bool = False) -> DataFrame:
    """Apply all cleaning steps. Duplicates are kept unless `deduplicate` is set."""
    return finalize_cleaning(
        prepare_for_deduplication(sales, once=deduplicate), deduplicate
    )


def finalize_cleaning(sales: DataFrame, deduplicate: bool = False) -> DataFrame:
    """Apply the cleaning steps that follow `prepare_for_deduplication`."""
    if deduplicate:
        sales = (
            mark_duplicates(sales, SALE_KEY, "unique_id")
            .filter("NOT is_duplicate")
            .select(*sales.columns)
        )
    return drop_columns(
        recode_vacancy(split_owner_address(split_property_address(sales))), RAW_COLUMNS
    )
