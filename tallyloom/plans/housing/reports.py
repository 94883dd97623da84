"""Data quality and price reports for property sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import to_calendar_date
from tallyloom.functions.text import split_first
from tallyloom.operators.cleaning import peers_of_gaps
from tallyloom.operators.duplicates import find_duplicates
from tallyloom.operators.joins import union_by_name
from tallyloom.operators.quantiles import box_stats
from tallyloom.operators.summaries import count_conditions, unpivot_counts, value_counts
from tallyloom.plans.housing.cleaning import (
    OWNER_MAX_PARTS,
    OWNER_SEPARATORS,
    SALE_KEY,
    VACANCY_FLAGS,
    prepare_for_deduplication,
)


def vacancy_counts(sales: DataFrame) -> DataFrame:
    """Count each raw value of the vacancy flag, least frequent first."""
    return value_counts(sales, "sold_as_vacant").orderBy("n", "sold_as_vacant")


def address_candidates(sales: DataFrame) -> DataFrame:
    """Pair each sale that has a null address with every other sale of its parcel, for review."""
    pairs = peers_of_gaps(
        sales, "property_address", key="parcel_id", row_id="unique_id"
    )
    return pairs.selectExpr(
        "unique_id",
        "peer_id AS peer_unique_id",
        "parcel_id",
        "peer_value AS filled_address",
    )


def duplicates(prepared_sales: DataFrame) -> DataFrame:
    """Return the duplicate records of each sale, excluding the first occurrence, sorted by address."""
    entries = prepared_sales.select("unique_id", *SALE_KEY)
    return find_duplicates(entries, SALE_KEY, "unique_id").orderBy(
        "property_address", "unique_id"
    )


def cleaning_audit(sales: DataFrame) -> DataFrame:
    """Count the rows that each cleaning step would change or cannot handle, without modifying the data."""
    row_checks = {
        "time_dropped": F.col("sale_date")
        != to_calendar_date("sale_date").cast("timestamp_ntz"),
        "owner_unsplit": F.regexp_count("owner_address", F.lit(f"[{OWNER_SEPARATORS}]"))
        >= OWNER_MAX_PARTS,
        "flag_recoded": F.col("sold_as_vacant").isin(*VACANCY_FLAGS),
    }
    entry_counts = (
        prepare_for_deduplication(sales).groupBy(*SALE_KEY).agg(F.count("*").alias("n"))
    )
    sale_metrics = entry_counts.selectExpr(
        "sum(n) FILTER (WHERE property_address IS NULL) AS address_missing",
        "sum(n) FILTER (WHERE NOT contains(property_address, ',')) AS no_comma",
        "sum(n - 1) AS duplicate",
    )
    parcels = (
        sales.filter("parcel_id IS NOT NULL")
        .groupBy("parcel_id")
        .agg(
            F.expr("count_if(property_address IS NULL) AS gaps"),
            F.expr("min(property_address) AS lowest"),
            F.expr("max(property_address) AS highest"),
        )
    )
    parcel_metrics = parcels.selectExpr(
        "sum(gaps) FILTER (WHERE lowest IS NOT NULL) AS address_filled",
        "sum(gaps) FILTER (WHERE lowest < highest) AS address_conflict",
    )
    unpivoted_metrics = (
        unpivot_counts(counts.fillna(0), "finding", "n_rows")
        for counts in (parcel_metrics, sale_metrics)
    )
    return union_by_name(
        [count_conditions(sales, row_checks, "finding", "n_rows"), *unpivoted_metrics]
    )


def city_price_stats(sales: DataFrame) -> DataFrame:
    """Compute exact price quartiles and outlier counts per city over deduplicated sales."""
    distinct_sales = prepare_for_deduplication(sales).select(*SALE_KEY).distinct()
    _, city = split_first("property_address", ",", trim=True)
    price_stats = box_stats(
        distinct_sales.withColumn("city", city), "sale_price", by=["city"]
    )
    return price_stats.drop("whisker_low", "whisker_high")
