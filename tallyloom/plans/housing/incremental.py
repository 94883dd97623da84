"""Incremental updates to the cleaned sales table, without a full rebuild.

A new sale can supply the filled address of existing rows, which can set or clear their duplicate flag. These
effects are limited to one parcel, so only parcels with new sales are reprocessed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.duplicates import mark_duplicates
from tallyloom.operators.joins import join_summary
from tallyloom.plans.housing.cleaning import (
    SALE_KEY,
    fill_addresses,
    recode_vacancy,
    with_converted_sale_date,
)
from tallyloom.scratch import materialize
from tallyloom.sources.merged import MergedTable

# `had_address` distinguishes a source address from an imputed one, which a later sale may still replace.
_SCHEMA = (
    "unique_id bigint, parcel_id string, property_address string, sale_date_converted date, sale_price bigint, "
    "legal_reference string, sold_as_vacant string, is_duplicate boolean, had_address boolean, revision bigint"
)
_ENTRY_COLUMNS = ["unique_id", *SALE_KEY, "sold_as_vacant"]


class CleanedSalesTable:
    """Persisted table of cleaned sales. A merge writes only the rows of affected parcels."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(spark, path, _SCHEMA, _get_latest_revisions)

    def read(self) -> DataFrame:
        """Return one row per record, with its filled address, sale date, recoded vacancy flag and `is_duplicate`."""
        return self._table.read().drop("had_address", "revision")

    def rebuild(self, sales: DataFrame) -> None:
        """Clean `sales` and overwrite the table with the result."""
        self._table.replace(_clean_entries(_entries(sales), revision=0))

    def merge(self, sales: DataFrame) -> None:
        """Insert new `sales` and update the existing rows they affect.

        The merge is idempotent. A `unique_id` must not be resubmitted with different values.
        """
        incoming = _entries(sales)
        group_hashes = materialize(
            incoming.select(_dependency_group_hash().alias("circle")).distinct()
        )
        affected = join_summary(
            self._table.versions().withColumn("circle", _dependency_group_hash()),
            group_hashes,
            ["circle"],
            "semi",
        )
        source_address = F.when(F.col("had_address"), F.col("property_address"))
        to_reprocess = _get_latest_revisions(affected).withColumn(
            "property_address", source_address
        )
        existing = to_reprocess.select(*_ENTRY_COLUMNS).join(
            incoming, "unique_id", "left_anti"
        )
        self._table.merge(
            _clean_entries(
                materialize(existing.unionByName(incoming)),
                revision=self._table.changes() + 1,
            )
        )


def _dependency_group_hash() -> Column:
    """Hash `parcel_id`, or `SALE_KEY` if the parcel is null, so rows that can affect each other share a hash.

    A collision only causes some rows to be reprocessed unnecessarily.
    """
    return F.when(F.col("parcel_id").isNull(), F.xxhash64(*SALE_KEY)).otherwise(
        F.xxhash64("parcel_id")
    )


def _entries(sales: DataFrame) -> DataFrame:
    return recode_vacancy(with_converted_sale_date(sales)).select(*_ENTRY_COLUMNS)


def _clean_entries(entries: DataFrame, revision: int) -> DataFrame:
    with_metadata = entries.withColumns(
        {
            "had_address": F.col("property_address").isNotNull(),
            "revision": F.lit(revision),
        }
    )
    return mark_duplicates(
        fill_addresses(with_metadata, once=True), SALE_KEY, "unique_id"
    )


def _get_latest_revisions(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("unique_id")
        .agg(F.max_by(F.struct("*"), "revision").alias("row"))
        .select("row.*")
    )
