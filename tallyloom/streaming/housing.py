"""Streaming deduplication of property sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyloom.plans.housing.cleaning import SALE_KEY, with_converted_sale_date
from tallyloom.streaming.folding import IncrementalAggregateTable


class DeduplicatedSales:
    """One row per sale, with its minimum `unique_id` and record count. Missing addresses are not imputed."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "unique_id bigint, parcel_id string, property_address string, sale_price bigint, "
            "sale_date_converted date, legal_reference string, n_entries bigint"
        )
        self._sales = IncrementalAggregateTable(
            spark,
            path,
            schema,
            keys=SALE_KEY,
            aggregates={"unique_id": "min", "n_entries": "sum"},
        )

    def follow(self, sales: DataFrame) -> DataStreamWriter:
        """Return a stream writer that updates the table from incoming sale records."""
        return self._sales.follow(
            with_converted_sale_date(sales).selectExpr(
                "unique_id", *SALE_KEY, "1 AS n_entries"
            )
        )

    def read(self) -> DataFrame:
        """Read the deduplicated sales as of the latest batch."""
        return self._sales.table.read()
