"""Incremental aggregation of a stream into a table, with exactly-once semantics.

Rows may arrive arbitrarily late, so no watermark could evict state, and Spark's state store would grow
without bound on the executors. State is persisted in the table instead: each micro-batch merges in the
partial aggregates for its own keys.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyloom.sources.merged import MergedTable
from tallyloom.sources.tables import SCHEMAS


def read_feed_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from `path` using the declared schema of `table_name`."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def process_available_batches(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


class IncrementalAggregateTable:
    """A table with one row per key, aggregated over all processed batches.

    `aggregates` maps columns to 'sum', 'min' or 'max', which can be reapplied to partial aggregates.
    `derived` columns are computed from the aggregated columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        aggregates: Mapping[str, str],
        derived: Mapping[str, Column] | None = None,
    ):
        self.table = MergedTable(spark, path, schema, self._combine)
        self._keys = keys
        self._aggregates = [
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in aggregates.items()
        ]
        self._derived = dict(derived or {})

    def follow(
        self,
        df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None] | None = None,
    ) -> DataStreamWriter:
        """Return a stream writer that merges each batch. Pass `batch_handler` if batches need preprocessing.

        The checkpoint is stored inside the table directory, so it always stays with the data.
        """
        writer = df.writeStream.option(
            "checkpointLocation", f"{self.table.output.root}/_progress"
        )
        return writer.foreachBatch(batch_handler or self.fold)

    def fold(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch idempotently, skipping it if Spark replays an already committed batch after a restart."""
        if self.lacks(batch_id):
            self.table.merge(batch_df)

    def lacks(self, batch_id: int) -> bool:
        """Return whether a batch is unmerged. Each batch is one atomic commit, so the commit count is the next ID."""
        next_id = self.table.changes()
        if batch_id not in (next_id, next_id - 1):
            raise RuntimeError(
                f"{self.table.output.root} expects batch {next_id}, but its stream is at {batch_id}"
            )
        return batch_id == next_id

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._keys).agg(*self._aggregates).withColumns(self._derived)
