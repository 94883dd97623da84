"""A Parquet table that is updated incrementally by overwriting only the affected partitions."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.functions.dates import year_month_key
from tallyloom.scratch import unique_name
from tallyloom.sources.files import Folder
from tallyloom.sources.releases import RUN_DIR, OutputFolder, Release


class Partitioning(NamedTuple):
    """A partition column's name and expression, which must yield a non-null, low-cardinality integer."""

    name: str
    number: Column


def by_month(timestamp_col: str) -> Partitioning:
    """Partition by calendar month, assigning nulls to partition 0."""
    return Partitioning("month", F.zeroifnull(year_month_key(timestamp_col)))


class PartitionedTable:
    """A table stored in an `OutputFolder` with one part per partition. Each commit publishes a release."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str, partitioning: Partitioning
    ):
        self.output = OutputFolder(spark, root)
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._partitioning = partitioning

    def changes(self) -> int:
        """Return the number of commits to the table."""
        return self.output.latest().number

    def partitions(self) -> list[int]:
        """List the non-empty partitions."""
        return sorted(map(self._number, self.output.latest().parts))

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later commits do not affect the result."""
        parts = self.output.latest().parts
        paths = [
            f"{self.output.root}/{parts[name]}"
            for name in self._among(parts, partitions)
        ]
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def replace(self, df: DataFrame, partitions: Collection[int] | None = None) -> None:
        """Overwrite the given partitions with `df`, or the whole table if `partitions` is None."""
        current_release = self.output.latest()
        replaced_parts = self._among(current_release.parts, partitions)
        retained_parts = {
            name: path
            for name, path in current_release.parts.items()
            if name not in replaced_parts
        }
        new_parts = self._write(df)
        if conflicting_parts := new_parts.keys() & retained_parts.keys():
            raise ValueError(
                f"Rows fall into partitions {sorted(conflicting_parts)}, which are not being replaced"
            )
        self.output.publish(
            Release(current_release.number + 1, retained_parts | new_parts)
        )

    def _write(self, df: DataFrame) -> dict[str, str]:
        column, partition_expr = self._partitioning
        run_id = unique_name(RUN_DIR)
        path = f"{self.output.root}/{run_id}"
        output_df = (
            df.select(*self._schema.names)
            .to(self._schema)
            .withColumn(column, partition_expr)
        )
        # Rebalancing splits large partitions across tasks and writes each small partition as a single file.
        output_df.hint("rebalance", column).write.partitionBy(column).parquet(path)
        return {
            name: f"{run_id}/{name}"
            for name in Folder(self._spark, path).names()
            if name.startswith(f"{column}=")
        }

    def _among(
        self, parts: Collection[str], partitions: Collection[int] | None
    ) -> set[str]:
        if partitions is None:
            return set(parts)
        requested_partitions = set(partitions)
        return {name for name in parts if self._number(name) in requested_partitions}

    def _number(self, part: str) -> int:
        column, _, value = part.partition("=")
        if column != self._partitioning.name:
            raise ValueError(
                f"{self.output.root} is partitioned by {column}, not by {self._partitioning.name}"
            )
        return int(value)
