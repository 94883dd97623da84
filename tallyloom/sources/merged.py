"""A merge-on-read table with one row per key, where merge cost is proportional to batch size.

Each batch is reduced to one row per key and appended as a new layer, without reading or rewriting existing rows.
Layers are merged at read time. When too many accumulate, the newest are compacted into one, excluding any layer
much larger than all newer layers combined, so each row is rewritten only a logarithmic number of times.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.scratch import materialize, unique_name
from tallyloom.sources.releases import RUN_DIR, OutputFolder, Release

MAX_LAYERS = 8


class MergedTable:
    """A table stored in an `OutputFolder` with one part per layer. Each commit publishes a release.

    `combine` reduces rows to one per key. Pre-aggregating a subset of the rows with it must not change its result.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.output = OutputFolder(spark, root)
        self.combine = combine
        self._spark = spark
        self._schema = StructType.fromDDL(schema)

    def changes(self) -> int:
        """Return the number of commits to the table."""
        return self.output.latest().number

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later commits do not affect the result."""
        layer_dirs = self.output.latest().parts.values()
        df = self._read(layer_dirs)
        return self._typed(self.combine(df)) if len(layer_dirs) > 1 else df

    def versions(self) -> DataFrame:
        """Read the unmerged rows of all layers, so callers can filter by key before any shuffle."""
        return self._read(self.output.latest().parts.values())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which must have one row per key."""
        release_number = self.changes() + 1
        self.output.publish(Release(release_number, self._write(df, release_number)))

    def merge(self, df: DataFrame) -> None:
        """Merge `df` into the table as a new layer, compacting layers if needed."""
        current_release = self.output.latest()
        release_number = current_release.number + 1
        layers = current_release.parts | self._write(self.combine(df), release_number)
        if (
            len(layers) > MAX_LAYERS
            and len(layers_to_compact := _select_layers_to_compact(list(layers))) > 1
        ):
            layer_dirs = [layers.pop(name) for name in layers_to_compact]
            layers |= self._write(self.combine(self._read(layer_dirs)), release_number)
        self.output.publish(Release(release_number, layers))

    def _read(self, layer_dirs: Iterable[str]) -> DataFrame:
        paths = [f"{self.output.root}/{layer_dir}" for layer_dir in layer_dirs]
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, df: DataFrame, release_number: int) -> dict[str, str]:
        """Write a layer and return its manifest entry, named by release and row count, or {} if it is empty."""
        layer_dir = unique_name(RUN_DIR)
        row_count = materialize(
            self._typed(df), f"{self.output.root}/{layer_dir}"
        ).count()
        return (
            {f"layer_{release_number}_rows_{row_count}": layer_dir} if row_count else {}
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(*self._schema.names).to(self._schema)


def _select_layers_to_compact(layers: list[str]) -> list[str]:
    """Return the newest layers, stopping before one with more than twice the rows of all newer layers combined."""
    row_counts = [int(name.rpartition("_")[2]) for name in layers]
    start = len(layers) - 1
    while start and row_counts[start - 1] <= 2 * sum(row_counts[start:]):
        start -= 1
    return layers[start:]
