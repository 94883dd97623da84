"""Simulate executor loss by dropping part of every shuffle's map output, forcing Spark to recompute it."""

from collections.abc import Callable, Iterable
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tallyloom.sources.tables import table_path
from tests.support import assert_same_rows, collect_rows, settings

# Force shuffle joins and multiple tasks per shuffle, so that only part of the map output is lost.
_MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def split_tables_into_files(
    spark: SparkSession, data_dir: str, table_names: Iterable[str], output_dir: Path
) -> str:
    """Copy each named table into multiple files so that reading it takes several tasks, and return `output_dir`."""
    for name in table_names:
        spark.read.parquet(table_path(data_dir, name)).repartition(3).write.parquet(
            table_path(output_dir, name)
        )
    return str(output_dir)


def assert_recovers_from_shuffle_loss(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> None:
    """Assert `job` returns the same rows if alternate map outputs are lost before each write, checkpoint and result."""
    context = spark.sparkContext._jsc.sc()
    tracker = context.env().mapOutputTracker()
    block_manager_id = context.env().blockManager().blockManagerId()
    original_checkpoint = ClassicDataFrame.checkpoint
    count_outputs = tracker.getNumAvailableOutputs
    recomputed = []

    def run_with_shuffle_loss(df: DataFrame) -> DataFrame:
        first_shuffle_id = context.newShuffleId()
        df._jdf.queryExecution().toRdd().count()
        output_counts = {
            shuffle: count_outputs(shuffle)
            for shuffle in range(first_shuffle_id, context.newShuffleId())
        }
        for shuffle, count in output_counts.items():
            for map_index in range(0, count, 2):
                tracker.unregisterMapOutput(shuffle, map_index, block_manager_id)
        # Checkpointing reruns the same physical plan, so it mixes surviving and recomputed map output.
        result_df = original_checkpoint(df)
        recomputed.extend(
            shuffle
            for shuffle, count in output_counts.items()
            if count_outputs(shuffle) == count > 1
        )
        return result_df

    patched_write = property(lambda df: DataFrameWriter(run_with_shuffle_loss(df)))
    with settings(spark, _MULTI_PARTITION_CONF):
        baseline_rows = collect_rows(job())
        with patch.multiple(
            ClassicDataFrame, checkpoint=run_with_shuffle_loss, write=patched_write
        ):
            recovered_rows = collect_rows(run_with_shuffle_loss(job()))
    assert baseline_rows and recomputed, "No shuffle was partly computed again"
    assert_same_rows(recovered_rows, baseline_rows)
