"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tallyloom.session import get_shuffle_partitions

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the configured directory for intermediate data and ensure Spark checkpoints to it.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="tallyloom-")
    scratch_dir = scratch_dir.rstrip("/")
    # Spark reads the setting only at startup and may format the URI scheme differently, so compare paths only.
    if urlparse(scratch_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def unique_name(prefix: str) -> str:
    """Append a random unique suffix to `prefix`."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory without creating it."""
    return f"{get_scratch_dir(spark)}/{unique_name(prefix)}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage, preserving partitioning and row order."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to a new Parquet table, by default in the scratch directory, and read it back.

    Unlike a checkpoint, the result has size statistics for join planning and supports column pruning
    and filter pushdown, so it suits results that several queries read in different ways.
    """
    path = path or new_scratch_path(df.sparkSession, "stored")
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize `df` as a bucketed table, so that repeated joins on exactly `keys` do not shuffle it."""
    spark = df.sparkSession
    table_name = unique_name("bucketed")
    n_buckets = get_shuffle_partitions(spark)
    writer = df.repartition(n_buckets, *keys).write.bucketBy(n_buckets, *keys)
    writer.saveAsTable(
        table_name, format="parquet", path=new_scratch_path(spark, "bucketed")
    )
    bucketed = spark.table(table_name)
    # The catalog entry was needed only for bucketing metadata. The table is external, so dropping it keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed
