"""Atomic publishing of Parquet outputs.

Overwriting Parquet in place exposes partial writes to readers and loses the old data if the job fails. Instead,
each run writes to a new directory and then commits a small numbered manifest listing the directories to read.
Until the manifest exists, readers see the previous release. Nothing is ever deleted.
"""

import json
import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.scratch import materialize, unique_name
from tallyloom.session import run_concurrently
from tallyloom.sources.files import Folder

# Name prefix for run directories.
RUN_DIR = "run"

_log = logging.getLogger(__name__)


class Release(NamedTuple):
    """A release number, starting at 1, and the directory of each part relative to the output root."""

    number: int
    parts: dict[str, str]


class StagedRelease:
    """The unpublished outputs of a run in progress."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._folder = unique_name(RUN_DIR)
        self.parts: dict[str, str] = {}

    def reserve(self, name: str) -> str:
        """Register output `name` in the release and return the path to write it to."""
        self.parts[name] = f"{self._folder}/{name}"
        return f"{self._root}/{self.parts[name]}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write an output and return the materialized DataFrame, so downstream steps do not recompute it."""
        materialized_df = materialize(df, self.reserve(name))
        _log.info("Wrote %s", name)
        return materialized_df

    def write_split(
        self, df: DataFrame, condition: Column, true_name: str, false_name: str
    ) -> dict[str, DataFrame]:
        """Write rows matching `condition` to output `true_name` and all others to `false_name`, in a single pass."""
        split_dir = f"{self._folder}/{true_name}_or_{false_name}"
        labelled_df = df.withColumn(
            "output", F.when(condition, true_name).otherwise(false_name)
        )
        labelled_df.write.partitionBy("output").parquet(f"{self._root}/{split_dir}")
        written_partitions = Folder(self._spark, f"{self._root}/{split_dir}").names()
        outputs = {}
        for name in (true_name, false_name):
            if f"output={name}" in written_partitions:
                self.parts[name] = f"{split_dir}/output={name}"
                outputs[name] = self._spark.read.schema(df.schema).parquet(
                    f"{self._root}/{self.parts[name]}"
                )
            else:
                outputs[name] = self.write(name, df.limit(0))
        return outputs

    def write_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent outputs concurrently."""
        return run_concurrently(
            self._spark, lambda name: self.write(name, builders[name]()), builders
        )


class OutputFolder:
    """A directory of named Parquet outputs that are replaced atomically. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._listings = Folder(spark, f"{self.root}/_releases")
        self._seen = 0

    def latest(self) -> Release:
        """Return the latest published release, or an empty release numbered 0 if there is none."""
        number = self._seen or max(
            (int(name.removesuffix(".json")) for name in self._listings.names()),
            default=0,
        )
        # Streams publish one release per batch, so after the initial listing only probe for subsequent manifests.
        while self._listings.has(_manifest_name(number + 1)):
            number += 1
        self._seen = number
        return Release(
            number,
            json.loads(self._listings.read(_manifest_name(number))) if number else {},
        )

    def publish(self, release: Release) -> None:
        """Commit the manifest for `release`. Fails if another run has already published the same number."""
        self._listings.create(
            _manifest_name(release.number), json.dumps(release.parts, indent=1)
        )
        _log.info("Published release %d of %s", release.number, self.root)

    def read(self, name: str) -> DataFrame:
        """Read output `name` from the latest release."""
        parts = self.latest().parts
        if name not in parts:
            raise KeyError(
                f"{self.root} has no output {name!r}; it has {sorted(parts)}"
            )
        return self.spark.read.parquet(f"{self.root}/{parts[name]}")

    def unused_folders(self) -> list[str]:
        """List run directories not referenced by the latest release. Call only when no run is in progress."""
        referenced_dirs = {path.split("/")[0] for path in self.latest().parts.values()}
        run_dirs = (
            name
            for name in Folder(self.spark, self.root).names()
            if name.startswith(f"{RUN_DIR}_")
        )
        return [
            f"{self.root}/{name}" for name in run_dirs if name not in referenced_dirs
        ]

    @contextmanager
    def replacing(self) -> Iterator[StagedRelease]:
        """Stage a run's outputs, replacing the previous release only if the block exits without error."""
        number = self.latest().number + 1
        staged_release = StagedRelease(self.spark, self.root)
        yield staged_release
        self.publish(Release(number, staged_release.parts))


def _manifest_name(release_number: int) -> str:
    return f"{release_number:012d}.json"
