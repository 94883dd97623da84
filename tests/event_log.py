"""Collect task metrics for all stages from the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

# These events contain full query plans and would make up most of the log.
PLAN_EVENTS = [
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]

# Lower the size thresholds and disable automatic broadcast joins so that a few thousand rows behave like a large table.
LARGE_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.minPartitionNum": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@dataclass
class ExecutionMetrics:
    """Maximum shuffle records read by a single task, number of shuffle-writing stages, and total row counts."""

    most_rows_read: int = 0
    shuffles: int = 0
    rows_scanned: int = 0
    rows_shuffled: int = 0


@contextmanager
def watch_tasks(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Collect metrics for the tasks run inside the context. The yielded object is populated on exit."""
    metrics = ExecutionMetrics()
    start_offset = _flush_event_log(spark).stat().st_size
    yield metrics
    with _flush_event_log(spark).open("rb") as log:
        log.seek(start_offset)
        task_end_events = [
            json.loads(line)
            for line in log
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
        ]
    tasks = [
        (event["Stage ID"], event["Task Metrics"])
        for event in task_end_events
        if "Task Metrics" in event
    ]
    metrics.most_rows_read = max(
        task["Shuffle Read Metrics"]["Total Records Read"] for _, task in tasks
    )
    metrics.shuffles = len(
        {
            stage
            for stage, task in tasks
            if task["Shuffle Write Metrics"]["Shuffle Records Written"]
        }
    )
    metrics.rows_scanned = sum(
        task["Input Metrics"]["Records Read"] for _, task in tasks
    )
    metrics.rows_shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for _, task in tasks
    )


def _flush_event_log(spark: SparkSession) -> Path:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return next(
        Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
            "*.inprogress"
        )
    )
