"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyloom.session import build_session
from tallyloom.sources.tables import SCHEMAS
from tests.event_log import PLAN_EVENTS
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import settings, fetch_sql_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return build_session(
        "tallyloom-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # This zone skipped midnight on 2018-11-04 (DST), which exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(PLAN_EVENTS),
            "spark.eventLog.includeTaskMetricsAccumulators": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample tables at the smallest scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Directory of sample tables with enough rows for statistical checks."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Directory of small edge-case tables with nulls, duplicates, malformed text and extreme values."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Directory of empty tables."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in SCHEMAS}
    )


@pytest.fixture(scope="session")
def delivered_files(spark, sample_dir, tmp_path_factory) -> str:
    """Directory of CSV files written from the sample's csv_lines rows."""
    output_dir = tmp_path_factory.mktemp("delivered")
    query = "SELECT file_name, list(line_text ORDER BY line_no) FROM csv_lines GROUP BY file_name"
    for file_name, lines in fetch_sql_rows(query, sample_dir):
        (output_dir / Path(file_name).name).write_text(
            "\n".join(lines) + "\n", encoding="utf-8"
        )
    return str(output_dir)


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so that small shuffles span several partitions, as they would at scale."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
