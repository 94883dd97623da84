"""Test that streaming tables match batch results regardless of micro-batch boundaries or failure points."""

from datetime import date, datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyloom.sources.releases import OutputFolder
from tallyloom.sources.tables import SCHEMAS
from tallyloom.streaming.epidemic import ContinentDaily, LatestCoverage
from tallyloom.streaming.folding import (
    IncrementalAggregateTable,
    process_available_batches,
    read_feed_stream,
)
from tallyloom.streaming.housing import DeduplicatedSales
from tallyloom.streaming.university import StudentGpas
from tests.support import assert_same_rows, create_df

JAN_1 = datetime(2021, 1, 1)
JAN_2 = datetime(2021, 1, 2)
MAR_1 = datetime(2021, 3, 1)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes each batch as one file in a table's input directory and returns a stream over it."""

    def write_input_files(table_name, *batches):
        input_dir = str(tmp_path / table_name)
        for rows in batches:
            create_df(spark, rows, SCHEMAS[table_name]).coalesce(1).write.mode(
                "append"
            ).parquet(input_dir)
        return read_feed_stream(spark, input_dir, table_name, files_per_batch=1)

    return write_input_files


def make_report_row(
    location, report_time, population=None, cases=None, deaths=None, continent="East"
):
    return (
        continent,
        location,
        report_time,
        population,
        None,
        cases,
        None,
        deaths,
        MAR_1,
    )


def interrupt_and_resume_stream(monkeypatch, start_query, at_change, published):
    """Fail the stream at table commit number `at_change`, then restart it.

    The failure occurs just after that commit is published if `published` is true, and just before otherwise.
    """
    original_publish = OutputFolder.publish
    commit_counter = count(1)

    def publish_with_failure(output, release):
        should_fail = next(commit_counter) == at_change
        if published or not should_fail:
            original_publish(output, release)
        if should_fail:
            raise OSError("stopped for the test")

    monkeypatch.setattr(OutputFolder, "publish", publish_with_failure)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        process_available_batches(start_query())
    process_available_batches(start_query())


@pytest.mark.parametrize("published", [False, True])
def test_continent_totals_count_late_rows_exactly_once(
    spark, tmp_path, deliver, monkeypatch, published
):
    stream = deliver(
        "epi_deaths",
        [
            make_report_row("A", JAN_1, cases=10.0, deaths="1"),
            make_report_row("World", JAN_1, cases=99.0, continent=None),
        ],
        [
            make_report_row("A", MAR_1, cases=float("nan"), deaths="N/A"),
            make_report_row("A", None, cases=5.0),
        ],
        [make_report_row("B", JAN_1.replace(hour=23), cases=30.0, deaths=" 3 ")],
    )
    table = ContinentDaily(spark, str(tmp_path / "table"))
    interrupt_and_resume_stream(monkeypatch, lambda: table.follow(stream), 2, published)
    expected = [
        ("East", date(2021, 1, 1), 2, 40.0, 4, 10.0),
        ("East", date(2021, 3, 1), 1, None, None, None),
    ]
    assert_same_rows(table.read(), expected)


@pytest.mark.parametrize(
    "at_change",
    [pytest.param(3, id="between its tables"), pytest.param(4, id="after both")],
)
def test_coverage_joins_rows_across_batches(
    spark, tmp_path, deliver, monkeypatch, at_change
):
    deaths = deliver(
        "epi_deaths",
        [
            make_report_row("A", JAN_1, 50.0),
            make_report_row("A", MAR_1, 999.0),
            make_report_row("B", JAN_1, 0.0),
            make_report_row("alone", JAN_1),
        ],
        [make_report_row("A", JAN_2, 100.0)],
        [
            make_report_row("A", JAN_2, 200.0),
            make_report_row("A", JAN_2, 900.0, continent=None),
        ],
    )
    vaccinations = deliver(
        "epi_vaccinations",
        [("A", JAN_2, "20", MAR_1), ("B", JAN_1, "", MAR_1)],
        [("A", JAN_1, "5", MAR_1), ("A", JAN_1, "5", MAR_1), (None, JAN_1, "7", MAR_1)],
    )
    table = LatestCoverage(spark, str(tmp_path / "table"))
    interrupt_and_resume_stream(
        monkeypatch,
        lambda: table.follow(deaths, vaccinations),
        at_change,
        published=True,
    )
    assert_same_rows(
        table.read(), [("A", JAN_2, 200.0, 50, 25.0), ("B", JAN_1, 0.0, None, None)]
    )


def test_sales_deduplication_keeps_lowest_id_across_runs(spark, tmp_path, deliver):
    def make_sale_row(unique_id, hour, address=None):
        return (
            unique_id,
            None,
            address,
            JAN_1.replace(hour=hour),
            5,
            "D",
            None,
            None,
            None,
        )

    path = str(tmp_path / "table")
    process_available_batches(
        DeduplicatedSales(spark, path).follow(
            deliver("housing", [make_sale_row(7, 0), make_sale_row(8, 0, "")], [])
        )
    )
    process_available_batches(
        DeduplicatedSales(spark, path).follow(
            deliver("housing", [make_sale_row(3, 13)])
        )
    )
    expected = [
        (3, None, None, 5, date(2021, 1, 1), "D", 2),
        (8, None, "", 5, date(2021, 1, 1), "D", 1),
    ]
    assert_same_rows(DeduplicatedSales(spark, path).read(), expected)


def test_gpas_update_incrementally_from_grade_stream(
    spark, tmp_path, deliver, monkeypatch
):
    def make_grade_rows(*grades):
        return [("2021A", course, sid, None, grade) for sid, course, grade in grades]

    course_credits = [("BIO", "3"), ("ART", "0.5"), ("ART", "0.5"), ("TBA", "TBA")]
    courses_df = create_df(
        spark,
        [(None, course, None, credits) for course, credits in course_credits],
        SCHEMAS["courses"],
    )
    stream = deliver(
        "grades",
        make_grade_rows(
            (1, "BIO", "A"), (2, "TBA", "A"), (3, "GONE", "A"), (None, "BIO", "A")
        ),
        make_grade_rows((1, "ART", "W"), (4, "BIO", "W")),
    )
    table = StudentGpas(spark, str(tmp_path / "table"))
    interrupt_and_resume_stream(
        monkeypatch, lambda: table.follow(stream, courses_df), 2, published=True
    )
    assert_same_rows(
        table.read(), [(1, 3, 4.0, 3.0), (2, 1, None, None), (4, 1, 3.0, None)]
    )


def test_incremental_table_rejects_out_of_sequence_batch_id(spark, tmp_path):
    table = IncrementalAggregateTable(
        spark, str(tmp_path), "id bigint, n bigint", ["id"], {"n": "sum"}
    )
    with pytest.raises(RuntimeError, match="expects batch 0"):
        table.fold(spark.range(1).withColumn("n", F.lit(1)), batch_id=5)


def test_small_batch_writes_only_affected_keys(spark, tmp_path):
    table = IncrementalAggregateTable(
        spark, str(tmp_path), "id bigint, n bigint", ["id"], {"n": "sum"}
    )
    table.fold(spark.range(20_000).withColumn("n", F.lit(1)), batch_id=0)
    files_before = set(table.table.read().inputFiles())
    table.fold(spark.range(50).selectExpr("id % 25 * 777 AS id", "1 AS n"), batch_id=1)
    files_after = set(table.table.read().inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() == 25
    )
    assert_same_rows(table.table.read().groupBy("n").count(), [(1, 19_975), (3, 25)])
