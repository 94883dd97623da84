"""Test that incremental merges are idempotent and match a full rebuild."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyloom.functions.dates import timestamp_ntz_literal
from tallyloom.plans.epidemic import coverage, feeds, queries
from tallyloom.plans.epidemic.sql import COVERAGE_REFRESH, REPORTS_UPSERT
from tallyloom.plans.housing.incremental import CleanedSalesTable
from tallyloom.plans.housing.sql import INCREMENTAL_CLEAN
from tallyloom.sources.tables import SCHEMAS, read_table
from tests.event_log import LARGE_DATA_SETTINGS, watch_tasks
from tests.support import assert_matches_sql, assert_same_rows, create_df, settings


def test_upsert_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    deaths = read_table(spark, odd_dir, "epi_deaths")
    for batch in (2, 0, 1, 0):
        feeds.upsert_load(
            deaths.filter(f"pmod(hash(*), 3) = {batch}"), f"load_{batch}", str(tmp_path)
        )
    assert_matches_sql(
        feeds.reports_table(spark, str(tmp_path)).read(), REPORTS_UPSERT, odd_dir
    )
    n_rejected = sum(
        feeds.missing_key_output(spark, str(tmp_path), f"load_{i}").read("rows").count()
        for i in range(3)
    )
    assert (
        n_rejected
        == deaths.filter("location_name IS NULL OR report_date IS NULL").count()
    )


def test_coverage_refresh_is_incremental_and_idempotent(spark, odd_dir, tmp_path):
    def read_feeds_before(cutoff):
        is_loaded = F.col("loaded_at") < timestamp_ntz_literal(cutoff)
        return [
            read_table(spark, odd_dir, name).filter(is_loaded)
            for name in ("epi_deaths", "epi_vaccinations")
        ]

    first_cutoff = date(2021, 1, 15)
    second_cutoff = date(2021, 4, 1)
    end = date(2022, 1, 1)
    table = coverage.coverage_table(spark, str(tmp_path))
    coverage.build_coverage(table, *read_feeds_before(end), until=first_cutoff)
    for since, until in [
        (first_cutoff, second_cutoff),
        (second_cutoff, end),
        (second_cutoff, end),
        (end, end),
    ]:
        coverage.refresh_coverage(table, *read_feeds_before(until), since=since)
    assert_matches_sql(table.read(), COVERAGE_REFRESH, odd_dir)


def test_late_arriving_row_updates_totals_without_rewriting_earlier_partitions(
    spark, tmp_path
):
    days = [datetime(2021, month, 1) for month in (1, 2, 3)]
    late_load_time = datetime(2021, 4, 2)
    deaths = create_df(
        spark,
        [("East", "A", day, 100.0, *[None] * 4, day) for day in days],
        SCHEMAS["epi_deaths"],
    )
    doses = [
        ("A", days[0], "1", days[0]),
        ("A", days[1], "20", late_load_time),
        ("A", days[2], None, days[2]),
    ]
    vaccinations = create_df(spark, doses, SCHEMAS["epi_vaccinations"])
    table = coverage.coverage_table(spark, str(tmp_path))
    coverage.build_coverage(table, deaths, vaccinations, until=date(2021, 4, 1))
    january_files = table.read([202101]).inputFiles()
    coverage.refresh_coverage(table, deaths, vaccinations, since=date(2021, 4, 1))
    assert_same_rows(
        table.read().select("report_date", "running_vaccinations"),
        zip(days, [1, 21, 21], strict=True),
    )
    assert table.read([202101]).inputFiles() == january_files


def test_refresh_without_broadcast_matches_full_build_on_nulls_and_duplicates(
    spark, odd_dir
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(
            queries.coverage_refresh(spark, odd_dir), COVERAGE_REFRESH, odd_dir
        )


def create_synthetic_feeds(spark, num_rows: int, location_expr: str):
    """Create report and vaccination feeds with one row per minute. The second half is loaded on 1 April 2021."""
    keys = spark.range(num_rows, numPartitions=8).selectExpr(
        "id",
        f"{location_expr} AS location_name",
        "timestamp_ntz'2021-03-01' + id * INTERVAL 1 MINUTE AS report_date",
        f"if(id < {num_rows // 2}, timestamp_ntz'2021-03-31', timestamp_ntz'2021-04-01') AS loaded_at",
    )
    reports = keys.selectExpr("*", "'East' AS continent", "double(id) AS population")
    return reports, keys.selectExpr("*", "'1' AS new_vaccinations")


def test_joined_rows_are_shuffled_only_on_write(spark, tmp_path):
    num_rows, cutoff = 20_000, date(2021, 4, 1)
    table = coverage.coverage_table(spark, str(tmp_path))
    inputs = create_synthetic_feeds(spark, num_rows, "string(id % 20)")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with watch_tasks(spark) as build_metrics:
            coverage.build_coverage(table, *inputs, until=cutoff)
        with watch_tasks(spark) as refresh_metrics:
            coverage.refresh_coverage(table, *inputs, since=cutoff)
    # Each step shuffles its half of both feeds and of the joined rows. A refresh also shuffles both feeds once and
    # the stored rows twice to join them to each location's restart date, and rewrites the month's stored rows.
    assert build_metrics.rows_shuffled < 3.1 * num_rows / 2
    assert refresh_metrics.rows_shuffled < 8.1 * num_rows / 2


@pytest.mark.parametrize(("hot", "lengths"), [("'Hot'", [12_000]), ("NULL", [])])
def test_refresh_distributes_skewed_location_across_tasks(
    spark, tmp_path, hot, lengths
):
    inputs = create_synthetic_feeds(
        spark, 18_000, f"if(id % 3 = 0, string(id % 300), {hot})"
    )
    table = coverage.coverage_table(spark, str(tmp_path))
    cutoff = date(2021, 4, 1)
    with settings(spark, LARGE_DATA_SETTINGS):
        coverage.build_coverage(table, *inputs, until=cutoff)
        with watch_tasks(spark) as metrics:
            coverage.refresh_coverage(table, *inputs, since=cutoff)
    expected = [
        (total + 1,) for length in [*lengths, *[60] * 100] for total in range(length)
    ]
    assert_same_rows(table.read().select("running_vaccinations"), expected)
    assert metrics.most_rows_read < 4000


def test_sales_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    sales = read_table(spark, odd_dir, "housing")
    table = CleanedSalesTable(spark, str(tmp_path))
    for batch in (2, 0, 1, 0):
        table.merge(sales.filter(f"pmod(unique_id, 3) = {batch}"))
    assert_matches_sql(table.read(), INCREMENTAL_CLEAN, odd_dir)


def test_sales_merge_recomputes_imputed_addresses_and_duplicate_flags(spark, tmp_path):
    def create_sales(*entries):
        return create_df(
            spark,
            [(sale_id, "P", address, *[None] * 6) for sale_id, address in entries],
            SCHEMAS["housing"],
        )

    table = CleanedSalesTable(spark, str(tmp_path))
    columns = ["unique_id", "property_address", "is_duplicate"]
    table.rebuild(create_sales((1, "B"), (2, None)))
    assert_same_rows(table.read().select(columns), [(1, "B", False), (2, "B", True)])
    table.merge(create_sales((3, "A")))
    assert_same_rows(
        table.read().select(columns), [(1, "B", False), (2, "A", False), (3, "A", True)]
    )


def test_refresh_resumes_from_total_that_overflows_bigint(spark, tmp_path):
    days = [datetime(2021, 1, day) for day in (1, 2, 3, 4)]
    late_load_time = datetime(2021, 4, 2)
    deaths = create_df(
        spark,
        [("East", "A", day, 100.0, *[None] * 4, day) for day in days],
        SCHEMAS["epi_deaths"],
    )
    doses = zip(
        "AAAA",
        days,
        [str(2**63 - 1), "5", "7", "-20"],
        [*days[:2], late_load_time, late_load_time],
        strict=True,
    )
    vaccinations = create_df(spark, doses, SCHEMAS["epi_vaccinations"])
    table = coverage.coverage_table(spark, str(tmp_path))
    coverage.build_coverage(table, deaths, vaccinations, until=date(2021, 4, 1))
    coverage.refresh_coverage(table, deaths, vaccinations, since=date(2021, 4, 1))
    expected = zip(days, [2**63 - 1, None, None, 2**63 - 9], strict=True)
    assert_same_rows(
        table.read().select("report_date", "running_vaccinations"), expected
    )


def test_sales_merge_writes_only_affected_parcels(spark, tmp_path):
    def create_sales(ids):
        return create_df(
            spark,
            [(n, f"P{n % 1000}", f"{n} Elm St", *[None] * 6) for n in ids],
            SCHEMAS["housing"],
        )

    table = CleanedSalesTable(spark, str(tmp_path))
    table.rebuild(create_sales(range(2000)))
    files_before = set(table.read().inputFiles())
    table.merge(create_sales(range(2000, 2030)))
    files_after = set(table.read().inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() == 90
    )
    assert table.read().count() == 2030
