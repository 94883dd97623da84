"""Epidemic queries over a data directory. Queries that write output use a new directory on shared storage."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import timestamp_ntz_literal
from tallyloom.operators.ordering import sort_rows
from tallyloom.plans.epidemic import coverage, feeds, job, reports, running, trend
from tallyloom.scratch import new_scratch_path
from tallyloom.sources.catalog import register_external_tables
from tallyloom.sources.tables import read_table


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's daily cases, deaths and population, sorted by location and date."""
    return reports.daily_series(_read_deaths(spark, data_dir))


def fatality_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily case fatality percentage for countries whose name contains 'states'."""
    return reports.fatality_rate(_read_deaths(spark, data_dir))


def infection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative infection percentage by day for countries whose name contains 'states'."""
    return reports.infection_rate(_read_deaths(spark, data_dir))


def peak_infection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by the peak percentage of their population reported infected."""
    return reports.peak_infection(_read_deaths(spark, data_dir))


def deaths_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by their maximum cumulative death count."""
    return reports.deaths_by_country(_read_deaths(spark, data_dir))


def deaths_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank continents and other rollups by their maximum cumulative death count."""
    return reports.deaths_by_region(_read_deaths(spark, data_dir))


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return worldwide cases, deaths and death percentage."""
    return reports.global_totals(_read_deaths(spark, data_dir))


def global_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return worldwide new cases, new deaths and death percentage for each day."""
    return reports.global_daily(_read_deaths(spark, data_dir))


def seven_day_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's rolling seven-day cases, deaths, incidence and growth."""
    return trend.seven_day_trend(_read_deaths(spark, data_dir))


def running_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's running vaccination total, sorted by location and date."""
    return sort_rows(
        running.running_vaccinations(*_read_feeds(spark, data_dir)),
        reports.LOCATION_DATE_KEY,
    )


def vaccination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's running vaccination total and its percentage of the population."""
    return coverage.with_vaccinated_pct(
        running.running_vaccinations(*_read_feeds(spark, data_dir))
    )


def coverage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage vaccination coverage in a catalog table with an explicit schema and read it back."""
    table = f"{register_external_tables(spark, data_dir, [])}.{job.COVERAGE_TABLE}"
    return coverage.stage_coverage(
        running.running_vaccinations(*_read_feeds(spark, data_dir)), table
    )


def coverage_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running vaccination totals through a view over the feeds' catalog tables."""
    database = register_external_tables(spark, data_dir, job.FEEDS)
    qualified_names = (f"{database}.{name}" for name in (job.COVERAGE_VIEW, *job.FEEDS))
    return running.publish_running_view(spark, *qualified_names)


def coverage_refresh(
    spark: SparkSession, data_dir: str, built_on: date = date(2021, 4, 1)
) -> DataFrame:
    """Build the coverage table as of `built_on`, refresh it with all rows loaded since, and return it."""
    table = coverage.coverage_table(spark, new_scratch_path(spark, "coverage"))
    deaths, vaccinations = _read_feeds(spark, data_dir)
    coverage.build_coverage(table, deaths, vaccinations, until=built_on)
    coverage.refresh_coverage(table, deaths, vaccinations, since=built_on)
    return table.read()


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both feeds and return the quarantined row count per feed and finding."""
    return feeds.validate_feeds(
        *_read_feeds(spark, data_dir), new_scratch_path(spark, "validated")
    )


def reports_upsert(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = (date(2021, 1, 1), date(2021, 3, 1)),
) -> DataFrame:
    """Upsert reports in batches and return each one's latest revision. Each of `cutoffs` starts a new batch."""
    output_dir = new_scratch_path(spark, "reports")
    deaths = _read_deaths(spark, data_dir)
    batch_id_col = sum(
        (
            (F.col("loaded_at") >= timestamp_ntz_literal(cutoff)).cast("int")
            for cutoff in cutoffs
        ),
        F.lit(0),
    )
    for batch_id in range(len(cutoffs) + 1):
        feeds.upsert_load(
            deaths.filter(batch_id_col == batch_id), f"load_{batch_id}", output_dir
        )
    return feeds.reports_table(spark, output_dir).read()


def reporting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full reporting job and return the union of its four summary reports."""
    return job.run_reporting(
        spark,
        register_external_tables(spark, data_dir, job.FEEDS),
        new_scratch_path(spark, "dashboard"),
    )


def _read_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "epi_deaths")


def _read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _read_deaths(spark, data_dir), read_table(
        spark, data_dir, "epi_vaccinations"
    )
