"""CLI commands for the jobs. Each keyword parameter becomes a command-line option."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.epidemic import coverage, feeds
from tallyloom.plans.epidemic.job import FEEDS, run_reporting
from tallyloom.plans.epidemic.reports import DEFAULT_NAME_SUBSTRING
from tallyloom.plans.films import loading as film_loading
from tallyloom.plans.films.job import run_exploration
from tallyloom.plans.housing.incremental import CleanedSalesTable
from tallyloom.plans.housing.job import run_cleaning
from tallyloom.plans.university.job import run_outcomes
from tallyloom.plans.university.loading import load_raw_files, with_dataset
from tallyloom.plans.university.teaching import DEFAULT_TERM
from tallyloom.sources.catalog import register_external_tables, scan_table
from tallyloom.sources.delimited import read_lines
from tallyloom.sources.headers import load_by_header
from tallyloom.sources.releases import OutputFolder
from tallyloom.sources.tables import read_parquet
from tallyloom.streaming.epidemic import ContinentDaily, LatestCoverage
from tallyloom.streaming.folding import process_available_batches, read_feed_stream
from tallyloom.streaming.housing import DeduplicatedSales
from tallyloom.streaming.university import StudentGpas


def epidemic(
    spark: SparkSession,
    *,
    output: str,
    database: str = "",
    data: str = "",
    name_part: str = DEFAULT_NAME_SUBSTRING,
) -> DataFrame:
    """Build the epidemic dashboard's tables and view.

    Both feeds are read from either the catalog database DATABASE or the data directory DATA. Daily rates are
    reported for countries whose name contains NAME_PART.
    """
    _require_exactly_one(database=database, data=data)
    return run_reporting(
        spark,
        database or register_external_tables(spark, data, FEEDS),
        output,
        name_part,
    )


def validate_feeds(spark: SparkSession, *, database: str, output: str) -> DataFrame:
    """Split both epidemic feeds in DATABASE into valid and quarantined rows."""
    return feeds.validate_feeds(*_read_feeds(spark, database), output)


def merge_reports(
    spark: SparkSession, *, load: str, load_name: str, output: str
) -> DataFrame:
    """Upsert the Parquet files at LOAD into the reports table, keeping the latest revision of each report."""
    feeds.upsert_load(read_parquet(spark, load, "epi_deaths"), load_name, output)
    return feeds.reports_table(spark, output).read()


def refresh_coverage(
    spark: SparkSession, *, database: str, since: str, output: str
) -> DataFrame:
    """Incrementally refresh the coverage table with rows loaded on or after SINCE (YYYY-MM-DD).

    If the table does not exist yet, it is first built from the earlier rows.
    """
    table = coverage.coverage_table(spark, output)
    start_date = date.fromisoformat(since)
    if not table.changes():
        coverage.build_coverage(table, *_read_feeds(spark, database), until=start_date)
    coverage.refresh_coverage(table, *_read_feeds(spark, database), since=start_date)
    return table.read()


def housing(
    spark: SparkSession,
    *,
    output: str,
    table: str = "",
    data: str = "",
    deduplicate: bool = False,
) -> DataFrame:
    """Clean the property sales in the catalog table TABLE or the data directory DATA."""
    _require_exactly_one(table=table, data=data)
    return run_cleaning(
        spark,
        table or f"{register_external_tables(spark, data, ['housing'])}.housing",
        output,
        deduplicate,
    )


def merge_sales(spark: SparkSession, *, load: str, output: str) -> DataFrame:
    """Merge sales from the Parquet files at LOAD into the cleaned table."""
    table = CleanedSalesTable(spark, output)
    table.merge(read_parquet(spark, load, "housing"))
    return table.read()


def films(spark: SparkSession, *, files: str, output: str) -> DataFrame:
    """Run exploratory analysis on the film CSV files at FILES (a file, directory or glob)."""
    return run_exploration(read_lines(spark, files), output)


def load_films(spark: SparkSession, *, files: str, output: str) -> DataFrame:
    """Load the film files at FILES into a table with an inferred schema, quarantining malformed lines."""
    return film_loading.load_films(read_lines(spark, files), output)


def university(
    spark: SparkSession, *, files: str, output: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Analyze student outcomes from the seven <table>.csv files in the directory FILES."""
    return run_outcomes(spark, files, output, term)


def load_university(spark: SparkSession, *, files: str, output: str) -> DataFrame:
    """Load the university files at FILES, each prefixed with its table name, and report malformed lines."""
    return load_raw_files(with_dataset(read_lines(spark, files)), output)


def load_files(spark: SparkSession, *, files: str, output: str) -> DataFrame:
    """Load the files at FILES using their headers, with one table per alphabetic filename prefix."""
    return load_by_header(with_dataset(read_lines(spark, files)), output)


def follow_continents(spark: SparkSession, *, deaths: str, output: str) -> DataFrame:
    """Update the daily metrics per continent from new files in the directory DEATHS."""
    table = ContinentDaily(spark, output)
    process_available_batches(
        table.follow(read_feed_stream(spark, deaths, "epi_deaths"))
    )
    return table.read()


def follow_coverage(
    spark: SparkSession, *, deaths: str, vaccinations: str, output: str
) -> DataFrame:
    """Update each country's latest coverage from new files in the directories DEATHS and VACCINATIONS."""
    table = LatestCoverage(spark, output)
    process_available_batches(
        table.follow(
            read_feed_stream(spark, deaths, "epi_deaths"),
            read_feed_stream(spark, vaccinations, "epi_vaccinations"),
        )
    )
    return table.read()


def follow_sales(spark: SparkSession, *, sales: str, output: str) -> DataFrame:
    """Update the deduplicated sales table from new files in the directory SALES."""
    table = DeduplicatedSales(spark, output)
    process_available_batches(table.follow(read_feed_stream(spark, sales, "housing")))
    return table.read()


def follow_grades(
    spark: SparkSession, *, grades: str, courses: str, output: str
) -> DataFrame:
    """Update student GPAs from new files in the directory GRADES, using the Parquet table COURSES."""
    table = StudentGpas(spark, output)
    process_available_batches(
        table.follow(
            read_feed_stream(spark, grades, "grades"),
            read_parquet(spark, courses, "courses"),
        )
    )
    return table.read()


def show(spark: SparkSession, *, output: str, name: str) -> DataFrame:
    """Show the output NAME of the latest run in the directory OUTPUT."""
    return OutputFolder(spark, output).read(name)


COMMANDS = (
    epidemic,
    validate_feeds,
    merge_reports,
    refresh_coverage,
    housing,
    merge_sales,
    films,
    load_films,
    university,
    load_university,
    load_files,
    follow_continents,
    follow_coverage,
    follow_sales,
    follow_grades,
    show,
)


def _read_feeds(spark: SparkSession, database: str) -> list[DataFrame]:
    return [scan_table(spark, f"{database}.{feed}") for feed in FEEDS]


def _require_exactly_one(**sources: str) -> None:
    if sum(map(bool, sources.values())) != 1:
        raise SystemExit(
            f"Give exactly one of {' and '.join(f'--{name}' for name in sources)}"
        )
