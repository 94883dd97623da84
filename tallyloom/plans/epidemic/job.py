"""Epidemic reporting job that builds all dashboard datasets from the two catalog feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.joins import union_by_name
from tallyloom.plans.epidemic import coverage, reports
from tallyloom.plans.epidemic.running import publish_running_view, running_vaccinations
from tallyloom.session import run_concurrently
from tallyloom.sources.catalog import scan_table
from tallyloom.sources.releases import OutputFolder

FEEDS = ("epi_deaths", "epi_vaccinations")
COVERAGE_TABLE = "vaccination_coverage"
COVERAGE_VIEW = "running_vaccinations"

# Column renames that align each summary report with the overview schema.
_OVERVIEW_COLUMNS = {
    "peak_infection": {"peak_cases": "cases", "peak_pct": "pct"},
    "country_deaths": {"death_count": "deaths"},
    "region_deaths": {"death_count": "deaths"},
    "global": {"total_cases": "cases", "total_deaths": "deaths", "death_pct": "pct"},
}


def run_reporting(
    spark: SparkSession,
    database: str,
    output_dir: str,
    name_part: str = reports.DEFAULT_NAME_SUBSTRING,
) -> DataFrame:
    """Build the reports from the `FEEDS` in `database` and return the union of the four summary reports.

    The dashboard tables in `output_dir` are replaced together as one release. The typed coverage table and
    the view are recreated in `database`.
    """
    feed_names = [f"{database}.{feed}" for feed in FEEDS]
    deaths, vaccinations = (scan_table(spark, name) for name in feed_names)
    with OutputFolder(spark, output_dir).replacing() as release:

        def write_coverage() -> None:
            coverage_df = coverage.with_vaccinated_pct(
                running_vaccinations(deaths, vaccinations)
            )
            running_totals = release.write("vaccination_coverage", coverage_df).drop(
                "vaccinated_pct"
            )
            coverage.stage_coverage(
                running_totals,
                f"{database}.{COVERAGE_TABLE}",
                release.reserve("typed_coverage"),
            )

        def write_summaries() -> dict[str, DataFrame]:
            summaries = reports.build_summaries(deaths)
            return run_concurrently(
                spark, lambda name: release.write(name, summaries[name]), summaries
            )

        series_builders = {
            "daily_series": lambda: reports.daily_series(deaths),
            "fatality_rate": lambda: reports.fatality_rate(deaths, name_part),
            "infection_rate": lambda: reports.infection_rate(deaths, name_part),
        }
        tasks = {
            "coverage": write_coverage,
            "summaries": write_summaries,
            "series": lambda: release.write_all(series_builders),
            "view": lambda: publish_running_view(
                spark, f"{database}.{COVERAGE_VIEW}", *feed_names
            ),
        }
        summary_tables = run_concurrently(spark, lambda name: tasks[name](), tasks)[
            "summaries"
        ]
    overview = union_by_name(
        summary_tables[report]
        .withColumnsRenamed(renames)
        .withColumn("report", F.lit(report))
        for report, renames in _OVERVIEW_COLUMNS.items()
    )
    return overview.select(
        "report", "location_name", "population", "cases", "deaths", "pct"
    )
