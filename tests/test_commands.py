"""Tests that CLI commands invoke their jobs with the given options."""

import shutil

import pytest

from tallyloom import cli, commands
from tallyloom.plans.epidemic import sql as epidemic_sql
from tallyloom.plans.epidemic.job import FEEDS
from tallyloom.plans.films.sql import CSV_INFERRED_LOAD
from tallyloom.plans.housing.incremental import CleanedSalesTable
from tallyloom.plans.housing.sql import INCREMENTAL_CLEAN
from tallyloom.plans.university.sql import CSV_LOAD
from tallyloom.sources.catalog import register_external_tables
from tallyloom.sources.tables import table_path
from tests.support import assert_matches_sql, collect_rows, fetch_sql_rows


@pytest.mark.parametrize(
    ("command", "sql"),
    [(commands.load_films, CSV_INFERRED_LOAD), (commands.load_university, CSV_LOAD)],
    ids=["films", "university"],
)
def test_loading_csv_files_matches_loading_raw_lines(
    spark, sample_dir, delivered_files, tmp_path, command, sql
):
    pattern = "movies*" if command is commands.load_films else "*"
    assert_matches_sql(
        command(spark, files=f"{delivered_files}/{pattern}", output=str(tmp_path)),
        sql,
        sample_dir,
    )


def test_epidemic_maintenance_commands_match_sql(spark, odd_dir, tmp_path):
    database = register_external_tables(spark, odd_dir, FEEDS)
    load_path = table_path(odd_dir, "epi_deaths")
    findings_df = commands.validate_feeds(
        spark, database=database, output=f"{tmp_path}/validated"
    )
    reports_df = commands.merge_reports(
        spark, load=load_path, load_name="all", output=f"{tmp_path}/reports"
    )
    coverage_df = commands.refresh_coverage(
        spark, database=database, since="2021-03-01", output=f"{tmp_path}/coverage"
    )
    assert_matches_sql(findings_df, epidemic_sql.FEED_VALIDATION, odd_dir)
    assert_matches_sql(reports_df, epidemic_sql.REPORTS_UPSERT, odd_dir)
    assert_matches_sql(coverage_df, epidemic_sql.COVERAGE_REFRESH, odd_dir)


@pytest.mark.parametrize(
    ("command", "inputs", "figure", "sql"),
    [
        (
            commands.follow_continents,
            {"deaths": "epi_deaths"},
            "sum(n_reports)",
            "SELECT count(report_date) FROM epi_deaths WHERE continent IS NOT NULL",
        ),
        (
            commands.follow_coverage,
            {"deaths": "epi_deaths", "vaccinations": "epi_vaccinations"},
            "sum(total_vaccinations)",
            f"SELECT sum(new_vaccinations) FROM ({epidemic_sql.RUNNING_VACCINATIONS})",
        ),
        (
            commands.follow_sales,
            {"sales": "housing"},
            "sum(n_entries)",
            "SELECT count(*) FROM housing",
        ),
        (
            commands.follow_grades,
            {"grades": "grades", "courses": "courses"},
            "sum(n_grades)",
            "SELECT count(sid) FROM grades JOIN courses USING (course)",
        ),
    ],
    ids=["continents", "coverage", "sales", "grades"],
)
def test_rerunning_streaming_command_counts_each_row_once(
    spark, odd_dir, tmp_path, command, inputs, figure, sql
):
    for option, table in inputs.items():
        (tmp_path / option).mkdir()
        shutil.copy(table_path(odd_dir, table), tmp_path / option)
    path_options = {option: str(tmp_path / option) for option in [*inputs, "output"]}
    command(spark, **path_options)
    assert collect_rows(
        command(spark, **path_options).selectExpr(figure)
    ) == fetch_sql_rows(sql, odd_dir)


def test_options_are_converted_to_their_types(spark, odd_dir, tmp_path):
    cli.main(
        [
            "merge-sales",
            "--load",
            table_path(odd_dir, "housing"),
            "--output",
            str(tmp_path),
        ]
    )
    assert_matches_sql(
        CleanedSalesTable(spark, str(tmp_path)).read(), INCREMENTAL_CLEAN, odd_dir
    )


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["films"],
        ["housing", "--output", "out"],
        ["show", "--output", "out", "--name", "a", "--conf", "oops"],
    ],
)
def test_invalid_arguments_exit_with_error(spark, arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code
