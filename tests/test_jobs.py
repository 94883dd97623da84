"""Test that batch jobs write all their outputs and overwrite them on rerun."""

import pytest
from pyspark.sql import functions as F

from tallyloom import cli, commands
from tallyloom.plans.epidemic import job as epidemic_job
from tallyloom.plans.epidemic import sql as epidemic_sql
from tallyloom.plans.epidemic.feeds import validate_feeds
from tallyloom.plans.epidemic.running import publish_running_view
from tallyloom.plans.films import sql as films_sql
from tallyloom.plans.films.loading import load_films
from tallyloom.plans.housing import cleaning
from tallyloom.plans.housing import sql as housing_sql
from tallyloom.plans.housing.job import remove_duplicates, run_cleaning
from tallyloom.plans.sql_parts import parsed_records
from tallyloom.plans.university import sql as university_sql
from tallyloom.plans.university.loading import load_raw_files
from tallyloom.plans.university.records import TABLES
from tallyloom.sources.catalog import register_external_tables
from tallyloom.sources.delimited import export_table
from tallyloom.sources.releases import OutputFolder
from tallyloom.sources.tables import read_raw_lines, read_table
from tests import brute_force
from tests.support import assert_matches_sql, assert_same_rows


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))


def assert_outputs(output, statements, data_dir):
    for name, sql in statements.items():
        assert_matches_sql(output.read(name), sql, data_dir)


def test_epidemic_job_can_be_rerun(spark, odd_dir, output):
    database = register_external_tables(spark, odd_dir, epidemic_job.FEEDS)
    epidemic_job.run_reporting(spark, database, output.root, name_part="land")
    cli.main(["epidemic", "--database", database, "--output", output.root])
    statements = {
        "daily_series": epidemic_sql.DAILY_SERIES,
        "fatality_rate": epidemic_sql.FATALITY_RATE,
        "infection_rate": epidemic_sql.INFECTION_RATE,
        "peak_infection": epidemic_sql.PEAK_INFECTION,
        "country_deaths": epidemic_sql.DEATHS_BY_COUNTRY,
        "region_deaths": epidemic_sql.DEATHS_BY_REGION,
        "global": epidemic_sql.GLOBAL_TOTALS,
        "vaccination_coverage": epidemic_sql.VACCINATION_COVERAGE,
    }
    assert_outputs(output, statements, odd_dir)
    staged_sql = (
        f"SELECT * EXCLUDE (vaccinated_pct) FROM ({epidemic_sql.COVERAGE_TABLE})"
    )
    assert_matches_sql(
        spark.table(f"{database}.{epidemic_job.COVERAGE_TABLE}"), staged_sql, odd_dir
    )
    assert_matches_sql(
        spark.table(f"{database}.{epidemic_job.COVERAGE_VIEW}"),
        epidemic_sql.COVERAGE_VIEW,
        odd_dir,
    )


def test_view_includes_rows_inserted_after_publishing(spark, odd_dir):
    database = register_external_tables(spark, odd_dir, ["epi_deaths"])
    vaccinations = read_table(spark, odd_dir, "epi_vaccinations")
    vaccinations.limit(0).write.saveAsTable(f"{database}.doses")
    assert publish_running_view(
        spark, f"{database}.live", f"{database}.epi_deaths", f"{database}.doses"
    ).isEmpty()
    vaccinations.write.insertInto(f"{database}.doses")
    assert_matches_sql(
        spark.newSession().table(f"{database}.live"),
        epidemic_sql.COVERAGE_VIEW,
        odd_dir,
    )


def test_validate_feeds_splits_all_rows_into_valid_and_quarantined(
    spark, sample_dir, output
):
    feeds = {name: read_table(spark, sample_dir, name) for name in epidemic_job.FEEDS}
    validate_feeds(*feeds.values(), output.root)
    for name, feed in feeds.items():
        quarantine_df = output.read(f"{name}_quarantine")
        valid_df = output.read(f"{name}_valid")
        assert_same_rows(quarantine_df.union(valid_df).drop("findings"), feed)
        assert quarantine_df.agg(F.min(F.size("findings"))).first()[0] > 0
        assert valid_df.agg(F.max(F.size("findings"))).first()[0] == 0


def test_housing_job_accepts_padded_column_names_and_preserves_outputs_on_failure(
    spark, odd_dir, output, monkeypatch
):
    table = f"{register_external_tables(spark, odd_dir, [])}.imported"
    read_table(spark, odd_dir, "housing").withColumnRenamed(
        "unique_id", "unique_id "
    ).write.saveAsTable(table)
    run_cleaning(spark, table, output.root)
    with monkeypatch.context() as patch, pytest.raises(ValueError):
        patch.setattr(cleaning, "RAW_COLUMNS", ["no_such_column"])
        run_cleaning(spark, table, output.root)
    statements = {
        "cleaned": housing_sql.CLEAN,
        "duplicates": housing_sql.DUPLICATES,
        "vacancy_counts": housing_sql.VACANCY_COUNTS,
    }
    assert_outputs(output, statements, odd_dir)


def test_housing_job_deduplicate_flag_removes_duplicates(odd_dir, output, capsys):
    cli.main(["housing", "--data", odd_dir, "--output", output.root, "--deduplicate"])
    deduplicated_sql = f"FROM ({housing_sql.CLEAN}) SEMI JOIN ({housing_sql.DEDUPLICATE}) USING (unique_id)"
    assert_matches_sql(output.read("cleaned"), deduplicated_sql, odd_dir)
    capsys.readouterr()
    cli.main(["show", "--name", "duplicates", "--output", output.root])
    assert "row_num" in capsys.readouterr().out


def test_remove_duplicates_writes_each_id_to_exactly_one_output(spark, odd_dir, output):
    sales = read_table(spark, odd_dir, "housing")
    remove_duplicates(sales, output.root)
    assert_same_rows(
        output.read("kept").union(output.read("removed")).select("unique_id"),
        sales.select("unique_id"),
    )


def test_film_job_from_files(sample_dir, delivered_files, output):
    cli.main(
        ["films", "--files", f"{delivered_files}/movies*", "--output", output.root]
    )
    assert_matches_sql(
        output.read("top_companies"), films_sql.EXPLORATION_JOB, sample_dir
    )

    # Downstream outputs derive from the stored `clean_films`, just as the standalone queries derive from `movies`.
    clean_path = f"{output.root}/{output.latest().parts['clean_films']}/*.parquet"
    statements = {
        "films_by_gross": films_sql.BY_GROSS,
        "distinct_films": films_sql.DISTINCT,
        "gross_box_stats": films_sql.GROSS_BOX_STATS,
        "gross_outliers": films_sql.GROSS_OUTLIERS,
        "budget_fit": films_sql.BUDGET_FIT,
        "company_year_gross": films_sql.COMPANY_YEAR_GROSS,
        "top_company_years": films_sql.TOP_COMPANY_YEARS,
        "factorized_corr": films_sql.FACTORIZED_CORR,
        "factorized_strong_pairs": f"SELECT col_a, col_b, corr FROM ({films_sql.FACTORIZED_CORR}) WHERE is_strong",
    }
    rewritten_sql = {
        name: sql.replace(films_sql.CLEAN, f"FROM '{clean_path}'")
        for name, sql in statements.items()
    }
    assert_outputs(output, rewritten_sql, sample_dir)
    numeric_columns = [
        row[0]
        for row in output.read("missing_report")
        .where("data_type != 'string'")
        .collect()
    ]
    films = output.read("clean_films").select(numeric_columns).toPandas()
    for method in (brute_force.pearson, brute_force.spearman, brute_force.kendall):
        expected = [
            (a, b, method(films[a], films[b]))
            for a in numeric_columns
            for b in numeric_columns
        ]
        assert_same_rows(output.read(f"{method.__name__}_corr"), expected)
    assert (
        output.read("encoded_corr").where("is_strong").count()
        == output.read("encoded_strong_pairs").count()
    )


def test_film_load_rejects_malformed_lines(spark, odd_dir, output):
    load_films(read_raw_lines(spark, odd_dir, "movies"), output.root)
    rejected_sql = f"SELECT file_name, line_no, line_text FROM {parsed_records('movies')} WHERE fields IS NULL OR len(fields) > 12"
    assert_matches_sql(output.read("rejected"), rejected_sql, odd_dir)


def test_university_load_can_be_rerun(spark, odd_dir, output):
    for _ in range(2):
        summary = load_raw_files(read_table(spark, odd_dir, "csv_lines"), output.root)
    statements = {
        name: f"SELECT * EXCLUDE (is_malformed) FROM ({university_sql.typed_rows(name)})"
        for name in TABLES
    }
    assert_outputs(output, statements, odd_dir)
    assert (
        output.read("malformed").dropna().count()
        == summary.agg(F.sum("n_malformed")).first()[0]
    )


def test_university_job_from_files(spark, odd_dir, tmp_path, output):
    for name in TABLES:
        export_table(read_table(spark, odd_dir, name), f"{tmp_path}/{name}.csv")
    result = commands.university(spark, files=str(tmp_path), output=output.root)
    labelled_sql = f"SELECT * EXCLUDE (binning) FROM ({university_sql.GRAD_RATE_BY_GPA_BIN}) WHERE binning = 'labelled'"
    assert_matches_sql(result, labelled_sql, odd_dir)
    reports = [
        "table_counts",
        "status_counts",
        "major_distribution",
        "dept_enrollment",
        "leavers_by_major",
        "grad_rate_by_major",
        "terms_to_graduate",
        "current_gpa",
        "perfect_gpa_count",
        "gpa_histogram",
        "fewest_a_grades",
        "most_a_grades",
    ]
    statements = {name: getattr(university_sql, name.upper()) for name in reports}
    statements |= {name: f"FROM {name}" for name in TABLES} | {
        "grade_shares": university_sql.FACULTY_GRADE_SHARES
    }
    assert_outputs(output, statements, odd_dir)
    assert_matches_sql(
        output.read("first_term_gpa").drop("graduated"),
        university_sql.FIRST_TERM_GPA,
        odd_dir,
    )
