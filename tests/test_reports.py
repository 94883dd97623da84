"""Test row order, options and numeric edge cases, which the SQL comparisons do not cover."""

from datetime import datetime
from decimal import Decimal

import pytest

from tallyloom.plans.epidemic import queries as epidemic
from tallyloom.plans.epidemic.coverage import stage_coverage
from tallyloom.plans.epidemic.running import running_vaccinations
from tallyloom.plans.epidemic.sql import RUNNING_VACCINATIONS
from tallyloom.plans.films import queries as films
from tallyloom.plans.housing import queries as housing
from tallyloom.plans.recipes import rows, statistics
from tallyloom.plans.university import gpa
from tallyloom.plans.university import queries as university
from tallyloom.plans.university.records import Records
from tallyloom.sources.catalog import register_external_tables
from tallyloom.sources.releases import OutputFolder
from tallyloom.sources.tables import SCHEMAS, read_table
from tests.support import assert_matches_sql, assert_same_rows, create_df, collect_rows

ASCENDING_SORT_KEYS = {
    epidemic.daily_series: ["location_name", "report_date"],
    epidemic.fatality_rate: ["location_name", "report_date"],
    epidemic.infection_rate: ["location_name", "report_date"],
    epidemic.running_vaccinations: ["location_name", "report_date"],
    housing.vacancy_counts: ["n"],
    housing.duplicates: ["property_address"],
    films.by_gross: ["place"],
    films.top_companies: ["place"],
    university.leavers_by_major: ["major"],
    university.grad_rate_by_major: ["major"],
    university.terms_to_graduate: ["n_terms"],
    university.current_gpa: ["gpa"],
    rows.sales_by_parcel: ["parcel_id", "unique_id"],
    statistics.strongly_related_film_figures: ["corr"],
}
DESCENDING_SORT_KEYS = {
    epidemic.peak_infection: ["peak_pct"],
    epidemic.deaths_by_country: ["death_count"],
    epidemic.deaths_by_region: ["death_count"],
    university.major_distribution: ["prop"],
    university.dept_enrollment: ["prop"],
    rows.sales_newest_first: ["sale_date", "unique_id"],
}


@pytest.mark.parametrize("query", [*ASCENDING_SORT_KEYS, *DESCENDING_SORT_KEYS])
def test_rows_are_sorted_with_nulls_lowest(spark, odd_dir, many_partitions, query):
    columns = (ASCENDING_SORT_KEYS | DESCENDING_SORT_KEYS)[query]
    keys = [
        [(row[name] is not None, row[name]) for name in columns]
        for row in query(spark, odd_dir).collect()
    ]
    assert len(keys) > 1 and keys == sorted(keys, reverse=query in DESCENDING_SORT_KEYS)


@pytest.mark.parametrize(
    "crowded_rows",
    [pytest.param(0, id="all crowded"), pytest.param(24, id="some crowded")],
)
def test_running_totals_match_sql_for_skewed_locations(spark, odd_dir, crowded_rows):
    feeds = (
        read_table(spark, odd_dir, name) for name in ("epi_deaths", "epi_vaccinations")
    )
    assert_matches_sql(
        running_vaccinations(*feeds, crowded_rows), RUNNING_VACCINATIONS, odd_dir
    )


def test_stage_coverage_rounds_values_and_returns_null_on_overflow(spark, tmp_path):
    days = [datetime(2021, 1, day) for day in (1, 2, 3)]
    reports = [
        ("East", "A", day, population, *[None] * 4, day)
        for day, population in zip(days, [2.5, 1e18, 0.4], strict=True)
    ]
    doses = [
        ("A", day, str(n), day)
        for day, n in zip(days, [6, 2**63 - 1, 1 - 2**63], strict=True)
    ]
    feeds = create_df(spark, reports, SCHEMAS["epi_deaths"]), create_df(
        spark, doses, SCHEMAS["epi_vaccinations"]
    )
    staged = stage_coverage(
        running_vaccinations(*feeds),
        f"{register_external_tables(spark, str(tmp_path), [])}.staged",
    )
    six = Decimal(6)
    expected = [
        (Decimal(3), six, six, 200.0),
        (None, None, None, None),
        (Decimal(0), None, six, None),
    ]
    assert_same_rows(staged.select(staged.columns[3:]), expected)


def test_strong_correlations_are_stored_in_ascending_order(spark, sample_dir, tmp_path):
    matrix = films.encoded_corr(spark, sample_dir, str(tmp_path))
    strong_correlations = [
        row.corr
        for row in OutputFolder(spark, str(tmp_path)).read("strong_pairs").collect()
    ]
    assert strong_correlations == sorted(
        row.corr for row in matrix.filter("corr > 0.5").collect()
    )


def test_default_and_legacy_gpa_ranges(spark):
    expected = [
        (0.0, "[0,1)", "[3,4]"),
        (0.01, "[0,1)", "[0,1)"),
        (1.99, "[1,2)", "[0,1)"),
        (2.0, "[2,3)", "[1,2)"),
        (3.99, "[3,4]", "[2,3)"),
        (4.0, "[3,4]", "[3,4]"),
        (None, None, None),
    ]
    gpas = create_df(spark, [row[:1] for row in expected], "v double")
    assert (
        collect_rows(
            gpas.select("v", gpa.gpa_range("v"), gpa.gpa_range("v", legacy=True))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("for_a", "for_b", "expected"),
    [("199", "1", 4.0), ("0.7", "0.1", 3.88), ("0.1", "0.7", 3.13)],
)
def test_gpa_rounds_half_up(spark, for_a, for_b, expected):
    courses = create_df(
        spark, [(None, "A", None, for_a), (None, "B", None, for_b)], SCHEMAS["courses"]
    )
    grades = create_df(
        spark,
        [("2021A", letter, 1, None, letter) for letter in "AB"],
        SCHEMAS["grades"],
    )
    assert gpa.term_gpa_history(grades, courses).first().term_gpa == expected


@pytest.mark.parametrize(("letters_only", "expected"), [(False, 3.0), (True, 4.0)])
def test_withdrawal_counts_as_failing_grade_unless_excluded(
    spark, letters_only, expected
):
    tables = {
        "accepted": [("2021A", 1, None, None, None)],
        "courses": [(None, "BIO", None, "3"), (None, "ART", None, "1")],
        "grades": [("2021A", "BIO", 1, None, "A"), ("2021A", "ART", 1, None, "W")],
    }
    records = Records(
        lambda name: create_df(spark, tables.get(name, []), SCHEMAS[name])
    )
    assert gpa.current_gpa(records, letters_only).first().gpa == expected
    assert (
        gpa.first_term_outcomes(records, letters_only).first().first_term_gpa
        == expected
    )


def test_grade_points_uses_custom_scale(spark):
    courses = create_df(spark, [(None, "BIO", None, " 1.5")], SCHEMAS["courses"])
    grades = create_df(
        spark,
        [("2021A", "BIO", 1, None, grade) for grade in ("P", "A")],
        SCHEMAS["grades"],
    )
    scored = gpa.grade_points(grades, courses, scale={"P": 2}, function="pass_points")
    assert_same_rows(scored.select("grade", "grade_points"), [("P", 3.0), ("A", None)])
    assert spark.sql("SELECT pass_points('P')").first()[0] == 2
