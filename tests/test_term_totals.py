"""Test that student reports can share a single scan of the grades table. All records are synthetic."""

import pytest

from tallyloom.plans.university import gpa, students
from tallyloom.plans.university.job import run_outcomes
from tallyloom.plans.university.records import TABLES, Records, table_counts
from tallyloom.scratch import materialize
from tallyloom.sources.delimited import export_table
from tallyloom.sources.tables import SCHEMAS
from tests.event_log import LARGE_DATA_SETTINGS, watch_tasks
from tests.support import assert_same_rows, create_df, settings

ADMISSIONS = [
    ("T1", 1),
    ("T1", 1),
    ("T2", 1),
    ("T1", 2),
    ("T1", 3),
    (None, 4),
    ("T1", 5),
    ("T1", None),
]
ROWS = {
    "accepted": [(term, sid, "Ana", "Lee", "ARTS") for term, sid in ADMISSIONS],
    "courses": [
        ("ARTS", name, None, credits)
        for name, credits in [("X", "1"), ("X", "2"), ("Y", "TBA"), (None, "3")]
    ],
    "alumni": [(2,), (2,), (4,), (None,)],
    "grades": [
        ("T1", "X", 1, 9, "A"),
        ("T1", "X", 1, 9, "A"),
        ("T1", "X", 1, 9, "W"),
        ("T2", "X", 1, 9, "D"),
        ("T1", "GONE", 2, 9, "A"),
        ("T2", None, 2, 9, "A"),
        ("T1", "Y", 3, 9, "B"),
        (None, "X", 4, 9, None),
        ("T1", "X", None, 9, "C"),
    ],
}


def create_records(spark, rows_by_table: dict[str, list[tuple]]) -> Records:
    return Records(
        lambda name: create_df(spark, rows_by_table.get(name, []), SCHEMAS[name])
    )


@pytest.mark.parametrize(
    ("letters_only", "overall", "first"), [(False, 2.25, 2.43), (True, 3.0, 3.4)]
)
@pytest.mark.parametrize("broadcast_up_to", ["10m", "-1"])
def test_gpas_handle_duplicates_unknown_grades_and_missing_credits(
    spark, broadcast_up_to, letters_only, overall, first
):
    records = create_records(spark, ROWS)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to}):
        materialized_df = materialize(gpa.term_totals(records, letters_only))
    for totals_df in (materialized_df, None):
        current_gpa_df = gpa.current_gpa(records, letters_only, totals_df).select(
            "sid", "gpa"
        )
        assert_same_rows(current_gpa_df, [(1, overall)] * 3 + [(3, None)])
        assert_same_rows(
            gpa.first_term_outcomes(records, letters_only, totals_df),
            [(1, first, None), (3, None, None)],
        )


@pytest.mark.parametrize("rows", [ROWS, {}], ids=["odd", "empty"])
def test_counts_include_grades_with_null_keys_or_unmatched_course(spark, rows):
    records = create_records(spark, rows)
    totals_df = materialize(gpa.term_totals(records))
    for build_report in (
        students.build_roster,
        students.terms_to_graduate,
        table_counts,
    ):
        assert_same_rows(build_report(records, totals_df), build_report(records))
    roster_df = students.build_roster(records)
    row_counts = table_counts(records, totals_df)
    assert_same_rows(
        students.status_counts(records, roster_df, row_counts),
        students.status_counts(records, roster_df),
    )


def test_job_scans_grades_once_for_all_student_reports(spark, tmp_path):
    grades = ROWS["grades"] * 1000
    records = create_records(spark, ROWS | {"grades": grades})
    for name in TABLES:
        export_table(records[name], f"{tmp_path}/{name}.csv")
    with watch_tasks(spark) as metrics:
        run_outcomes(spark, str(tmp_path), str(tmp_path / "output"))
    # The other two scans parse the files and count letter grades per instructor.
    assert metrics.rows_scanned < 3.1 * len(grades)


def test_term_totals_distributes_skewed_course_without_sorting(spark, capsys):
    grades_df = spark.range(60_000, numPartitions=24).selectExpr(
        "'T1' AS term_id",
        "if(id % 3 = 0, string(id), 'X') AS course",
        "id AS sid",
        "'A' AS grade",
    )
    records = Records(
        {"grades": grades_df, "courses": create_records(spark, ROWS)["courses"]}.get
    )
    with settings(spark, LARGE_DATA_SETTINGS), watch_tasks(spark) as metrics:
        totals_df = gpa.term_totals(records)
        totals_df.explain()
        materialize(totals_df)
    assert "Sort" not in capsys.readouterr().out
    assert metrics.most_rows_read < 25_000
