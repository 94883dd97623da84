"""Student outcomes job: builds all cohort, GPA and instructor reports from seven CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.university import gpa, students, teaching
from tallyloom.plans.university.records import TABLES, Records, table_counts
from tallyloom.scratch import materialize
from tallyloom.sources.delimited import import_table
from tallyloom.sources.releases import OutputFolder
from tallyloom.sources.tables import SCHEMAS


def run_outcomes(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    term: str = teaching.DEFAULT_TERM,
) -> DataFrame:
    """Process the `<table>.csv` files in `csv_dir` and return the graduation rate per first-term GPA bin.

    The files are parsed once into typed tables, and grades are aggregated once by student and term. These
    feed the per-student and per-instructor tables, which in turn feed the summaries. All outputs are
    committed together, replacing the existing ones in `output_dir`.
    A malformed line fails the job; use `load_raw_files` to get a report of such lines.
    """
    loaders = {
        name: partial(import_table, spark, f"{csv_dir}/{name}.csv", SCHEMAS[name])
        for name in TABLES
    }
    with OutputFolder(spark, output_dir).replacing() as staging:
        records = Records(staging.write_all(loaders).__getitem__)
        terms = materialize(gpa.term_totals(records))
        base_reports = staging.write_all(
            {
                "current_gpa": lambda: gpa.current_gpa(records, terms=terms),
                "first_term_gpa": lambda: gpa.first_term_outcomes(records, terms=terms),
                "roster": lambda: students.build_roster(records, terms),
                "terms_to_graduate": lambda: students.terms_to_graduate(records, terms),
                "dept_enrollment": lambda: teaching.dept_enrollment(
                    records["grades"], records["courses"], term
                ),
                "grade_shares": lambda: teaching.grade_shares(
                    records["grades"], records["faculty"]
                ),
                "table_counts": lambda: table_counts(records, terms),
            }
        )
        summaries = staging.write_all(
            {
                "status_counts": lambda: students.status_counts(
                    records, base_reports["roster"], base_reports["table_counts"]
                ),
                "major_distribution": lambda: students.major_distribution(
                    base_reports["roster"]
                ),
                "leavers_by_major": lambda: students.leavers_by_major(
                    base_reports["roster"]
                ),
                "grad_rate_by_major": lambda: students.grad_rate_by_major(
                    base_reports["roster"]
                ),
                "grad_rate_by_gpa": lambda: gpa.grad_rate_by_gpa(
                    base_reports["first_term_gpa"], keep_empty=True
                ),
                "gpa_histogram": lambda: gpa.gpa_histogram(base_reports["current_gpa"]),
                "perfect_gpa_count": lambda: gpa.perfect_gpa_count(
                    base_reports["current_gpa"]
                ),
                "fewest_a_grades": lambda: teaching.rank_by_a_share(
                    base_reports["grade_shares"], most=False
                ),
                "most_a_grades": lambda: teaching.rank_by_a_share(
                    base_reports["grade_shares"], most=True
                ),
            }
        )
    return summaries["grad_rate_by_gpa"].filter("n_alumni > 0")
