"""University queries over a data directory. Queries that write output use a new directory on shared storage."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.university import gpa, loading, records, students, teaching
from tallyloom.plans.university.records import Records
from tallyloom.scratch import new_scratch_path
from tallyloom.sources.tables import read_raw_lines, read_table


def csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw university files into typed tables and return load statistics."""
    return loading.load_raw_files(
        read_table(spark, data_dir, "csv_lines"), new_scratch_path(spark, "university")
    )


def grades_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw grade files into typed rows, flagging malformed lines."""
    return loading.parse_typed_rows(read_raw_lines(spark, data_dir, "grades"), "grades")


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the seven tables."""
    return records.table_counts(Records.from_parquet(spark, data_dir))


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that the reports would drop, duplicate or misclassify, per finding."""
    return records.integrity_report(Records.from_parquet(spark, data_dir))


def student_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission with its status: current, former or not enrolled."""
    return _load_roster(spark, data_dir).drop("graduated")


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, enrolled, current, former, unretained and expelled students and alumni."""
    tables = Records.from_parquet(spark, data_dir)
    return students.status_counts(tables, students.build_roster(tables))


def major_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number and share of current students in each major."""
    return students.major_distribution(_load_roster(spark, data_dir))


def leavers_by_major(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count former students and the alumni among them, per major."""
    return students.leavers_by_major(_load_roster(spark, data_dir))


def former_by_major(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count former students per major."""
    return leavers_by_major(spark, data_dir).select("major", "n_former")


def alumni_by_major(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alumni per major, excluding majors with none."""
    return (
        leavers_by_major(spark, data_dir)
        .filter("n_alumni > 0")
        .select("major", "n_alumni")
    )


def grad_rate_by_major(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the graduation rate of former students per major."""
    return students.grad_rate_by_major(_load_roster(spark, data_dir))


def intake_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each intake's funnel from acceptance through enrolment to graduation."""
    return students.intake_outcomes(_load_roster(spark, data_dir))


def retention_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention, graduation and dropout shares by major and term number."""
    return students.retention_curves(Records.from_parquet(spark, data_dir))


def terms_to_graduate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alumni by the number of terms they took to graduate."""
    return students.terms_to_graduate(Records.from_parquet(spark, data_dir))


def grade_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each grade to points with a named SQL function and weight it by course credits."""
    return gpa.grade_points(*_read_grades_and_table(spark, data_dir, "courses"))


def current_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the GPA of every current student, in ascending order."""
    return gpa.current_gpa(Records.from_parquet(spark, data_dir))


def perfect_gpa_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current students with a 4.0 GPA."""
    return gpa.perfect_gpa_count(
        gpa.current_students(Records.from_parquet(spark, data_dir))
    )


def gpa_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 16-bin histogram of current students' GPAs."""
    return gpa.gpa_histogram(
        gpa.current_students(Records.from_parquet(spark, data_dir))
    )


def term_gpa_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's per-term and cumulative GPA."""
    return gpa.term_gpa_history(*_read_grades_and_table(spark, data_dir, "courses"))


def first_term_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's GPA in their acceptance term."""
    return _load_first_term_outcomes(spark, data_dir).drop("graduated")


def grad_rate_by_gpa_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the graduation rate per first-term GPA bin, using both the correct and the shifted legacy bins."""
    return gpa.compare_binnings(_load_first_term_outcomes(spark, data_dir))


def alumni_by_gpa_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alumni per first-term GPA bin."""
    return gpa.grad_rate_by_gpa(_load_first_term_outcomes(spark, data_dir)).select(
        "gpa_bin", "n_alumni"
    )


def former_by_gpa_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count former students per first-term GPA bin."""
    return gpa.grad_rate_by_gpa(
        _load_first_term_outcomes(spark, data_dir), keep_empty=True
    ).select("gpa_bin", "n_former")


def graduation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each student's graduation probability from their first-term GPA."""
    return gpa.graduation_probabilities(_load_first_term_outcomes(spark, data_dir))


def graduation_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout accuracy per intake from 2015 on, for a graduation model trained on earlier intakes."""
    return gpa.holdout_accuracy(Records.from_parquet(spark, data_dir))


def dept_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's number and share of course enrolments in spring 2021."""
    return teaching.dept_enrollment(*_read_grades_and_table(spark, data_dir, "courses"))


def dept_headcount_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct students per department and term."""
    return teaching.dept_headcounts(*_read_grades_and_table(spark, data_dir, "courses"))


def prereq_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and transitive prerequisites of each course."""
    return teaching.prerequisite_chains(read_table(spark, data_dir, "courses"))


def faculty_grade_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each letter grade per instructor."""
    return teaching.grade_shares(*_read_grades_and_table(spark, data_dir, "faculty"))


def fewest_a_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten instructors with the lowest share of As, among those with at least 100 grades."""
    return teaching.rank_by_a_share(faculty_grade_shares(spark, data_dir), most=False)


def most_a_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten instructors with the highest share of As, among those with at least 100 grades."""
    return teaching.rank_by_a_share(faculty_grade_shares(spark, data_dir), most=True)


def instructor_leniency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each instructor's grading leniency, controlling for student ability."""
    return teaching.instructor_leniency(read_table(spark, data_dir, "grades"))


def _load_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return students.build_roster(Records.from_parquet(spark, data_dir))


def _load_first_term_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return gpa.first_term_outcomes(Records.from_parquet(spark, data_dir))


def _read_grades_and_table(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "grades"), read_table(spark, data_dir, table)
