"""Student status, retention and graduation reports.

Admissions are not deduplicated. An admission is enrolled if its student has at least one grade. An
enrolled admission is former if the student is on an exit list, and current otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import rounded_ratio
from tallyloom.operators.cohorts import cohort_rate, filter_by_membership
from tallyloom.operators.joins import join_summary, match, union_by_name
from tallyloom.operators.summaries import (
    count_conditions,
    count_of_counts,
    count_rows,
    share_of_total,
)
from tallyloom.operators.survival import survival_curves
from tallyloom.plans.university.records import EXIT_LISTS, Records

_STATUS_CONDITIONS = {
    "enrolled": "status != 'not_enrolled'",
    "current": "status = 'current'",
    "former": "status = 'former'",
}


def build_roster(records: Records, terms: DataFrame | None = None) -> DataFrame:
    """Return each admission with its `status` and, for former students, a `graduated` flag.

    Pass precomputed `term_totals` as `terms` to avoid scanning the grades.
    """
    graded = records["grades"] if terms is None else terms
    status_events = union_by_name(
        [graded.selectExpr("sid", "true AS enrolled"), records.exits()]
    )
    enrolled = (
        status_events.filter("sid IS NOT NULL")
        .groupBy("sid")
        .agg(
            F.bool_or("enrolled").alias("enrolled"),
            F.bool_or("graduated").alias("graduated"),
        )
        .filter("enrolled")
    )
    status = "CASE WHEN enrolled IS NULL THEN 'not_enrolled' WHEN graduated IS NULL THEN 'current' ELSE 'former' END"
    accepted = records["accepted"]
    return join_summary(accepted, enrolled, ["sid"]).selectExpr(
        *accepted.columns, f"{status} AS status", "graduated"
    )


def status_counts(
    records: Records, roster: DataFrame, row_counts: DataFrame | None = None
) -> DataFrame:
    """Count enrolled, current and former admissions, along with the raw rows in the admission and exit lists.

    Pass precomputed `table_counts` as `row_counts` to avoid recounting the lists.
    """
    table_names = ("accepted", *EXIT_LISTS)
    if row_counts is None:
        raw_counts = count_rows({name: records[name] for name in table_names}, "status")
    else:
        raw_counts = row_counts.filter(
            F.col("table_name").isin(*table_names)
        ).withColumnRenamed("table_name", "status")
    conditions = {
        status: F.expr(condition) for status, condition in _STATUS_CONDITIONS.items()
    }
    return union_by_name([raw_counts, count_conditions(roster, conditions, "status")])


def major_distribution(roster: DataFrame) -> DataFrame:
    """Compute the number and share of current students per major, in descending order."""
    counts = (
        roster.filter(_STATUS_CONDITIONS["current"])
        .groupBy("major")
        .agg(F.count("*").alias("n_students"))
    )
    return share_of_total(counts, "n_students").orderBy(F.desc("n_students"), "major")


def graduation_rates(
    former_students: DataFrame, by: list[str], keep_empty: bool = False
) -> DataFrame:
    """Compute `n_alumni`, `n_former` and `grad_rate` for each group of former students."""
    rates = cohort_rate(former_students, F.col("graduated"), by, keep_empty)
    return rates.toDF(*by, "n_alumni", "n_former", "grad_rate").orderBy(*by)


def grad_rate_by_major(roster: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Compute the graduation rate per major, excluding null majors and those without alumni unless `keep_empty`."""
    return graduation_rates(
        roster.filter(_STATUS_CONDITIONS["former"]), ["major"], keep_empty
    )


def leavers_by_major(roster: DataFrame) -> DataFrame:
    """Count former students and the alumni among them, for each major with at least one former student."""
    return grad_rate_by_major(roster, keep_empty=True).select(
        "major", "n_former", "n_alumni"
    )


def intake_outcomes(roster: DataFrame) -> DataFrame:
    """Compute accepted, enrolled, current, former and alumni counts and the graduation rate per acceptance term."""
    intakes = roster.groupBy("acc_term_id").agg(
        F.count("*").alias("n_accepted"),
        *(
            F.expr(f"count_if({condition}) AS n_{status}")
            for status, condition in _STATUS_CONDITIONS.items()
        ),
        F.count_if("graduated").alias("n_alumni"),
    )
    return intakes.withColumn("grad_rate", rounded_ratio("n_alumni", "n_former", 4))


def terms_to_graduate(records: Records, terms: DataFrame | None = None) -> DataFrame:
    """Count alumni by number of distinct graded terms, using precomputed `term_totals` if passed as `terms`."""
    if terms is None:
        terms = records["grades"].select("sid", "term_id").distinct()
    alumni_terms = filter_by_membership(terms, "sid", within=[records["alumni"]])
    return count_of_counts(
        alumni_terms, "sid", F.count("term_id").alias("n_terms"), "n_alumni"
    ).orderBy("n_terms")


def retention_curves(records: Records) -> DataFrame:
    """Compute the retention, graduation and dropout shares of admissions by major and number of graded terms."""
    terms = records["grades"].select("sid", "term_id").distinct()
    per_student = union_by_name([terms, records.exits()]).groupBy("sid")
    per_student = per_student.agg(
        F.count("term_id").alias("term_no"), F.bool_or("graduated").alias("graduated")
    )
    outcomes = {"graduated": F.col("graduated"), "dropped": ~F.col("graduated")}
    return survival_curves(
        match(records["accepted"], per_student, ["sid"]),
        "term_no",
        outcomes,
        by=["major"],
    )
