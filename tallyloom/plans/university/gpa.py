"""Credit-weighted grade point averages (GPAs) and graduation prediction from first-term GPA.

A grade counts once per catalog entry for its course, and all retakes count. A grade outside the scale
earns no points but its credits still count, so it acts as an F when averaged with valid letter grades.
Set `letters_only` to exclude those credits.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName, as_column
from tallyloom.functions.mapping import Scale, label_bins, map_lookup, register_scale
from tallyloom.functions.numbers import parse_quantity, rounded_ratio
from tallyloom.operators.joins import (
    with_hash_join_hint,
    join_summary,
    match,
    union_by_name,
)
from tallyloom.operators.ordering import sort_rows
from tallyloom.operators.regression import fit_logistic
from tallyloom.operators.summaries import histogram, weighted_mean
from tallyloom.plans.university.records import Records
from tallyloom.plans.university.students import graduation_rates
from tallyloom.scratch import checkpoint

# Grade points for each letter grade.
LETTER_POINTS = {"A": 4, "B": 3, "C": 2, "D": 1, "F": 0}
PERFECT_GPA = 4
GPA_PLACES = 2

# GPA bin edges for the graduation rate reports and the histogram.
RANGE_EDGES = list(range(PERFECT_GPA + 1))
HISTOGRAM_EDGES = [quarter / 4 for quarter in range(4 * PERFECT_GPA + 1)]

# Credits are summed as fixed-point `units` (millionths of a credit). Integer sums are exact, so a GPA on a
# rounding tie always rounds up, regardless of row order.
_UNIT_DIGITS = 6


def grade_points(
    grades: DataFrame,
    courses: DataFrame,
    scale: Scale = LETTER_POINTS,
    function: str = "letter_points",
    points_type: str = "bigint",
) -> DataFrame:
    """Join each grade to every catalog entry for its course and compute credit-weighted points using `scale`.

    The scale remains registered in the session as a SQL function with the name given by `function`.
    """
    register_scale(grades.sparkSession, function, scale, points_type)
    joined = match(
        grades,
        courses.select("course", parse_quantity("credits").alias("credits")),
        ["course"],
    )
    points = F.call_function(function, F.col("grade")).alias("points")
    scored = joined.select("term_id", "course", "sid", "grade", points, "credits")
    return scored.withColumn("grade_points", F.col("credits") * F.col("points"))


def course_weights(courses: DataFrame) -> DataFrame:
    """Aggregate the catalog to one row per course, with its entry count (`n_entries`) and total credit `units`."""
    units = parse_quantity("credits", shift=_UNIT_DIGITS)
    return courses.groupBy("course").agg(
        F.count("*").alias("n_entries"), F.sum(units).alias("units")
    )


def join_course_weights(
    grades: DataFrame, weights: DataFrame, keep_unlisted: bool = False
) -> DataFrame:
    """Add `points` to the grades and join them to `course_weights`. The join is many-to-one, so rows do not fan out.

    Grades with no matching course are dropped, unless `keep_unlisted` is set to retain them with null weights.
    """
    scored = grades.withColumn("points", map_lookup("grade", LETTER_POINTS))
    if keep_unlisted:
        return join_summary(
            scored,
            with_hash_join_hint(weights.filter("course IS NOT NULL")),
            ["course"],
        )
    return match(scored, weights, ["course"])


def term_totals(records: Records, letters_only: bool = False) -> DataFrame:
    """Pre-aggregate grades for the student reports to one row per `sid` and `term_id`, including null keys.

    Each row has the grade count (`n_grades`), whether any course is in the catalog (`listed`), the attempted
    credit `units`, and the unit-weighted points (`earned`).
    """
    weighted = join_course_weights(
        records["grades"], course_weights(records["courses"]), keep_unlisted=True
    )
    return weighted.groupBy("sid", "term_id").agg(
        F.count("*").alias("n_grades"),
        F.bool_or(F.col("n_entries").isNotNull()).alias("listed"),
        F.sum(
            F.when(F.col("points").isNotNull(), F.col("units"))
            if letters_only
            else "units"
        ).alias("units"),
        F.expr("sum(units * points) AS earned"),
    )


def gpa(earned: ColumnOrName = "earned", units: ColumnOrName = "units") -> Column:
    """Compute the rounded GPA as total unit-weighted points (`earned`) divided by total attempted `units`."""
    return rounded_ratio(earned, units, GPA_PLACES)


def units_to_credits(units: ColumnOrName) -> Column:
    """Convert fixed-point units to credits."""
    return as_column(units) / 10**_UNIT_DIGITS


def current_gpa(
    records: Records, letters_only: bool = False, terms: DataFrame | None = None
) -> DataFrame:
    """Return `current_students` sorted by ascending GPA."""
    return sort_rows(current_students(records, letters_only, terms), ["gpa", "sid"])


def current_students(
    records: Records, letters_only: bool = False, terms: DataFrame | None = None
) -> DataFrame:
    """Return one row per admission, with `gpa`, for students with grades in catalog courses and no exit record.

    To avoid scanning the grades, pass the `term_totals` computed with the same arguments as `terms`.
    """
    weighted = (
        _compute_weighted_points(records["grades"], records["courses"])
        if terms is None
        else terms.filter("listed")
    )
    students = _student_gpas(weighted, records.exits(), letters_only)
    current_admissions = match(
        records["accepted"], students.filter("graduated IS NULL"), ["sid"]
    )
    return current_admissions.select("sid", "first_name", "last_name", "major", "gpa")


def perfect_gpa_count(students: DataFrame) -> DataFrame:
    """Count the rows of `current_students` with a perfect GPA."""
    return students.agg(F.count_if(F.col("gpa") == PERFECT_GPA).alias("n"))


def gpa_histogram(students: DataFrame) -> DataFrame:
    """Compute a GPA histogram of `current_students` with a bin width of 0.25."""
    return histogram(students, "gpa", HISTOGRAM_EDGES)


def term_gpa_history(grades: DataFrame, courses: DataFrame) -> DataFrame:
    """Compute per-term and cumulative credits and GPA for each student and term."""
    weighted = join_course_weights(
        grades.filter("sid IS NOT NULL AND term_id IS NOT NULL"),
        course_weights(courses),
    )
    terms = weighted.groupBy("sid", "term_id").agg(
        F.expr("sum(units) AS units"), F.expr("sum(units * points) AS earned")
    )
    # Grades are pre-aggregated, so each window partition has one row per term regardless of the grade count.
    cumulative_window = Window.partitionBy("sid").orderBy("term_id")
    cumulative_earned = F.sum("earned").over(cumulative_window)
    cumulative_units = F.sum("units").over(cumulative_window)
    return terms.select(
        "sid",
        "term_id",
        units_to_credits("units").alias("term_credits"),
        gpa().alias("term_gpa"),
        units_to_credits(cumulative_units).alias("cumulative_credits"),
        gpa(cumulative_earned, cumulative_units).alias("cumulative_gpa"),
    )


def first_term_outcomes(
    records: Records, letters_only: bool = False, terms: DataFrame | None = None
) -> DataFrame:
    """Return `first_term_gpa` and `graduated` for each student with grades in one of their acceptance terms.

    `graduated` is null for students with no exit record.
    To avoid scanning the grades, pass the `term_totals` computed with the same arguments as `terms`.
    """
    grouped_admissions = records["accepted"].groupBy(
        "sid", F.col("acc_term_id").alias("term_id")
    )
    first_terms = grouped_admissions.agg(F.count("*").alias("admissions"))
    if terms is None:
        weighted = _compute_weighted_points(
            match(records["grades"], first_terms, ["sid", "term_id"]),
            records["courses"],
        )
    else:
        weighted = match(terms.filter("listed"), first_terms, ["sid", "term_id"])
    admission_weighted = weighted.withColumns(
        {name: F.col(name) * F.col("admissions") for name in ("units", "earned")}
    )
    return _student_gpas(
        admission_weighted, records.exits(), letters_only
    ).withColumnRenamed("gpa", "first_term_gpa")


def gpa_range(value: ColumnOrName, legacy: bool = False) -> Column:
    """Return the bin label for a GPA.

    Older reports placed GPAs of 1 and above one bin too low, and a GPA of 0 in the top bin. Set `legacy`
    to reproduce that behavior for comparison.
    """
    value = as_column(value)
    if legacy:
        value = (
            F.when(value == 0, PERFECT_GPA).when(value >= 1, value - 1).otherwise(value)
        )
    return label_bins(value, RANGE_EDGES)


def grad_rate_by_gpa(
    outcomes: DataFrame, legacy: bool = False, keep_empty: bool = False
) -> DataFrame:
    """Compute the graduation rate per first-term GPA bin from `first_term_outcomes`."""
    former_students = _filter_former_students(outcomes).withColumn(
        "gpa_bin", gpa_range("first_term_gpa", legacy)
    )
    return graduation_rates(former_students, ["gpa_bin"], keep_empty)


def compare_binnings(outcomes: DataFrame) -> DataFrame:
    """Compute `grad_rate_by_gpa` for both `binning` schemes, 'labelled' and 'legacy', in a single pass."""
    bin_exprs = {
        "labelled": gpa_range("first_term_gpa"),
        "legacy": gpa_range("first_term_gpa", legacy=True),
    }
    binned = (
        _filter_former_students(outcomes)
        .withColumns(bin_exprs)
        .unpivot("graduated", list(bin_exprs), "binning", "gpa_bin")
    )
    return graduation_rates(binned, ["binning", "gpa_bin"])


def graduation_probabilities(outcomes: DataFrame) -> DataFrame:
    """Add each student's graduation `probability`, using a logistic regression fitted on former students."""
    students = checkpoint(outcomes.filter("first_term_gpa IS NOT NULL"))
    model = fit_logistic(students, "first_term_gpa", "graduated")
    return students.withColumn(
        "probability", model.probability() if model else F.lit(None).cast("double")
    )


def holdout_accuracy(records: Records, holdout_start_term: str = "2015A") -> DataFrame:
    """Evaluate graduation predictions for each cohort from `holdout_start_term` onward.

    A student's cohort (`intake`) is their earliest acceptance term. A logistic regression is trained on the
    earlier cohorts. The GPAs of graduates and non-graduates must overlap in the training set; otherwise no
    finite maximum likelihood estimate exists and the prediction metrics are null.
    """
    cohorts = (
        records["accepted"].groupBy("sid").agg(F.min("acc_term_id").alias("intake"))
    )
    students = checkpoint(
        _filter_former_students(first_term_outcomes(records)).join(cohorts, "sid")
    )
    train, holdout = (
        students.filter((F.col("intake") < holdout_start_term) == is_train)
        for is_train in (True, False)
    )
    overlap_template = "min(first_term_gpa) FILTER (WHERE {0} graduated) < max(first_term_gpa) FILTER (WHERE {1} graduated)"
    has_overlap = all(
        train.selectExpr(
            overlap_template.format("", "NOT"), overlap_template.format("NOT", "")
        ).first()
    )
    probability = (
        fit_logistic(train, "first_term_gpa", "graduated", ridge=1e-20).probability()
        if has_overlap
        else F.lit(None)
    )
    metric_exprs = [
        "count(*) AS n",
        "count_if(graduated) AS n_graduates",
        "avg(chance) AS mean_probability",
        "avg(pow(chance - int(graduated), 2)) AS brier",
        "avg(int((round(chance, 6) >= 0.5) = graduated)) AS accuracy",
    ]
    return (
        holdout.withColumn("chance", probability.cast("double"))
        .groupBy("intake")
        .agg(*map(F.expr, metric_exprs))
    )


def _compute_weighted_points(grades: DataFrame, courses: DataFrame) -> DataFrame:
    return join_course_weights(grades, course_weights(courses)).withColumn(
        "earned", F.col("units") * F.col("points")
    )


def _student_gpas(
    weighted: DataFrame, exits: DataFrame, letters_only: bool
) -> DataFrame:
    """Return `sid`, `gpa` and `graduated` for each student with grades.

    Exit records are unioned with the grades and aggregated in the same shuffle to avoid a join.
    """
    combined = union_by_name(
        [weighted.selectExpr("sid", "units", "earned", "true AS graded"), exits]
    )
    flags = [
        F.expr("bool_or(graded) AS graded"),
        F.expr("bool_or(graduated) AS graduated"),
    ]
    gpa_expr = F.round(
        weighted_mean("earned", "units", skip_null_values=letters_only, subtotals=True),
        GPA_PLACES,
    )
    students = (
        combined.filter("sid IS NOT NULL")
        .groupBy("sid")
        .agg(gpa_expr.alias("gpa"), *flags)
    )
    return students.filter("graded").drop("graded")


def _filter_former_students(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter("graduated IS NOT NULL AND first_term_gpa IS NOT NULL")
