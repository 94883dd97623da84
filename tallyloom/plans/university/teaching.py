"""Reports on departments, courses and instructors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.mapping import map_lookup
from tallyloom.operators.closure import transitive_closure
from tallyloom.operators.effects import estimate_rater_effects
from tallyloom.operators.joins import join_summary, match
from tallyloom.operators.ordering import top_k
from tallyloom.operators.summaries import category_shares, share_of_total
from tallyloom.plans.university.gpa import LETTER_POINTS

DEFAULT_TERM = "2021A"

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def dept_enrollment(
    grades: DataFrame, courses: DataFrame, term: str = DEFAULT_TERM
) -> DataFrame:
    """Compute each department's enrolments in `term` and its share of the total, which includes unlisted courses."""
    term_grades = grades.filter(F.col("term_id") == term)
    enrolments = match(courses, term_grades.groupBy("course").count(), ["course"])
    dept_counts = enrolments.groupBy("dept").agg(F.sum("count").alias("n_students"))
    return share_of_total(dept_counts, "n_students", population=term_grades).orderBy(
        F.desc("n_students"), "dept"
    )


def dept_headcounts(grades: DataFrame, courses: DataFrame) -> DataFrame:
    """Compute the exact `n_enrolments` and an approximate distinct student count per term and department."""
    enrolments = match(grades, courses.groupBy("course", "dept").count(), ["course"])
    sketches = enrolments.groupBy("term_id", "dept").agg(
        F.sum("count").alias("n_enrolments"),
        F.hll_sketch_agg("sid", _SKETCH_BITS).alias("sketch"),
    )
    # Union the sketch with itself so that the estimate uses only its registers and is independent of row order.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return sketches.withColumn("n_students", estimate).drop("sketch")


def prerequisite_chains(courses: DataFrame) -> DataFrame:
    """Return each course's direct and transitive prerequisites. A course that requires itself is part of a cycle."""
    chains = transitive_closure(
        courses.withColumnRenamed("prereq", "required_course"),
        "course",
        "required_course",
    )
    listed_courses = courses.selectExpr(
        "course AS required_course", "true AS is_listed"
    ).distinct()
    return join_summary(chains, listed_courses, ["required_course"]).fillna(
        False, ["is_listed"]
    )


def grade_shares(grades: DataFrame, faculty: DataFrame) -> DataFrame:
    """Add the grade count `n` and letter grade shares to each faculty row, excluding instructors with no grades."""
    share_cols = {f"prop_{letter.lower()}": letter for letter in LETTER_POINTS}
    return match(
        faculty, category_shares(grades, "grade", share_cols, by=["fid"]), ["fid"]
    )


def rank_by_a_share(
    shares: DataFrame, most: bool, k: int = 10, min_grades: int = 100
) -> DataFrame:
    """Return the top or bottom `k` rows of `grade_shares` by share of As, among those with at least `min_grades`."""
    sort_col = F.desc("prop_a") if most else F.asc("prop_a")
    return top_k(
        shares.filter(F.col("n") >= min_grades),
        k,
        [sort_col, "fid", "dept", "last_name", "first_name"],
    )


def instructor_leniency(grades: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Estimate each instructor's effect on grade points, controlling for student ability."""
    scored = grades.withColumn("points", map_lookup("grade", LETTER_POINTS))
    effects = estimate_rater_effects(
        scored, rater="fid", subject="sid", score="points", penalty=penalty
    )
    return effects.toDF("fid", "n", "mean_points", "leniency")
