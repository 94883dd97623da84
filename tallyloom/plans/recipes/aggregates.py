"""Aggregation recipes: counts, totals, shares and rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.numbers import finite, percent, sum_as_long
from tallyloom.operators.cohorts import cohort_rate
from tallyloom.operators.summaries import (
    category_shares,
    count_of_counts,
    share_of_total,
    value_counts,
    weighted_mean,
)
from tallyloom.plans.epidemic.reports import filter_countries
from tallyloom.plans.films.cleaning import clean_films
from tallyloom.plans.university.records import Records
from tallyloom.plans.university.students import build_roster
from tallyloom.plans.university.teaching import DEFAULT_TERM
from tallyloom.sources.tables import read_table


def term_grade_count(
    spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Count the grades posted for `term`."""
    return (
        read_table(spark, data_dir, "grades")
        .filter(F.col("term_id") == term)
        .agg(F.count("*").alias("n"))
    )


def film_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum budget and gross over all cleaned films, and compute budget as a percentage of gross."""
    films = clean_films(read_table(spark, data_dir, "movies"))
    totals = films.agg(
        sum_as_long("budget").alias("budget"), sum_as_long("gross").alias("gross")
    )
    return totals.withColumn("budget_pct", percent("budget", "gross"))


def sales_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per tax district."""
    return (
        read_table(spark, data_dir, "housing")
        .groupBy("tax_district")
        .agg(F.count("*").alias("n"))
    )


def grade_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw grade value."""
    return value_counts(read_table(spark, data_dir, "grades"), "grade")


def worst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's maximum number of new cases in a single report."""
    reports = filter_countries(read_table(spark, data_dir, "epi_deaths"))
    return reports.groupBy("continent", "location_name").agg(
        F.max(finite("new_cases")).alias("most_new_cases")
    )


def genre_year_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the budgets of cleaned films by genre and year."""
    films = clean_films(read_table(spark, data_dir, "movies"))
    return films.groupBy("genre", "film_year").agg(
        sum_as_long("budget").alias("budget")
    )


def students_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct students per course."""
    return (
        read_table(spark, data_dir, "grades")
        .groupBy("course")
        .agg(F.count_distinct("sid").alias("n_students"))
    )


def parcel_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parcels by their number of sales."""
    sales = read_table(spark, data_dir, "housing").filter("parcel_id IS NOT NULL")
    return count_of_counts(
        sales, "parcel_id", F.count("*").alias("n_sales"), "n_parcels"
    )


def course_failure_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportions of failures and withdrawals among each course's grades."""
    outcomes = {"prop_failed": "F", "prop_withdrawn": "W"}
    return category_shares(
        read_table(spark, data_dir, "grades"), "grade", outcomes, by=["course"]
    )


def genre_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's film count and share of all films."""
    genre_counts = (
        read_table(spark, data_dir, "movies")
        .groupBy("genre")
        .agg(F.count("*").alias("n_films"))
    )
    return share_of_total(genre_counts, "n_films")


def vote_weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vote-weighted mean score of cleaned films per company."""
    films = clean_films(read_table(spark, data_dir, "movies"))
    return films.groupBy("company").agg(weighted_mean("score", "votes").alias("score"))


def leaving_rate_by_major(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of enrolled students who left without graduating, per major."""
    enrolled = build_roster(Records.from_parquet(spark, data_dir)).filter(
        "status != 'not_enrolled'"
    )
    rates = cohort_rate(enrolled, ~F.col("graduated"), ["major"], keep_empty=True)
    return rates.toDF("major", "n_left", "n_enrolled", "leaving_rate")


def distinct_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grades with exact duplicate rows removed."""
    return read_table(spark, data_dir, "grades").distinct()
