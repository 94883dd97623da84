"""Recipes for joining tables by key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.cohorts import filter_by_membership
from tallyloom.operators.joins import match
from tallyloom.plans.epidemic.reports import LOCATION_DATE_KEY
from tallyloom.plans.university.records import EXIT_LISTS, Records
from tallyloom.sources.tables import read_table


def grades_with_instructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each grade to every faculty appointment of its instructor."""
    records = Records.from_parquet(spark, data_dir)
    grades = records["grades"].select("fid", "term_id", "course", "sid", "grade")
    return match(grades, records["faculty"].select("fid", "last_name", "dept"), ["fid"])


def deaths_beside_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join raw daily deaths and vaccine doses on location and date."""
    deaths = read_table(spark, data_dir, "epi_deaths").select(
        *LOCATION_DATE_KEY, "new_deaths"
    )
    return match(
        deaths,
        read_table(spark, data_dir, "epi_vaccinations").drop("loaded_at"),
        LOCATION_DATE_KEY,
    )


def resales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each resale of a parcel to that parcel's first sale.

    The first sale is chosen by earliest date (nulls last), then lowest id. One side of the self-join is
    aggregated to one row per parcel to avoid a row explosion for frequently sold parcels.
    """
    sales = read_table(spark, data_dir, "housing").select(
        "parcel_id", "unique_id", "sale_date", "sale_price"
    )
    earliest_sale = F.min(
        F.struct(F.isnull("sale_date"), "sale_date", "unique_id", "sale_price")
    ).alias("sale")
    first_sale_exprs = [
        "sale.unique_id AS first_id",
        "sale.sale_date AS first_date",
        "sale.sale_price AS first_price",
    ]
    first_sales = (
        sales.groupBy("parcel_id")
        .agg(earliest_sale)
        .selectExpr("parcel_id", *first_sale_exprs)
    )
    return match(sales, first_sales, ["parcel_id"]).filter("unique_id != first_id")


def enrolled_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the admissions of students with at least one grade."""
    records = Records.from_parquet(spark, data_dir)
    return filter_by_membership(records["accepted"], "sid", within=[records["grades"]])


def admissions_without_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the admissions of students who are not on any exit list."""
    records = Records.from_parquet(spark, data_dir)
    return filter_by_membership(
        records["accepted"], "sid", outside=[records[name] for name in EXIT_LISTS]
    )


def first_term_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grades from each student's acceptance term, with the student's major and the course's department."""
    records = Records.from_parquet(spark, data_dir)
    admissions = records["accepted"].withColumnRenamed("acc_term_id", "term_id")
    first_term_grades = match(
        match(records["grades"], admissions, ["sid", "term_id"]),
        records["courses"],
        ["course"],
    )
    return first_term_grades.select(
        "sid", "term_id", "major", "course", "dept", "grade"
    )
