"""Scalar expressions: arithmetic, type conversions, string functions and mappings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyloom.functions.dates import to_calendar_date
from tallyloom.functions.mapping import label_bins, map_lookup, recode, register_scale
from tallyloom.functions.numbers import (
    finite,
    parse_quantity,
    parse_integer,
    percent,
    rounded_ratio,
    truncate,
)
from tallyloom.functions.text import (
    left_chars,
    part_from_right,
    position_of,
    split_first,
    rtrimmed_length,
)
from tallyloom.operators.cleaning import map_columns
from tallyloom.plans.epidemic.reports import LOCATION_DATE_KEY
from tallyloom.plans.films.cleaning import ROW_ID, clean_films
from tallyloom.plans.university.gpa import LETTER_POINTS
from tallyloom.sources.tables import read_table


def case_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new cases as a percentage of total cases for each report."""
    growth_pct = percent(finite("new_cases"), finite("total_cases"))
    return read_table(spark, data_dir, "epi_deaths").select(
        *LOCATION_DATE_KEY, growth_pct.alias("growth_pct")
    )


def gross_multiples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cleaned film's gross-to-budget ratio, rounded half up to two decimal places."""
    films = clean_films(read_table(spark, data_dir, "movies"))
    return films.select(ROW_ID, rounded_ratio("gross", "budget", 2).alias("multiple"))


def whole_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each film's score to a whole number, using half-even rounding to avoid biasing averages upward."""
    return read_table(spark, data_dir, "movies").select(
        ROW_ID, F.bround(finite("score")).alias("whole_score")
    )


def budget_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute difference between each film's gross and budget."""
    abs_diff = F.abs(finite("gross") - finite("budget"))
    return read_table(spark, data_dir, "movies").select(ROW_ID, abs_diff.alias("gap"))


def parsed_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse reported dose counts as integers, keeping the original string column."""
    reports = read_table(spark, data_dir, "epi_vaccinations").drop("loaded_at")
    return reports.withColumn("doses", parse_integer("new_vaccinations"))


def whole_grosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each film's gross to an integer."""
    return read_table(spark, data_dir, "movies").select(
        ROW_ID, truncate("gross").alias("gross")
    )


def credits_on_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the credits of each course catalog entry and sum them by department."""
    courses = read_table(spark, data_dir, "courses")
    return courses.groupBy("dept").agg(
        F.sum(parse_quantity("credits")).alias("credits")
    )


def report_and_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report date and load date of each vaccination record."""
    return read_table(spark, data_dir, "epi_vaccinations").select(
        "location_name",
        to_calendar_date("report_date").alias("report_day"),
        to_calendar_date("loaded_at").alias("load_day"),
    )


def mailing_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's mailing address: the owner address, falling back to the property address."""
    return _select_per_sale(
        spark, data_dir, mailing_address=F.coalesce("owner_address", "property_address")
    )


def unsigned_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode the grades 'A-' to 'A' and 'B+' to 'B'."""
    return read_table(spark, data_dir, "grades").withColumn(
        "grade", recode("grade", {"A-": "A", "B+": "B"})
    )


def owner_comma_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of the first comma in each owner address."""
    return _select_per_sale(
        spark, data_dir, comma_position=position_of("owner_address", ",")
    )


def course_code_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each course code on the first space into subject and number."""
    subject, number = split_first("course", " ")
    return read_table(spark, data_dir, "courses").select(
        "course", subject.alias("subject"), number.alias("number")
    )


def owner_address_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each owner address, excluding trailing spaces."""
    return _select_per_sale(
        spark, data_dir, address_length=rtrimmed_length("owner_address")
    )


def compact_parcel_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove hyphens from each sale's parcel ID."""
    return _select_per_sale(
        spark, data_dir, parcel_id=F.replace("parcel_id", F.lit("-"), F.lit(""))
    )


def parcel_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the block and lot from the last two segments of each sale's parcel ID."""
    block, lot = (
        part_from_right("parcel_id", position, separators="-") for position in (2, 1)
    )
    return _select_per_sale(spark, data_dir, block=block, lot=lot)


def sale_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each sale's year as a string from the first four characters of its timestamp."""
    return _select_per_sale(spark, data_dir, sale_year=left_chars("sale_date", 4))


def lenient_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each distinct grade and map it to points with a Python UDF that ignores case, spaces and +/- signs."""

    def grade_to_points(grade: str | None) -> int | None:
        return LETTER_POINTS.get(grade.strip(" +-").upper()) if grade else None

    register_scale(spark, "lenient_points", grade_to_points)
    query = "SELECT grade, lenient_points(grade) AS points, count(*) AS n FROM {grades} GROUP BY grade"
    return spark.sql(query, grades=read_table(spark, data_dir, "grades"))


def scored_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a `points` column with the numeric value of each letter grade."""
    points = map_lookup("grade", LETTER_POINTS).cast("bigint")
    return read_table(spark, data_dir, "grades").withColumn("points", points)


def score_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each film's score to a labeled bin."""
    films = read_table(spark, data_dir, "movies")
    return films.select(
        ROW_ID, label_bins("score", [1, 5, 7, 8, 10]).alias("score_range")
    )


def trimmed_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from every string column in the admissions table."""
    return map_columns(read_table(spark, data_dir, "accepted"), F.trim, StringType)


def _select_per_sale(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "housing")
        .withColumns(columns)
        .select("unique_id", *columns)
    )
