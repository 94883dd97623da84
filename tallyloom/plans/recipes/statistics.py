"""Data profiling, correlations, categorical encoding and distributions."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.numbers import parse_integer
from tallyloom.operators.correlation import (
    correlate,
    matrix_to_pairs,
    pairs_to_matrix,
    strong_pairs,
)
from tallyloom.operators.encoding import encode_first_seen, encode_sorted
from tallyloom.operators.profile import missing_report
from tallyloom.operators.quantiles import box_stats
from tallyloom.operators.regression import linear_fit
from tallyloom.operators.summaries import histogram
from tallyloom.plans.epidemic.reports import filter_countries
from tallyloom.plans.films.cleaning import ROW_ID, clean_films
from tallyloom.sources.tables import read_table

_DAILY_FIGURES = ["population", "new_cases", "new_deaths"]
_SALE_CATEGORIES = ["parcel_id", "sold_as_vacant", "tax_district"]


def sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and missing values of each sales column."""
    return missing_report(read_table(spark, data_dir, "housing"))


def epidemic_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between population, daily cases and daily deaths."""
    return correlate(_read_daily_metrics(spark, data_dir), _DAILY_FIGURES, "pearson")


def epidemic_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman rank correlations between population, daily cases and daily deaths."""
    return correlate(_read_daily_metrics(spark, data_dir), _DAILY_FIGURES, "spearman")


def epidemic_kendall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kendall rank correlations between population, daily cases and daily deaths."""
    return correlate(_read_daily_metrics(spark, data_dir), _DAILY_FIGURES, "kendall")


def sales_coded_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each sale's parcel ID, vacancy flag and tax district in sorted order."""
    return encode_sorted(
        read_table(spark, data_dir, "housing").select("unique_id", *_SALE_CATEGORIES)
    )


def sales_coded_by_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each sale's parcel ID, vacancy flag and tax district in order of first occurrence."""
    return encode_first_seen(
        read_table(spark, data_dir, "housing").select("unique_id", *_SALE_CATEGORIES),
        "unique_id",
    )


def heat_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full correlation matrix of the cleaned films' budget, gross and votes in long format."""
    columns = ["budget", "gross", "votes"]
    return matrix_to_pairs(
        pairs_to_matrix(
            correlate(clean_films(read_table(spark, data_dir, "movies")), columns),
            columns,
        )
    )


def strongly_related_film_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of numeric film columns with an absolute correlation above 0.5."""
    return strong_pairs(
        correlate(clean_films(read_table(spark, data_dir, "movies")).drop(ROW_ID)),
        either_sign=True,
    )


def votes_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for votes by genre."""
    return box_stats(read_table(spark, data_dir, "movies"), "votes", by=["genre"])


def deaths_on_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares linear regression of daily deaths on daily cases for each continent."""
    return linear_fit(
        _read_daily_metrics(spark, data_dir),
        x="new_cases",
        y="new_deaths",
        by=["continent"],
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of film scores with a bin width of 1."""
    return histogram(read_table(spark, data_dir, "movies"), "score", range(1, 11))


def _read_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_countries(read_table(spark, data_dir, "epi_deaths")).withColumn(
        "new_deaths", parse_integer("new_deaths")
    )
