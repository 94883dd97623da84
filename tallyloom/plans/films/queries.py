"""Film queries over a data directory. Queries that write output use a new directory on shared storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.numbers import nan_to_null
from tallyloom.operators import correlation, encoding, profile
from tallyloom.operators.bootstrap import bootstrap_band
from tallyloom.operators.cleaning import FLOATING_TYPES, map_columns
from tallyloom.operators.duplicates import deduplicate_rows
from tallyloom.operators.joins import union_by_name
from tallyloom.operators.ordering import get_first_rows
from tallyloom.operators.quantiles import box_stats
from tallyloom.operators.robust import fit_lad_regression
from tallyloom.plans.films import cleaning, forecast, job, loading, reports
from tallyloom.plans.films.cleaning import ROW_ID
from tallyloom.scratch import new_scratch_path
from tallyloom.session import run_concurrently
from tallyloom.sources.releases import OutputFolder
from tallyloom.sources.tables import read_raw_lines, read_table


def preview(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the first `k` rows of the film dataset."""
    return _replace_nan_with_null(
        get_first_rows(_read_films(spark, data_dir), k, ROW_ID)
    )


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's type and percentage of missing values."""
    return profile.missing_report(_read_films(spark, data_dir).drop(ROW_ID))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete films, with integer amounts and the release year as a string."""
    return cleaning.clean_films(_read_films(spark, data_dir))


def by_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cleaned films by gross in descending order."""
    return reports.rank_by_gross(clean(spark, data_dir))


def distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned films with exact duplicates removed."""
    return deduplicate_rows(clean(spark, data_dir), ROW_ID)


def gross_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles, whiskers and outlier count for the cleaned films' gross."""
    return box_stats(clean(spark, data_dir), "gross")


def gross_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned films whose gross lies outside the box-plot fences."""
    return reports.gross_outliers(clean(spark, data_dir))


def box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for every raw numeric column."""
    features = _read_films(spark, data_dir).drop(ROW_ID)
    return profile.approximate_quartiles(
        features, correlation.numeric_columns(features)
    )


def budget_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of budget on gross."""
    return reports.budget_fit(clean(spark, data_dir))


def budget_fit_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95% bootstrap confidence band for the least-squares regression of budget on gross."""
    return bootstrap_band(clean(spark, data_dir), x="gross", y="budget", row_id=ROW_ID)


def robust_budget_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least absolute deviations (LAD) regression of budget on gross."""
    return fit_lad_regression(clean(spark, data_dir), x="gross", y="budget")


def genre_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the correlation between budget and gross for each genre."""
    return reports.genre_fit(clean(spark, data_dir))


def gross_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the gross of films after 2014 with a model trained on the earlier ones."""
    return forecast.predict_gross(_read_films(spark, data_dir))


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 companies with the highest total gross."""
    return reports.top_companies(clean(spark, data_dir))


def company_year_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total gross per company and year."""
    return reports.company_year_gross(clean(spark, data_dir))


def top_company_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 company-years with the highest total gross."""
    return reports.top_company_years(clean(spark, data_dir))


def corr_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the cleaned films' numeric columns."""
    return reports.numeric_correlations(clean(spark, data_dir), "pearson")


def corr_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Spearman correlation matrix of the cleaned films' numeric columns."""
    return reports.numeric_correlations(clean(spark, data_dir), "spearman")


def corr_kendall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kendall tau-b correlation matrix of the cleaned films' numeric columns."""
    return reports.numeric_correlations(clean(spark, data_dir), "kendall")


def numeric_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the three correlation matrices, with each row labelled by its `method`."""
    films = clean(spark, data_dir)
    return union_by_name(
        reports.numeric_correlations(films, method).select(
            F.lit(method).alias("method"), "*"
        )
        for method in correlation.METHODS
    )


def corr_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations of the raw numeric columns using pairwise-complete observations."""
    return correlation.correlate_pairwise(_read_films(spark, data_dir).drop(ROW_ID))


def rank_corr_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Spearman and Kendall correlations of the cleaned films' numeric columns."""
    return correlation.estimate_rank_correlations(clean(spark, data_dir).drop(ROW_ID))


def encode_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each string column of the raw films in sorted order."""
    return _replace_nan_with_null(encoding.encode_sorted(_read_films(spark, data_dir)))


def encode_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode every column of the raw films in order of first appearance."""
    return encoding.encode_first_seen(_read_films(spark, data_dir), ROW_ID)


def encoded_corr(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the correlation matrix of all columns after sorted encoding, and write it with its `strong_pairs`."""
    return _store_with_strong_pairs(
        reports.encoded_correlations(clean(spark, data_dir)), output_dir
    )


def factorized_corr(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the correlation matrix of all columns after first-seen encoding, and write it with its `strong_pairs`."""
    return _store_with_strong_pairs(
        reports.factorized_correlations(clean(spark, data_dir)), output_dir
    )


def encoded_strong_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column pairs with absolute correlation above 0.5 after sorted encoding, in ascending order."""
    return reports.filter_strong_pairs(
        reports.encoded_correlations(clean(spark, data_dir))
    )


def factorized_strong_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column pairs with absolute correlation above 0.5 after first-seen encoding, in ascending order."""
    return reports.filter_strong_pairs(
        reports.factorized_correlations(clean(spark, data_dir))
    )


def strong_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strongly correlated pairs for both encodings, sorted by `encoding` and ascending correlation."""
    queries = {"sorted": encoded_strong_pairs, "first_seen": factorized_strong_pairs}
    pairs_by_encoding = run_concurrently(
        spark, lambda name: queries[name](spark, data_dir), queries
    )
    labelled_pairs = union_by_name(
        pairs.select(F.lit(name).alias("encoding"), "*")
        for name, pairs in pairs_by_encoding.items()
    )
    return labelled_pairs.orderBy("encoding", "corr", "col_a", "col_b")


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the three correlation matrices to wide format for a heat map, with one row per `method` and `column_name`."""
    columns = correlation.numeric_columns(clean(spark, data_dir).drop(ROW_ID))
    matrices = correlation.pairs_to_matrix(
        numeric_corr(spark, data_dir), columns, by=["method"]
    )
    sorted_matrices = matrices.orderBy(
        "method", F.array_position(F.lit(columns), F.col("col_a"))
    )
    return sorted_matrices.withColumnRenamed("col_a", "column_name")


def csv_inferred_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw film files and return a profile of each column, including its inferred type."""
    return loading.load_films(
        read_raw_lines(spark, data_dir, "movies"), new_scratch_path(spark, "films")
    )


def exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full exploration job on the raw film files and return the 15 highest-grossing companies."""
    return job.run_exploration(
        read_raw_lines(spark, data_dir, "movies"), new_scratch_path(spark, "film_study")
    )


def _read_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def _replace_nan_with_null(films: DataFrame) -> DataFrame:
    return map_columns(films, nan_to_null, FLOATING_TYPES)


def _store_with_strong_pairs(matrix: DataFrame, output_dir: str | None) -> DataFrame:
    spark = matrix.sparkSession
    with OutputFolder(
        spark, output_dir or new_scratch_path(spark, "correlations")
    ).replacing() as staging:
        stored_matrix = staging.write("matrix", matrix)
        staging.write("strong_pairs", reports.filter_strong_pairs(stored_matrix))
    return stored_matrix
