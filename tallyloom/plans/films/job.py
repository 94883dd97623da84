"""Film exploration job: build profiles, outliers, correlations and company rankings from raw lines."""

from functools import partial

from pyspark.sql import DataFrame

from tallyloom.operators.correlation import METHODS
from tallyloom.operators.duplicates import deduplicate_rows
from tallyloom.operators.profile import missing_report
from tallyloom.operators.quantiles import box_stats
from tallyloom.plans.films import reports
from tallyloom.plans.films.cleaning import ROW_ID
from tallyloom.plans.films.loading import ParsedFilms
from tallyloom.sources.releases import OutputFolder


def run_exploration(lines: DataFrame, output_dir: str) -> DataFrame:
    """Analyze the raw lines of film files, overwrite the outputs in `output_dir`, and return the top companies."""
    parsed = ParsedFilms(lines)
    with OutputFolder(lines.sparkSession, output_dir).replacing() as staging:
        films = staging.write("clean_films", parsed.clean_films())
        outputs = staging.write_all(
            {
                "factorized_corr": lambda: reports.factorized_correlations(films),
                "encoded_corr": lambda: reports.encoded_correlations(films),
                **{
                    f"{method}_corr": partial(
                        reports.numeric_correlations, films, method
                    )
                    for method in METHODS
                },
                "gross_box_stats": lambda: box_stats(films, "gross"),
                "films_by_gross": lambda: reports.rank_by_gross(films),
                "distinct_films": lambda: deduplicate_rows(films, ROW_ID),
                "budget_fit": lambda: reports.budget_fit(films),
                "company_year_gross": lambda: reports.company_year_gross(films),
                "top_companies": lambda: reports.top_companies(films),
                "top_company_years": lambda: reports.top_company_years(films),
                "missing_report": lambda: missing_report(parsed.films().drop(ROW_ID)),
                "rejected_lines": parsed.rejected,
            }
        )
        staging.write_all(
            {
                "gross_outliers": lambda: reports.gross_outliers(
                    films, outputs["gross_box_stats"]
                ),
                "encoded_strong_pairs": lambda: reports.filter_strong_pairs(
                    outputs["encoded_corr"]
                ),
                "factorized_strong_pairs": lambda: reports.filter_strong_pairs(
                    outputs["factorized_corr"]
                ),
            }
        )
    return outputs["top_companies"]
