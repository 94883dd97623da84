"""Jobs that write cleaned sales. The source is never modified, and each job's outputs are published together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.duplicates import mark_duplicates
from tallyloom.plans.housing import cleaning, reports
from tallyloom.sources.catalog import scan_table
from tallyloom.sources.releases import OutputFolder


def run_cleaning(
    spark: SparkSession, table: str, output_dir: str, deduplicate: bool = False
) -> DataFrame:
    """Clean catalog table `table` and write the `cleaned`, `duplicates` and `vacancy_counts` outputs.

    Returns the written `cleaned` table.
    """
    sales = scan_table(spark, table)
    prepared_sales = cleaning.prepare_for_deduplication(sales, once=True)
    with OutputFolder(spark, output_dir).replacing() as staging:
        outputs = staging.write_all(
            {
                "duplicates": lambda: reports.duplicates(prepared_sales),
                "cleaned": lambda: cleaning.finalize_cleaning(
                    prepared_sales, deduplicate
                ),
                "vacancy_counts": lambda: reports.vacancy_counts(sales),
            }
        )
    return outputs["cleaned"]


def remove_duplicates(sales: DataFrame, output_dir: str) -> DataFrame:
    """Fill addresses, deduplicate the sales into the `kept` and `removed` outputs, and return `kept`.

    The first record of each sale is kept, with the sale's total record count in `n_entries`.
    """
    flagged_sales = mark_duplicates(
        cleaning.prepare_for_deduplication(sales, once=True),
        cleaning.SALE_KEY,
        "unique_id",
    )
    entries = flagged_sales.select(*sales.columns, "n_entries")
    with OutputFolder(sales.sparkSession, output_dir).replacing() as staging:
        outputs = staging.write_split(
            entries, F.col("n_entries").isNotNull(), "kept", "removed"
        )
    return outputs["kept"]
