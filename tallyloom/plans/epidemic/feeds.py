"""Feed preparation: quarantine invalid rows and deduplicate reports to their latest revision."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.numbers import finite, parse_integer
from tallyloom.operators.cleaning import FLOATING_TYPES, map_columns
from tallyloom.operators.joins import join_summary, count_keys_by_table, union_by_name
from tallyloom.operators.summaries import count_conditions
from tallyloom.plans.epidemic.reports import LOCATION_DATE_KEY
from tallyloom.scratch import materialize
from tallyloom.session import run_concurrently
from tallyloom.sources.merged import MergedTable
from tallyloom.sources.releases import StagedRelease, OutputFolder
from tallyloom.sources.tables import SCHEMAS

VALIDATION_CHECKS = ("missing_key", "repeated_key", "unmatched_key", "bad_count")

# The columns of each feed that store counts as strings.
STRING_COUNT_COLUMNS = {
    "epi_deaths": ("total_deaths", "new_deaths"),
    "epi_vaccinations": ("new_vaccinations",),
}

# Deduplication keeps the revision that sorts highest by these columns. All non-key columns are included, so
# the result is deterministic regardless of arrival order.
DEDUP_ORDER_COLUMNS = (
    "loaded_at",
    "total_cases",
    "new_cases",
    "population",
    "total_deaths",
    "new_deaths",
    "continent",
)

_HAS_KEY = "location_name IS NOT NULL AND report_date IS NOT NULL"


def validate_feeds(
    deaths: DataFrame, vaccinations: DataFrame, output_dir: str
) -> DataFrame:
    """Quarantine rows that the reports would misparse, drop or duplicate, and return failure counts per check.

    Each feed is split into the outputs `<feed>_valid` and `<feed>_quarantine`. Quarantined rows list their
    failed checks in `findings`.
    """
    feeds = {"epi_deaths": deaths, "epi_vaccinations": vaccinations}
    key_counts = count_keys_by_table(
        feeds, LOCATION_DATE_KEY, daily="report_date"
    ).filter(_HAS_KEY)
    # Most keys occur exactly once in each feed and do not need to be joined back.
    invalid_keys = materialize(
        key_counts.filter("epi_deaths != 1 OR epi_vaccinations != 1")
    )
    spark = deaths.sparkSession
    with OutputFolder(spark, output_dir).replacing() as release:
        counts = run_concurrently(
            spark,
            lambda name: _quarantine(name, feeds[name], invalid_keys, release),
            feeds,
        )
    return union_by_name(counts.values())


def _quarantine(
    name: str, df: DataFrame, invalid_keys: DataFrame, release: StagedRelease
) -> DataFrame:
    checked = join_summary(
        df, invalid_keys.filter(F.col(name) > 0), LOCATION_DATE_KEY
    ).select(*df.columns, _failed_checks(name))
    outputs = release.write_split(
        checked, F.size("findings") > 0, f"{name}_quarantine", f"{name}_valid"
    )
    conditions = {
        check: F.array_contains("findings", check) for check in VALIDATION_CHECKS
    }
    counts = count_conditions(
        outputs[f"{name}_quarantine"], conditions, "finding", "n_rows"
    )
    return counts.select(F.lit(name).alias("table_name"), "*")


def _failed_checks(feed_name: str) -> Column:
    parse_errors = [
        F.col(name).isNotNull() & parse_integer(name).isNull()
        for name in STRING_COUNT_COLUMNS[feed_name]
    ]
    conditions = {
        "missing_key": ~F.expr(_HAS_KEY),
        "repeated_key": F.col(feed_name) > 1,
        "unmatched_key": F.least(*STRING_COUNT_COLUMNS) == 0,
        "bad_count": F.array_max(F.array(*parse_errors)),
    }
    labels = F.array(
        *(F.when(conditions[name], name).otherwise("") for name in VALIDATION_CHECKS)
    )
    return F.array_remove(labels, "").alias("findings")


def latest_revisions(reports: DataFrame) -> DataFrame:
    """Deduplicate by location and date, keeping the revision that sorts highest by `DEDUP_ORDER_COLUMNS`."""
    # Aggregating whole rows requires a sort, which is faster when the grouping key starts with a hash.
    revisions = reports.groupBy(F.xxhash64(*LOCATION_DATE_KEY), *LOCATION_DATE_KEY)
    latest = revisions.agg(F.max(F.struct(*DEDUP_ORDER_COLUMNS)).alias("winner"))
    return latest.select(*LOCATION_DATE_KEY, "winner.*").select(*reports.columns)


def reports_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the table maintained by `upsert_load`."""
    return MergedTable(
        spark, f"{output_dir}/reports", SCHEMAS["epi_deaths"], latest_revisions
    )


def missing_key_output(
    spark: SparkSession, output_dir: str, load_name: str
) -> OutputFolder:
    """Return the folder where `upsert_load` writes rows with a null location or date, as the output `rows`."""
    return OutputFolder(spark, f"{output_dir}/keyless/{load_name}")


def upsert_load(load_df: DataFrame, load_name: str, output_dir: str) -> None:
    """Upsert one load of the deaths feed into the reports table, writing only the reports in that load.

    Loads may arrive in any order, and rerunning a load under the same name is idempotent.
    """
    spark = load_df.sparkSession
    with missing_key_output(spark, output_dir, load_name).replacing() as release:
        release.write("rows", load_df.filter(f"NOT ({_HAS_KEY})"))
    valid_df = map_columns(load_df.filter(_HAS_KEY), finite, FLOATING_TYPES)
    reports_table(spark, output_dir).merge(valid_df)
