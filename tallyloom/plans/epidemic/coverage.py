"""Vaccination coverage: running totals as a share of the population, and the tables that store them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import year_month_key, timestamp_ntz_literal
from tallyloom.functions.numbers import percent, sum_as_decimal
from tallyloom.operators.joins import join_summary, union_by_name
from tallyloom.operators.ordering import add_null_safe
from tallyloom.plans.epidemic.reports import LOCATION_DATE_KEY, filter_countries
from tallyloom.plans.epidemic.running import (
    cast_totals_to_bigint,
    running_vaccinations,
    compute_decimal_totals,
)
from tallyloom.scratch import materialize
from tallyloom.sources.catalog import insert_select, recreate_table
from tallyloom.sources.partitioned import PartitionedTable, by_month

STAGING_SCHEMA = (
    "continent string, location_name string, report_date timestamp_ntz, population decimal(18,0), "
    "new_vaccinations decimal(18,0), running_vaccinations decimal(18,0)"
)
COVERAGE_SCHEMA = (
    "continent string, location_name string, report_date timestamp_ntz, population double, "
    "new_vaccinations bigint, running_vaccinations bigint, vaccinated_pct double"
)


def with_vaccinated_pct(running_totals: DataFrame) -> DataFrame:
    """Add `vaccinated_pct`. It counts doses rather than people, so it can exceed 100."""
    return running_totals.withColumn(
        "vaccinated_pct", percent("running_vaccinations", "population")
    )


def stage_coverage(
    running_totals: DataFrame, table_name: str, location: str | None = None
) -> DataFrame:
    """Recreate the typed catalog table, insert `running_totals`, and read it back with `vaccinated_pct`."""
    spark = running_totals.sparkSession
    recreate_table(spark, table_name, STAGING_SCHEMA, location)
    insert_select(running_totals, table_name)
    return with_vaccinated_pct(spark.table(table_name))


def coverage_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table maintained by `refresh_coverage`, partitioned by report month."""
    return PartitionedTable(spark, path, COVERAGE_SCHEMA, by_month("report_date"))


def build_coverage(
    table: PartitionedTable, deaths: DataFrame, vaccinations: DataFrame, until: date
) -> None:
    """Fully rebuild `table` from the rows loaded before `until`."""
    before_cutoff = F.col("loaded_at") < timestamp_ntz_literal(until)
    table.replace(
        with_vaccinated_pct(
            running_vaccinations(
                deaths.filter(before_cutoff), vaccinations.filter(before_cutoff)
            )
        )
    )


def refresh_coverage(
    table: PartitionedTable, deaths: DataFrame, vaccinations: DataFrame, since: date
) -> None:
    """Incrementally refresh `table` from the full feeds. It must already reflect the rows loaded before `since`.

    Each location is recomputed from its earliest newly loaded report date, starting from the sum of stored doses
    before that date. Earlier monthly partitions are not rewritten. The refresh is idempotent.
    """
    loads = union_by_name(
        feed.select(*LOCATION_DATE_KEY, "loaded_at")
        for feed in (filter_countries(deaths), vaccinations)
    )
    new_rows = loads.filter(F.col("loaded_at") >= timestamp_ntz_literal(since)).dropna()
    restart_dates = materialize(
        new_rows.groupBy("location_name").agg(F.min("report_date").alias("restart"))
    )
    min_date, first_month = restart_dates.select(
        F.min("restart"), year_month_key(F.min("restart"))
    ).first()
    if min_date is None:
        return

    def filter_unchanged(df: DataFrame) -> DataFrame:
        return join_summary(df, restart_dates, ["location_name"]).filter(
            "restart IS NULL OR report_date < restart"
        )

    # The stored running total is null on overflow, so recompute the opening total from the daily doses.
    dose_sum = sum_as_decimal("new_vaccinations").alias("opening")
    opening_totals = (
        filter_unchanged(table.read())
        .filter("restart IS NOT NULL")
        .groupBy("location_name")
        .agg(dose_sum)
    )
    # Attach the opening totals to the feed rows to avoid an extra join once the two feeds are joined.
    restart_state = materialize(
        join_summary(restart_dates, opening_totals, ["location_name"])
    )

    def filter_affected(feed: DataFrame) -> DataFrame:
        return join_summary(feed, restart_state, ["location_name"]).filter(
            "report_date >= restart"
        )

    recent = [
        feed.filter(F.col("report_date") >= timestamp_ntz_literal(min_date))
        for feed in (deaths, vaccinations)
    ]
    partial_totals = compute_decimal_totals(
        *map(filter_affected, recent), carried=["opening"], names_from=recent
    )
    recomputed = cast_totals_to_bigint(
        partial_totals.withColumn("total", add_null_safe("opening", "total"))
    )
    months = [month for month in table.partitions() if month >= first_month]
    table.replace(
        union_by_name(
            [filter_unchanged(table.read(months)), with_vaccinated_pct(recomputed)]
        ),
        months,
    )
