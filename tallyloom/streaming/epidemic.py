"""Streaming aggregations of epidemic reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyloom.functions.dates import to_calendar_date, timestamp_ntz_literal
from tallyloom.functions.numbers import finite, parse_integer, percent
from tallyloom.operators.joins import union_by_name
from tallyloom.plans.epidemic.reports import LOCATION_DATE_KEY, filter_countries
from tallyloom.scratch import materialize
from tallyloom.streaming.folding import IncrementalAggregateTable

# Sum counts in a type wide enough to avoid overflow, so results do not depend on arrival order.
_WIDE_DECIMAL = "decimal(38,0)"


class ContinentDaily:
    """Cases, deaths and death percentage per continent and day."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "continent string, report_day date, n_reports bigint, new_cases double, new_deaths bigint, "
            f"death_pct double, deaths {_WIDE_DECIMAL}"
        )
        new_deaths = F.col("deaths").try_cast("bigint")
        self._days = IncrementalAggregateTable(
            spark,
            path,
            schema,
            keys=["continent", "report_day"],
            aggregates={"n_reports": "sum", "new_cases": "sum", "deaths": "sum"},
            derived={
                "new_deaths": new_deaths,
                "death_pct": percent(new_deaths, "new_cases"),
            },
        )

    def follow(self, deaths: DataFrame) -> DataStreamWriter:
        """Return a stream writer that updates the table from the deaths feed."""
        valid_reports = filter_countries(deaths).filter("report_date IS NOT NULL")
        return self._days.follow(
            valid_reports.select(
                "continent",
                to_calendar_date("report_date").alias("report_day"),
                F.lit(1).alias("n_reports"),
                finite("new_cases").alias("new_cases"),
                parse_integer("new_deaths").alias("deaths"),
            )
        )

    def read(self) -> DataFrame:
        """Read the daily metrics as of the latest batch."""
        return self._days.table.read().drop("deaths")


class LatestCoverage:
    """Total vaccinations and coverage per country, computed from two independent streams.

    A matching row in the other feed may arrive arbitrarily late. Instead of buffering both feeds for a stream-stream
    join, state is aggregated per location and timestamp, where the joined total is report count times total doses.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._tallies = _feed_state_table(spark, f"{path}/tallies")
        self._locations = _location_table(spark, f"{path}/locations")

    def follow(self, deaths: DataFrame, vaccinations: DataFrame) -> DataStreamWriter:
        """Return a stream writer that updates the table from the deaths and vaccinations feeds."""
        reports = filter_countries(deaths).select(
            *LOCATION_DATE_KEY,
            F.lit(1).alias("n_reports"),
            finite("population").alias("population"),
        )
        doses = vaccinations.select(
            *LOCATION_DATE_KEY,
            F.lit(1).alias("n_dose_rows"),
            parse_integer("new_vaccinations").alias("doses"),
        )
        updates = union_by_name([reports, doses]).dropna(subset=LOCATION_DATE_KEY)
        return self._tallies.follow(updates, self._fold)

    def read(self) -> DataFrame:
        """Read vaccination coverage as of the latest batch."""
        return self._locations.table.read().drop("latest", "doses")

    def _fold(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into both tables. State commits last, so a retry never computes deltas from updated state."""
        updates = materialize(self._tallies.table.combine(batch_df))
        if self._locations.lacks(batch_id):
            self._locations.fold(
                _compute_join_deltas(self._tallies.table.versions(), updates), batch_id
            )
        self._tallies.fold(updates, batch_id)


def _compute_join_deltas(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the change in joined totals per location and timestamp when `updates` are merged into `state`."""
    min_date = updates.agg(F.min("report_date")).first()[0]
    recent_state = (
        state.filter(F.col("report_date") >= timestamp_ntz_literal(min_date))
        if min_date
        else state.limit(0)
    )
    affected_df = recent_state.join(updates, LOCATION_DATE_KEY, "semi").withColumn(
        "stored", F.lit(True)
    )
    previous_total = (
        "sum(n_reports) FILTER (WHERE stored) * sum(doses) FILTER (WHERE stored)"
    )
    aggs = [
        "sum(n_reports) > 0 AND sum(n_dose_rows) > 0 AS paired",
        "max(population) AS population",
        f"sum(n_reports) * sum(doses) - coalesce({previous_total}, 0) AS doses",
    ]
    deltas = (
        union_by_name([affected_df, updates])
        .groupBy(*LOCATION_DATE_KEY)
        .agg(*map(F.expr, aggs))
        .filter("paired")
    )
    return deltas.selectExpr(
        "location_name", "struct(report_date, population) AS latest", "doses"
    )


def _feed_state_table(spark: SparkSession, path: str) -> IncrementalAggregateTable:
    """Return the state table that aggregates both feeds by location and timestamp."""
    schema = (
        "location_name string, report_date timestamp_ntz, n_reports bigint, population double, n_dose_rows bigint, "
        f"doses {_WIDE_DECIMAL}"
    )
    aggregates = {
        "n_reports": "sum",
        "population": "max",
        "n_dose_rows": "sum",
        "doses": "sum",
    }
    return IncrementalAggregateTable(spark, path, schema, LOCATION_DATE_KEY, aggregates)


def _location_table(spark: SparkSession, path: str) -> IncrementalAggregateTable:
    schema = (
        "location_name string, last_date timestamp_ntz, population double, total_vaccinations bigint, "
        f"vaccinated_pct double, latest struct<report_date: timestamp_ntz, population: double>, doses {_WIDE_DECIMAL}"
    )
    total_vaccinations = F.col("doses").try_cast("bigint")
    return IncrementalAggregateTable(
        spark,
        path,
        schema,
        keys=["location_name"],
        aggregates={"latest": "max", "doses": "sum"},
        derived={
            "last_date": F.col("latest.report_date"),
            "population": F.col("latest.population"),
            "total_vaccinations": total_vaccinations,
            "vaccinated_pct": percent(total_vaccinations, "latest.population"),
        },
    )
