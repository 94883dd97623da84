"""Case and death reports.

The feed mixes countries with roll-ups (world, continents, unions), which have no continent and do not
add up. Death counts arrive as text, and text that is not a whole number counts as missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName
from tallyloom.functions.dates import to_calendar_date
from tallyloom.functions.numbers import (
    finite,
    parse_integer,
    percent,
    sum_as_long,
    sum_as_decimal,
)
from tallyloom.functions.text import contains_ignore_case
from tallyloom.operators.ordering import sort_rows
from tallyloom.scratch import checkpoint

LOCATION_DATE_KEY = ["location_name", "report_date"]
DEFAULT_NAME_SUBSTRING = "states"


def filter_countries(deaths: DataFrame) -> DataFrame:
    """The feed without its roll-up rows."""
    return deaths.filter("continent IS NOT NULL")


def daily_series(deaths: DataFrame) -> DataFrame:
    """Each country's daily figures as reported, in location and date order."""
    series = filter_countries(deaths).select(
        *LOCATION_DATE_KEY,
        _finite_or_null("total_cases"),
        _finite_or_null("new_cases"),
        "total_deaths",
        _finite_or_null("population")
    )
    return sort_rows(series, LOCATION_DATE_KEY)


def fatality_rate(
    deaths: DataFrame, name_part: str = DEFAULT_NAME_SUBSTRING
) -> DataFrame:
    """Day by day, the percentage of cases that ended in death, for countries whose name holds `name_part`."""
    figures = _filter_countries_by_name(deaths, name_part).select(
        *LOCATION_DATE_KEY,
        parse_integer("total_deaths").alias("total_deaths"),
        _finite_or_null("total_cases")
    )
    return sort_rows(
        figures.withColumn("death_pct", percent("total_deaths", "total_cases")),
        LOCATION_DATE_KEY,
    )


def infection_rate(
    deaths: DataFrame, name_part: str = DEFAULT_NAME_SUBSTRING
) -> DataFrame:
    """Day by day, the percentage of people infected so far, for countries whose name holds `name_part`."""
    figures = _filter_countries_by_name(deaths, name_part).select(
        *LOCATION_DATE_KEY,
        _finite_or_null("total_cases"),
        _finite_or_null("population")
    )
    return sort_rows(
        figures.withColumn("infected_pct", percent("total_cases", "population")),
        LOCATION_DATE_KEY,
    )


def peak_infection(deaths: DataFrame) -> DataFrame:
    """Countries by the highest share ever reported infected; a changed population starts a new row."""
    return _rank_by_peak_infection(
        _aggregate_by_location(
            filter_countries(deaths), "location_name", _finite_or_null("population")
        )
    )


def deaths_by_country(deaths: DataFrame) -> DataFrame:
    """Countries by their highest cumulative death count."""
    return _rank_by_death_count(
        _aggregate_by_location(filter_countries(deaths), "location_name")
    )


def deaths_by_region(deaths: DataFrame) -> DataFrame:
    """Roll-ups by their highest cumulative death count, as reported rather than summed from countries."""
    return _rank_by_death_count(
        _aggregate_by_location(_filter_rollups(deaths), "location_name")
    )


def global_totals(deaths: DataFrame) -> DataFrame:
    """Worldwide cases, deaths and death percentage, from the countries' daily new counts."""
    return _aggregate_global_totals(_aggregate_by_location(filter_countries(deaths)))


def build_summaries(deaths: DataFrame) -> dict[str, DataFrame]:
    """The four reports above from a single pass over the feed."""
    places = checkpoint(
        _aggregate_by_location(
            deaths, "continent", "location_name", _finite_or_null("population")
        )
    )
    return {
        "peak_infection": _rank_by_peak_infection(filter_countries(places)),
        "country_deaths": _rank_by_death_count(filter_countries(places)),
        "region_deaths": _rank_by_death_count(_filter_rollups(places)),
        "global": _aggregate_global_totals(filter_countries(places)),
    }


def global_daily(deaths: DataFrame) -> DataFrame:
    """`global_totals` for each calendar day."""
    days = filter_countries(deaths).groupBy(
        to_calendar_date("report_date").alias("report_day")
    )
    totals = days.agg(
        F.sum(finite("new_cases")).alias("new_cases"),
        sum_as_long(parse_integer("new_deaths")).alias("new_deaths"),
    )
    return totals.withColumn("death_pct", percent("new_deaths", "new_cases"))


def _filter_countries_by_name(deaths: DataFrame, name_part: str) -> DataFrame:
    return filter_countries(deaths).filter(
        contains_ignore_case("location_name", name_part)
    )


def _filter_rollups(deaths: DataFrame) -> DataFrame:
    return deaths.filter("continent IS NULL")


def _aggregate_by_location(reports: DataFrame, *by: ColumnOrName) -> DataFrame:
    """The maxima and sums behind the summaries. Those that a report does not use are never computed."""
    return reports.groupBy(*by).agg(
        F.max(finite("total_cases")).alias("peak_cases"),
        F.max(percent(finite("total_cases"), finite("population"))).alias("peak_pct"),
        F.max(parse_integer("total_deaths")).alias("death_count"),
        F.sum(finite("new_cases")).alias("cases"),
        sum_as_decimal(parse_integer("new_deaths")).alias("deaths"),
    )


def _rank_by_peak_infection(places: DataFrame) -> DataFrame:
    peaks = places.groupBy("location_name", "population").agg(
        *(F.max(c).alias(c) for c in ("peak_cases", "peak_pct"))
    )
    return peaks.orderBy(F.desc_nulls_last("peak_pct"))


def _rank_by_death_count(places: DataFrame) -> DataFrame:
    highest = places.groupBy("location_name").agg(
        F.max("death_count").alias("death_count")
    )
    return highest.orderBy(F.desc_nulls_last("death_count"))


def _aggregate_global_totals(places: DataFrame) -> DataFrame:
    totals = places.agg(
        F.sum("cases").alias("total_cases"),
        F.sum("deaths").try_cast("bigint").alias("total_deaths"),
    )
    return totals.withColumn("death_pct", percent("total_deaths", "total_cases"))


def _finite_or_null(name: str) -> Column:
    return finite(name).alias(name)
