"""Rolling seven-day metrics that smooth out day-of-week effects in reporting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import to_calendar_date
from tallyloom.functions.numbers import finite, parse_integer, sum_as_decimal
from tallyloom.plans.epidemic.reports import LOCATION_DATE_KEY, filter_countries

DAYS_PER_WEEK = 7
INCIDENCE_BASE = 100_000

# Each window partition covers this many days for one location, plus a two-week lookback.
_PERIOD_DAYS = 512


def seven_day_trend(deaths: DataFrame) -> DataFrame:
    """Compute trailing seven-day cases, deaths, incidence and growth per country and reported day.

    Only the latest revision of each day is used. Growth is the week-over-week case ratio, and incidence is cases
    per 100,000 people. Each is null when its denominator is missing or not positive.
    """
    revision = F.struct(
        "loaded_at",
        finite("new_cases").alias("cases"),
        parse_integer("new_deaths").alias("deaths"),
        finite("population").alias("population"),
    )
    valid_reports = filter_countries(deaths).dropna(subset=LOCATION_DATE_KEY)
    latest_revisions = valid_reports.groupBy(
        "location_name", to_calendar_date("report_date").alias("report_day")
    ).agg(F.max(revision).alias("r"))
    epoch_day = F.unix_date("report_day")
    base_period, last_period = (
        F.floor((epoch_day + offset) / _PERIOD_DAYS)
        for offset in (0, 2 * DAYS_PER_WEEK - 1)
    )
    bucketed = latest_revisions.select(
        "*", "r.*", F.explode(F.sequence(base_period, last_period)).alias("period")
    )

    window_spec = Window.partitionBy("location_name", "period").orderBy(epoch_day)
    current_week = window_spec.rangeBetween(1 - DAYS_PER_WEEK, 0)
    previous_week = window_spec.rangeBetween(1 - 2 * DAYS_PER_WEEK, -DAYS_PER_WEEK)
    rolling_exprs = {
        "n_days": F.count("*").over(current_week),
        "cases_7d": finite(F.sum("cases").over(current_week)),
        "deaths_7d": sum_as_decimal("deaths").over(current_week).try_cast("bigint"),
        "cases_before": finite(F.sum("cases").over(previous_week)),
    }
    rolling_totals = bucketed.withColumns(rolling_exprs).filter(
        F.col("period") == base_period
    )
    return rolling_totals.selectExpr(
        "location_name",
        "report_day",
        "n_days",
        "cases_7d",
        "deaths_7d",
        f"if(population > 0, cases_7d * {INCIDENCE_BASE} / population, NULL) AS incidence",
        "if(cases_before > 0, cases_7d / cases_before, NULL) AS growth",
    )
