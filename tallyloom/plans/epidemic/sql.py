"""DuckDB SQL equivalents of the epidemic queries."""

from tallyloom.plans.sql_parts import finite_or_null, percent, parse_bigint

COUNTRIES = f"""(
  SELECT * REPLACE ({finite_or_null("population")} AS population, {finite_or_null("total_cases")} AS total_cases,
                    {finite_or_null("new_cases")} AS new_cases),
         {parse_bigint("total_deaths")} AS deaths_to_date, {parse_bigint("new_deaths")} AS deaths_today
  FROM epi_deaths WHERE continent IS NOT NULL
)"""

DAILY_SERIES = f"""
SELECT location_name, report_date, total_cases, new_cases, total_deaths, population FROM {COUNTRIES}
"""

FATALITY_RATE = f"""
SELECT location_name, report_date, deaths_to_date AS total_deaths, total_cases,
       {percent("deaths_to_date", "total_cases")} AS death_pct
FROM {COUNTRIES} WHERE location_name ILIKE '%states%'
"""

INFECTION_RATE = f"""
SELECT location_name, report_date, total_cases, population, {percent("total_cases", "population")} AS infected_pct
FROM {COUNTRIES} WHERE location_name ILIKE '%states%'
"""

PEAK_INFECTION = f"""
SELECT location_name, population, max(total_cases) AS peak_cases,
       max({percent("total_cases", "population")}) AS peak_pct
FROM {COUNTRIES} GROUP BY ALL
"""

DEATHS_BY_COUNTRY = f"SELECT location_name, max(deaths_to_date) AS death_count FROM {COUNTRIES} GROUP BY ALL"

DEATHS_BY_REGION = f"""
SELECT location_name, max({parse_bigint("total_deaths")}) AS death_count
FROM epi_deaths WHERE continent IS NULL GROUP BY ALL
"""

GLOBAL_TOTALS = f"""
SELECT sum(new_cases) AS total_cases, sum(deaths_today)::BIGINT AS total_deaths,
       {percent("sum(deaths_today)", "sum(new_cases)")} AS death_pct
FROM {COUNTRIES}
"""

GLOBAL_DAILY = f"""
SELECT report_date::DATE AS report_day, sum(new_cases) AS new_cases, sum(deaths_today)::BIGINT AS new_deaths,
       {percent("sum(deaths_today)", "sum(new_cases)")} AS death_pct
FROM {COUNTRIES} GROUP BY ALL
"""

RUNNING_VACCINATIONS = f"""
SELECT continent, location_name, report_date, population, doses AS new_vaccinations,
       try_cast(sum(doses) OVER (PARTITION BY location_name ORDER BY report_date) AS BIGINT)
         AS running_vaccinations
FROM {COUNTRIES}
JOIN (SELECT location_name, report_date, {parse_bigint("new_vaccinations")} AS doses FROM epi_vaccinations)
USING (location_name, report_date)
"""

VACCINATION_COVERAGE = f"""
SELECT *, {percent("running_vaccinations", "population")} AS vaccinated_pct FROM ({RUNNING_VACCINATIONS})
"""

COVERAGE_TABLE = f"""
SELECT *, {percent("running_vaccinations", "population")} AS vaccinated_pct
FROM (
  SELECT continent, location_name, report_date, try_cast(round(population) AS DECIMAL(18, 0)) AS population,
         try_cast(new_vaccinations AS DECIMAL(18, 0)) AS new_vaccinations,
         try_cast(running_vaccinations AS DECIMAL(18, 0)) AS running_vaccinations
  FROM ({RUNNING_VACCINATIONS})
)
"""

COVERAGE_VIEW = RUNNING_VACCINATIONS

COVERAGE_REFRESH = VACCINATION_COVERAGE


def _validation_counts_sql(table: str, other_table: str, count_cols: list[str]) -> str:
    join_condition = (
        "x.location_name = f.location_name AND x.report_date = f.report_date"
    )
    conditions = {
        "missing_key": "location_name IS NULL OR report_date IS NULL",
        "repeated_key": f"(SELECT count(*) FROM {table} x WHERE {join_condition}) > 1",
        "unmatched_key": "location_name IS NOT NULL AND report_date IS NOT NULL "
        f"AND NOT EXISTS (FROM {other_table} x WHERE {join_condition})",
        "bad_count": " OR ".join(
            f"({col_name} IS NOT NULL AND {parse_bigint(col_name)} IS NULL)"
            for col_name in count_cols
        ),
    }
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{finding}' AS finding, count(*) AS n_rows FROM {table} f WHERE {condition}"
        for finding, condition in conditions.items()
    )


FEED_VALIDATION = f"""
{_validation_counts_sql("epi_deaths", "epi_vaccinations", ["total_deaths", "new_deaths"])}
UNION ALL
{_validation_counts_sql("epi_vaccinations", "epi_deaths", ["new_vaccinations"])}
"""

REPORTS_UPSERT = f"""
SELECT * FROM (
  SELECT * REPLACE ({finite_or_null("population")} AS population, {finite_or_null("total_cases")} AS total_cases,
                    {finite_or_null("new_cases")} AS new_cases)
  FROM epi_deaths WHERE location_name IS NOT NULL AND report_date IS NOT NULL
)
QUALIFY row_number() OVER (
  PARTITION BY location_name, report_date
  ORDER BY loaded_at DESC, total_cases DESC NULLS LAST, new_cases DESC NULLS LAST, population DESC NULLS LAST,
           total_deaths DESC NULLS LAST, new_deaths DESC NULLS LAST, continent DESC NULLS LAST
) = 1
"""

REPORTING_JOB = f"""
SELECT 'peak_infection' AS report, location_name, population, peak_cases AS cases, NULL::BIGINT AS deaths,
       peak_pct AS pct
FROM ({PEAK_INFECTION})
UNION ALL SELECT 'country_deaths', location_name, NULL, NULL, death_count, NULL FROM ({DEATHS_BY_COUNTRY})
UNION ALL SELECT 'region_deaths', location_name, NULL, NULL, death_count, NULL FROM ({DEATHS_BY_REGION})
UNION ALL SELECT 'global', NULL, NULL, total_cases, total_deaths, death_pct FROM ({GLOBAL_TOTALS})
"""

SEVEN_DAY_TREND = f"""
WITH days AS (
  SELECT *, report_date::DATE AS report_day FROM {COUNTRIES} WHERE location_name IS NOT NULL AND report_date IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY location_name, report_day
    ORDER BY loaded_at DESC, new_cases DESC NULLS LAST, deaths_today DESC NULLS LAST, population DESC NULLS LAST
  ) = 1
), weeks AS (
  SELECT d.location_name, d.report_day, d.population, count(*) FILTER (d.report_day - e.report_day < 7) AS n_days,
         sum(e.new_cases) FILTER (d.report_day - e.report_day < 7) AS cases,
         sum(e.deaths_today) FILTER (d.report_day - e.report_day < 7) AS deaths,
         sum(e.new_cases) FILTER (d.report_day - e.report_day >= 7) AS earlier
  FROM days d JOIN days e ON d.location_name = e.location_name AND d.report_day - e.report_day BETWEEN 0 AND 13
  GROUP BY ALL
)
SELECT location_name, report_day, n_days, {finite_or_null("cases")} AS cases_7d, try_cast(deaths AS BIGINT) AS deaths_7d,
       CASE WHEN population > 0 THEN cases_7d * 100000 / population END AS incidence,
       CASE WHEN {finite_or_null("earlier")} > 0 THEN cases_7d / earlier END AS growth
FROM weeks
"""
