"""Running vaccination totals for the dates present in both feeds.

Country reports are inner-joined to vaccination rows on exact location and timestamp. Duplicate keys
therefore fan out, and all joined rows with the same key share one total.

A catalog view requires SQL text. The DataFrame path reuses that SQL, except where it avoids a shuffle in a way
that SQL cannot express.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window

from tallyloom.functions.numbers import (
    INTEGER_PATTERN,
    full_match_pattern,
    sum_as_decimal,
)
from tallyloom.operators.joins import (
    MAX_HOT_KEYS,
    hot_key_predicate,
    repartition_with_id,
    union_by_name,
)
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.catalog import create_or_replace_view

# A location with more rows than this across both feeds is treated as skewed and bypasses the per-location window.
SKEW_THRESHOLD_ROWS = 4000

# Using a hash of the keys as the first join key lets the sorts compare numbers instead of strings.
_JOIN_KEY_HASH_SQL = "xxhash64(location_name, CAST(report_date AS timestamp_ntz))"

_REPORTS_SQL = f"""
SELECT {_JOIN_KEY_HASH_SQL} AS pair, continent, location_name, report_date,
       if(abs(population) < double('inf'), population, NULL) AS population{{carried}}
FROM {{deaths}}
WHERE continent IS NOT NULL AND {{locations}}
"""

_DOSES_SQL = f"""
SELECT {_JOIN_KEY_HASH_SQL} AS pair, location_name, report_date,
       if(new_vaccinations RLIKE r'{full_match_pattern(INTEGER_PATTERN, padded=True)}',
          try_cast(new_vaccinations AS bigint), NULL) AS new_vaccinations
FROM {{vaccinations}}
WHERE {{locations}}
"""

_FEEDS_CTE = f"WITH reports AS ({_REPORTS_SQL}), doses AS ({_DOSES_SQL})"

_WINDOW_TOTALS_SQL = f"""{_FEEDS_CTE}
SELECT continent, location_name, report_date, population, new_vaccinations,
       sum(CAST(new_vaccinations AS decimal(28, 0))) OVER to_date AS total
FROM reports JOIN doses USING (pair, location_name, report_date)
WINDOW to_date AS (PARTITION BY location_name ORDER BY report_date)
"""

# Totals are computed on one row per timestamp and joined back to the feeds, so the fanned-out rows are never shuffled.
# Timestamps are bucketed into five nested levels, with 4,096 buckets per parent. The prefix sum for a timestamp adds up
# its earlier sibling buckets at each level, so no window partition exceeds 4,096 rows for any timestamp distribution.
# The two final joins use different keys, so each gets its own shuffle in which a skewed timestamp can be
# split. If the reports are broadcast instead, the repartition hint distributes the joined rows across tasks.
_PREAGGREGATED_TOTALS_SQL = f"""{_FEEDS_CTE}, steps AS (
  SELECT location_name, report_date, sum(reported) * sum(CAST(new_vaccinations AS decimal(28, 0))) AS added,
         (report_date - timestamp_ntz'1970-01-01') div INTERVAL 1 MICROSECOND AS tick
  FROM (SELECT location_name, report_date, 1 AS reported, NULL AS new_vaccinations FROM reports
        UNION ALL
        SELECT location_name, report_date, NULL, new_vaccinations FROM doses)
  WHERE location_name IS NOT NULL AND report_date IS NOT NULL
  GROUP BY location_name, report_date
), nested AS (
  SELECT location_name, report_date, added, bits, shiftright(tick, bits) AS period
  FROM steps LATERAL VIEW explode(array(0, 12, 24, 36, 48)) AS bits
), periods AS (
  SELECT location_name, bits, period, sum(sum(added)) OVER earlier AS before
  FROM nested GROUP BY location_name, bits, period
  WINDOW earlier AS (PARTITION BY location_name, bits, shiftright(period, 12) ORDER BY period
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), totals AS (
  SELECT location_name, report_date, coalesce(sum(before) + max(added), sum(before), max(added)) AS total
  FROM nested JOIN periods USING (location_name, bits, period)
  GROUP BY location_name, report_date
)
SELECT continent, location_name, report_date, population, new_vaccinations, total{{carried}}
FROM (SELECT /*+ REPARTITION({{tasks}}) */ doses.*, total FROM doses LEFT JOIN totals
      ON doses.location_name <=> totals.location_name AND doses.report_date <=> totals.report_date)
JOIN reports USING (pair, location_name, report_date)
"""

_SKEWED_LOCATIONS_SQL = f"""
WITH crowded AS (
  SELECT location_name AS name, count(*) AS n
  FROM (SELECT location_name FROM {{deaths}} UNION ALL SELECT location_name FROM {{vaccinations}})
  GROUP BY location_name HAVING n > {SKEW_THRESHOLD_ROWS}
  ORDER BY n DESC, name LIMIT {MAX_HOT_KEYS}
)
"""

_BIGINT_TOTAL_EXPRS = [
    "* EXCEPT (total)",
    "try_cast(total AS bigint) AS running_vaccinations",
]


def running_vaccinations(
    deaths: DataFrame,
    vaccinations: DataFrame,
    skew_threshold: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Join reports to vaccination rows and add each location's running total of doses."""
    return cast_totals_to_bigint(
        compute_decimal_totals(deaths, vaccinations, skew_threshold)
    )


def compute_decimal_totals(
    deaths: DataFrame,
    vaccinations: DataFrame,
    skew_threshold: int = SKEW_THRESHOLD_ROWS,
    carried: Sequence[str] = (),
    names_from: Sequence[DataFrame] = (),
) -> DataFrame:
    """Join the feeds and compute the running `total` as a decimal to avoid overflow.

    The `carried` columns are passed through from `deaths`. For detecting skewed locations, `names_from` can
    supply DataFrames that are cheaper to count; they must contain at least the rows of both feeds.
    """
    spark = deaths.sparkSession
    location_names = union_by_name(
        feed.select("location_name") for feed in names_from or (deaths, vaccinations)
    ).dropna()
    skewed_predicate = hot_key_predicate(
        location_names, ["location_name"], skew_threshold
    )

    def query_feeds(template: str, predicate: str) -> DataFrame:
        return spark.sql(
            _build_union_sql(spark, {template: predicate}, carried),
            deaths=deaths,
            vaccinations=vaccinations,
        )

    non_skewed_predicate = f"NOT {skewed_predicate}" if skewed_predicate else "true"
    totals = _compute_copartitioned_totals(
        query_feeds(_REPORTS_SQL, non_skewed_predicate),
        query_feeds(_DOSES_SQL, non_skewed_predicate),
        carried,
    )
    return (
        totals.unionByName(query_feeds(_PREAGGREGATED_TOTALS_SQL, skewed_predicate))
        if skewed_predicate
        else totals
    )


def cast_totals_to_bigint(totals: DataFrame) -> DataFrame:
    """Replace `total` with the bigint column `running_vaccinations`, which is null on overflow."""
    return totals.selectExpr(*_BIGINT_TOTAL_EXPRS)


def publish_running_view(
    spark: SparkSession, view_name: str, deaths_table: str, vaccinations_table: str
) -> DataFrame:
    """Publish `running_vaccinations` as a view that always reflects the current data in both catalog tables.

    The view detects skew on every read, so it also handles locations that become skewed later.
    """
    skewed_predicate = "EXISTS (SELECT /*+ BROADCAST(crowded) */ 1 FROM crowded WHERE name = location_name)"
    totals_sql = _build_union_sql(
        spark,
        {
            _WINDOW_TOTALS_SQL: f"NOT {skewed_predicate}",
            _PREAGGREGATED_TOTALS_SQL: skewed_predicate,
        },
    )
    query = f"{_SKEWED_LOCATIONS_SQL} SELECT {', '.join(_BIGINT_TOTAL_EXPRS)} FROM ({totals_sql})"
    return create_or_replace_view(
        spark,
        view_name,
        query.format(deaths=deaths_table, vaccinations=vaccinations_table),
    )


def _compute_copartitioned_totals(
    reports: DataFrame, doses: DataFrame, carried: Sequence[str]
) -> DataFrame:
    """Compute the same rows as `_WINDOW_TOTALS_SQL`, with the join and window sharing one shuffle and sort by location."""
    partition_cols = ["location_name", "lane"]
    joined = repartition_with_id(reports, "location_name").join(
        repartition_with_id(doses, "location_name"), [*partition_cols, "report_date"]
    )
    total = (
        sum_as_decimal("new_vaccinations")
        .over(Window.partitionBy(partition_cols).orderBy("report_date"))
        .alias("total")
    )
    return joined.select(
        "continent",
        "location_name",
        "report_date",
        "population",
        "new_vaccinations",
        total,
        *carried,
    )


def _build_union_sql(
    spark: SparkSession,
    predicates_by_template: dict[str, str],
    carried: Sequence[str] = (),
) -> str:
    """Union the SQL templates, each with its location predicate, leaving {deaths} and {vaccinations} as placeholders."""
    query = " UNION ALL ".join(
        f"({template.replace('{locations}', predicate)})"
        for template, predicate in predicates_by_template.items()
    )
    query = query.replace("{carried}", "".join(f", {name}" for name in carried))
    return query.replace("{tasks}", str(get_shuffle_partitions(spark)))
