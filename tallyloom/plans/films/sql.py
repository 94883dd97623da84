"""DuckDB SQL equivalents of the film queries. Kendall's tau compares all pairs of rows, so keep the input small."""

from tallyloom.plans.sql_parts import finite_or_null, parsed_records

TYPES = {
    "title": "string",
    "genre": "string",
    "rating": "string",
    "director": "string",
    "company": "string",
    "film_year": "bigint",
    "released": "string",
    "budget": "double",
    "gross": "double",
    "score": "double",
    "votes": "bigint",
    "runtime": "double",
}
NUMBERS = [name for name, data_type in TYPES.items() if data_type != "string"]
_FEATURES = [*TYPES, "yearcorrect"]

_WITHOUT_NAN = [
    f"if(isnan({name}), NULL, {name}) AS {name}"
    for name in NUMBERS
    if TYPES[name] == "double"
]

FILMS = f"(SELECT * REPLACE ({', '.join(_WITHOUT_NAN)}) FROM movies)"

PREVIEW = f"SELECT * FROM {FILMS} ORDER BY row_id LIMIT 5"

MISSING_REPORT = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) - count({name}) AS n_missing,
               round_even(100 * n_missing / nullif(count(*), 0), 0)::BIGINT AS missing_pct
        FROM {FILMS}"""
    for name, data_type in TYPES.items()
)

CLEAN = f"""
SELECT * FROM (
  SELECT * REPLACE (try_cast(trunc(budget) AS BIGINT) AS budget, try_cast(trunc(gross) AS BIGINT) AS gross,
                    {finite_or_null("score")} AS score, {finite_or_null("runtime")} AS runtime),
         released[:4] AS yearcorrect
  FROM movies
) WHERE COLUMNS(*) IS NOT NULL
"""

BY_GROSS = (
    f"SELECT row_number() OVER (ORDER BY gross DESC, row_id) AS place, * FROM ({CLEAN})"
)

DISTINCT = f"""
SELECT * FROM ({CLEAN}) QUALIFY row_number() OVER (PARTITION BY {", ".join(TYPES)} ORDER BY row_id) = 1
"""

_BOXED = f"""(
  SELECT *, CASE WHEN gross < q1 - 1.5 * (q3 - q1) THEN 'low' WHEN gross > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
  FROM (
    SELECT *, quantile_cont(gross, 0.25) OVER () AS q1, quantile_cont(gross, 0.5) OVER () AS median,
           quantile_cont(gross, 0.75) OVER () AS q3
    FROM ({CLEAN})
  )
)"""

GROSS_BOX_STATS = f"""
SELECT count(*) AS n, max(q1) AS q1, max(median) AS median, max(q3) AS q3,
       min(gross) FILTER (side IS NULL) AS whisker_low, max(gross) FILTER (side IS NULL) AS whisker_high,
       count(side) AS n_outliers
FROM {_BOXED}
"""

GROSS_OUTLIERS = (
    f"SELECT row_id, title, company, gross, side FROM {_BOXED} WHERE side IS NOT NULL"
)


def pearson(x: str, y: str) -> str:
    """Build a Pearson correlation expression that is null unless both inputs vary."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def mean_rank(value: str, partition_by: str) -> str:
    """Build an expression that ranks `value` within each partition, giving ties their average rank."""
    tie_count = f"count(*) OVER (PARTITION BY {partition_by}, {value})"
    return f"rank() OVER (PARTITION BY {partition_by} ORDER BY {value}) + ({tie_count} - 1) / 2"


def linear_fit(x: str, y: str) -> str:
    """Build the SELECT list for a least-squares regression of `y` on `x`."""
    residual_sum_of_squares = (
        f"greatest(0, regr_syy({y}, {x}) - slope * regr_sxy({y}, {x}))"
    )
    return f"""
    count(*) AS n, CASE WHEN min({x}) < max({x}) THEN regr_slope({y}, {x}) END AS slope,
    avg({y}) - slope * avg({x}) AS intercept, pow({pearson(x, y)}, 2) AS r2,
    CASE WHEN n > 2 AND slope IS NOT NULL THEN sqrt({residual_sum_of_squares} / (n - 2) / regr_sxx({y}, {x})) END
      AS slope_stderr
    """


BUDGET_FIT = f"SELECT {linear_fit('gross', 'budget')} FROM ({CLEAN})"

GENRE_FIT = f"""
SELECT genre, n, pearson, spearman, slope, intercept
FROM (
  SELECT genre, {pearson("gross", "budget")} AS pearson, {pearson("x", "y")} AS spearman,
         {linear_fit("gross", "budget")}
  FROM (SELECT *, {mean_rank("gross", "genre")} AS x, {mean_rank("budget", "genre")} AS y FROM ({CLEAN}))
  GROUP BY genre
)
"""

COMPANY_YEAR_GROSS = f"SELECT company, film_year, sum(gross)::BIGINT AS gross FROM ({CLEAN}) GROUP BY ALL"


def _top_companies(films: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY gross DESC, company DESC) AS place, *
    FROM (SELECT company, sum(gross)::BIGINT AS gross FROM ({films}) GROUP BY ALL) QUALIFY place <= 15
    """


TOP_COMPANIES = _top_companies(CLEAN)

TOP_COMPANY_YEARS = f"""
SELECT row_number() OVER (ORDER BY gross DESC, company DESC, film_year DESC) AS place, *
FROM ({COMPANY_YEAR_GROSS}) QUALIFY place <= 15
"""


def matrix(
    films: str, columns: list[str], agg_exprs: str, source: str = "points"
) -> str:
    """Build a query that evaluates `agg_exprs` for each ordered pair of `columns`.

    `source` is the CTE to aggregate: `points` (x, y and their ranks) or `steps` (signs of pairwise differences).
    """
    value_exprs = ", ".join(
        f"{finite_or_null(f'{name}::DOUBLE')} AS {name}" for name in columns
    )
    return f"""
    WITH cells AS (
      UNPIVOT (SELECT row_id, {value_exprs} FROM ({films})) ON COLUMNS(* EXCLUDE row_id) INTO NAME name VALUE value
    ), points AS (
      SELECT *, {mean_rank("x", "col_a, col_b")} AS rank_x, {mean_rank("y", "col_a, col_b")} AS rank_y
      FROM (SELECT row_id, a.name AS col_a, b.name AS col_b, a.value AS x, b.value AS y
            FROM cells a JOIN cells b USING (row_id))
    ), steps AS (
      SELECT col_a, col_b, sign(p.x - q.x) AS dx, sign(p.y - q.y) AS dy
      FROM points p JOIN points q USING (col_a, col_b) WHERE p.row_id < q.row_id
    )
    SELECT col_a, col_b, {agg_exprs}
    FROM (SELECT col_a, unnest({columns}) AS col_b FROM (SELECT unnest({columns}) AS col_a))
    LEFT JOIN {source} USING (col_a, col_b)
    GROUP BY col_a, col_b
    """


CORR_PEARSON = matrix(CLEAN, NUMBERS, f"{pearson('x', 'y')} AS corr")

CORR_SPEARMAN = matrix(CLEAN, NUMBERS, f"{pearson('rank_x', 'rank_y')} AS corr")

TAU_B = "sum(dx * dy) / nullif(sqrt(sum(abs(dx)) * sum(abs(dy))), 0)"

CORR_KENDALL = matrix(CLEAN, NUMBERS, f"{TAU_B} AS corr", source="steps")

NUMERIC_CORR = f"""
SELECT 'pearson' AS method, * FROM ({CORR_PEARSON})
UNION ALL SELECT 'spearman', * FROM ({CORR_SPEARMAN})
UNION ALL SELECT 'kendall', * FROM ({CORR_KENDALL})
"""

CORR_PAIRWISE = matrix(
    "FROM movies",
    NUMBERS,
    f"count(x) AS n, {pearson('x', 'y')} AS pearson, {pearson('rank_x', 'rank_y')} AS spearman",
)


def _encode_column(name: str, order_by: str) -> str:
    rank_expr = f"dense_rank() OVER (ORDER BY {name} IS NULL, {order_by})"
    return f"CASE WHEN {name} IS NULL THEN -1 ELSE {rank_expr} - 1 END AS {name}"


def encode_sorted(films: str, columns: list[str]) -> str:
    """Wrap the `films` query to label-encode the string columns among `columns` in sorted order."""
    encoded_exprs = ", ".join(
        _encode_column(name, name) for name in columns if name not in NUMBERS
    )
    return f"SELECT * REPLACE ({encoded_exprs}) FROM ({films})"


def encode_first_seen(films: str, columns: list[str]) -> str:
    """Wrap the `films` query to select `row_id`, plus `columns` label-encoded in order of first appearance."""
    first_seen_exprs = ", ".join(
        f"min(row_id) OVER (PARTITION BY {name}) AS first_{name}" for name in columns
    )
    encoded_exprs = ", ".join(_encode_column(name, f"first_{name}") for name in columns)
    return f"SELECT row_id, {encoded_exprs} FROM (SELECT *, {first_seen_exprs} FROM ({films}))"


ENCODE_SORTED = encode_sorted(FILMS, list(TYPES))

ENCODE_FIRST_SEEN = encode_first_seen(FILMS, list(TYPES))

ENCODED_CORR = matrix(
    encode_sorted(CLEAN, _FEATURES),
    _FEATURES,
    f"{pearson('x', 'y')} AS corr, coalesce(corr > 0.5, false) AS is_strong",
)

FACTORIZED_CORR = matrix(
    encode_first_seen(CLEAN, _FEATURES),
    _FEATURES,
    f"{pearson('x', 'y')} AS corr, coalesce(abs(corr) > 0.5, false) AS is_strong",
)

ENCODED_STRONG_PAIRS = (
    f"SELECT col_a, col_b, corr FROM ({ENCODED_CORR}) WHERE is_strong"
)

FACTORIZED_STRONG_PAIRS = (
    f"SELECT col_a, col_b, corr FROM ({FACTORIZED_CORR}) WHERE is_strong"
)

STRONG_PAIRS = f"""
SELECT 'sorted' AS encoding, * FROM ({ENCODED_STRONG_PAIRS})
UNION ALL SELECT 'first_seen', * FROM ({FACTORIZED_STRONG_PAIRS})
"""

CORR_MATRIX = f"""
SELECT method, col_a AS column_name, {", ".join(f"max(corr) FILTER (col_b = '{name}') AS {name}" for name in NUMBERS)}
FROM ({NUMERIC_CORR}) GROUP BY method, col_a
"""

_DECIMAL = "[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?"
_FIELDS = ", ".join(
    f"CASE WHEN fields[{position}] NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN fields[{position}] END AS {name}"
    for position, name in enumerate(TYPES, start=1)
)
DELIVERED_FILMS = (
    f"(SELECT {_FIELDS} FROM {parsed_records('movies')} WHERE len(fields) <= 12)"
)

CSV_INFERRED_LOAD = f"WITH delivered AS {DELIVERED_FILMS} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name,
               CASE WHEN bool_and(regexp_full_match({name}, '[+-]?[0-9]+'))
                         AND count(try_cast({name} AS BIGINT)) = count({name}) THEN 'bigint'
                    WHEN bool_and(regexp_full_match({name}, '{_DECIMAL}')) THEN 'double'
                    ELSE 'string' END AS inferred_type,
               count(*) AS n_rows, count(*) - count({name}) AS n_missing,
               CASE WHEN inferred_type <> 'string' THEN sum(try_cast({name} AS DOUBLE)) END AS total
        FROM delivered""" for name in TYPES
)

EXPLORATION_JOB = _top_companies(f"""
SELECT * FROM (
  SELECT * REPLACE (try_cast(trunc(try_cast(budget AS DOUBLE)) AS BIGINT) AS budget,
                    try_cast(trunc(try_cast(gross AS DOUBLE)) AS BIGINT) AS gross)
  FROM {DELIVERED_FILMS} WHERE regexp_full_match(budget, '{_DECIMAL}') AND regexp_full_match(gross, '{_DECIMAL}')
) WHERE COLUMNS(*) IS NOT NULL
""")
