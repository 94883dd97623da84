"""Equivalent DuckDB SQL queries for the recipes."""

from tallyloom.plans.epidemic.sql import COUNTRIES, DEATHS_BY_COUNTRY, DEATHS_BY_REGION
from tallyloom.plans.films.sql import (
    CLEAN,
    CORR_PEARSON,
    encode_first_seen,
    linear_fit,
    matrix,
    pearson,
    encode_sorted,
)
from tallyloom.plans.sql_parts import (
    finite_or_null,
    ratio_half_up,
    percent,
    parse_bigint,
)
from tallyloom.plans.university.sql import (
    CREDITS,
    EXITS,
    POINTS,
    STUDENT_STATUS,
    typed_rows,
)

# Storage

DELIVERED_ADMISSIONS = typed_rows("accepted")

CATALOG_SALES = "SELECT * FROM housing"

PRICE_TABLE = "SELECT unique_id, sale_date::DATE AS sold_on, sale_price::DOUBLE AS price FROM housing"

DEATH_COUNT_TABLE = f"""
SELECT 'country' AS level, location_name AS place, death_count AS deaths FROM ({DEATHS_BY_COUNTRY})
UNION ALL SELECT 'region', * FROM ({DEATHS_BY_REGION})
"""

VACANT_SALES_VIEW = "SELECT unique_id, parcel_id, sale_price FROM housing WHERE sold_as_vacant IN ('Y', 'Yes')"

YEARLY_VACANT_SHARE = """
SELECT year(sale_date) AS sale_year, count(*) AS n_sales, count(*) FILTER (sold_as_vacant IN ('Y', 'Yes')) AS n_vacant,
       n_vacant / n_sales * 100 AS vacant_pct
FROM housing GROUP BY sale_year
"""

SALES_FOR_REVIEW = "SELECT *, NULL::VARCHAR AS corrected_address, NULL::DATE AS checked_on FROM housing"

SALES_WITH_TIDY_KEYS = """
SELECT * REPLACE (trim(parcel_id, ' ') AS parcel_id, sale_date::DATE::TIMESTAMP AS sale_date) FROM housing
"""

FILLED_TAX_DISTRICTS = """
SELECT unique_id, parcel_id,
       coalesce(tax_district, (SELECT min(p.tax_district) FROM housing p WHERE p.parcel_id = h.parcel_id))
         AS tax_district
FROM housing h
"""

SALES_WITHOUT_OWNERS = "SELECT * EXCLUDE (owner_address, legal_reference) FROM housing"

# Rows

PRICE_LIST = "SELECT unique_id AS sale_no, property_address AS address, sale_price AS price FROM housing"

FILMS_WITH_PROFIT = (
    f"SELECT *, try_cast(gross::HUGEINT - budget AS BIGINT) AS profit FROM ({CLEAN})"
)

SALES_LACKING_ADDRESS = (
    "SELECT * FROM housing WHERE property_address IS NULL AND parcel_id IS NOT NULL"
)

REPORTS_MATCHING = f"""
SELECT continent, location_name, report_date, new_deaths FROM {COUNTRIES} WHERE location_name ILIKE '%states%'
"""

ACCLAIMED_HITS = f"SELECT row_id, title, budget, gross, score FROM ({CLEAN}) WHERE gross > budget AND score >= 7"

COMPLETE_SALES = "SELECT * FROM housing WHERE COLUMNS(*) IS NOT NULL"

CASES_TO_DATE = f"""
SELECT *, sum(new_cases) OVER (PARTITION BY location_name ORDER BY report_date NULLS FIRST) AS cases_to_date
FROM (SELECT location_name, report_date, {finite_or_null("new_cases")} AS new_cases, {finite_or_null("total_cases")} AS total_cases
      FROM epi_deaths)
"""

NUMBERED_PARCEL_SALES = """
SELECT unique_id, parcel_id, row_number() OVER (PARTITION BY parcel_id ORDER BY unique_id) AS row_num FROM housing
"""

RELISTED_FILMS = """
SELECT row_id, title, director, film_year,
       row_number() OVER (PARTITION BY title, director, film_year ORDER BY row_id) AS row_num
FROM movies QUALIFY row_num > 1
"""

SALES_BY_PARCEL = "SELECT * FROM housing ORDER BY parcel_id NULLS FIRST, unique_id"

SALES_NEWEST_FIRST = (
    "SELECT * FROM housing ORDER BY sale_date DESC NULLS LAST, unique_id DESC"
)

FIRST_SALES = "SELECT * FROM housing ORDER BY unique_id LIMIT 20"

DEAREST_SALES = """
SELECT row_number() OVER (ORDER BY sale_price DESC NULLS LAST, unique_id) AS place, unique_id, property_address,
       sale_price
FROM housing QUALIFY place <= 10
"""

# Joins

GRADES_WITH_INSTRUCTORS = """
SELECT fid, term_id, course, sid, grade, last_name, dept FROM grades JOIN faculty USING (fid)
"""

DEATHS_BESIDE_DOSES = """
SELECT location_name, report_date, new_deaths, new_vaccinations
FROM epi_deaths JOIN epi_vaccinations USING (location_name, report_date)
"""

RESALES = """
SELECT parcel_id, unique_id, sale_date, sale_price, first_value(unique_id) OVER parcel AS first_id,
       first_value(sale_date) OVER parcel AS first_date, first_value(sale_price) OVER parcel AS first_price
FROM housing WHERE parcel_id IS NOT NULL
WINDOW parcel AS (PARTITION BY parcel_id ORDER BY sale_date NULLS LAST, unique_id)
QUALIFY unique_id <> first_id
"""

ENROLLED_ADMISSIONS = "SELECT * FROM accepted SEMI JOIN grades USING (sid)"

ADMISSIONS_WITHOUT_EXIT = f"SELECT * FROM accepted ANTI JOIN {EXITS} USING (sid)"

FIRST_TERM_COURSES = """
SELECT sid, term_id, major, course, dept, grade
FROM grades JOIN accepted USING (sid) JOIN courses USING (course) WHERE term_id = acc_term_id
"""

# Aggregates

TERM_GRADE_COUNT = "SELECT count(*) AS n FROM grades WHERE term_id = '2021A'"

FILM_TOTALS = f"""
SELECT *, {percent("budget", "gross")} AS budget_pct
FROM (SELECT sum(budget)::BIGINT AS budget, sum(gross)::BIGINT AS gross FROM ({CLEAN}))
"""

SALES_PER_DISTRICT = "SELECT tax_district, count(*) AS n FROM housing GROUP BY ALL"

GRADE_SPELLINGS = "SELECT grade, count(grade) AS n FROM grades GROUP BY ALL"

WORST_DAYS = f"SELECT continent, location_name, max(new_cases) AS most_new_cases FROM {COUNTRIES} GROUP BY ALL"

GENRE_YEAR_BUDGETS = f"SELECT genre, film_year, sum(budget)::BIGINT AS budget FROM ({CLEAN}) GROUP BY ALL"

STUDENTS_PER_COURSE = (
    "SELECT course, count(DISTINCT sid) AS n_students FROM grades GROUP BY ALL"
)

PARCEL_TURNOVER = """
SELECT n_sales, count(*) AS n_parcels
FROM (SELECT count(*) AS n_sales FROM housing WHERE parcel_id IS NOT NULL GROUP BY parcel_id) GROUP BY ALL
"""

COURSE_FAILURE_SHARES = f"""
SELECT course, count(*) AS n, {ratio_half_up("count(*) FILTER (grade = 'F')", "count(*)", 2)} AS prop_failed,
       {ratio_half_up("count(*) FILTER (grade = 'W')", "count(*)", 2)} AS prop_withdrawn
FROM grades GROUP BY course
"""

GENRE_SHARES = f"""
SELECT genre, count(*) AS n_films, {ratio_half_up("count(*)", "sum(count(*)) OVER ()", 4)} AS prop FROM movies GROUP BY genre
"""

VOTE_WEIGHTED_SCORES = f"""
SELECT company, sum(score * votes) / nullif(sum(votes), 0) AS score FROM ({CLEAN}) GROUP BY company
"""

LEAVING_RATE_BY_MAJOR = f"""
SELECT major, count(*) FILTER (status = 'former' AND NOT EXISTS (FROM alumni WHERE alumni.sid = roster.sid)) AS n_left,
       count(*) AS n_enrolled, {ratio_half_up("n_left", "n_enrolled", 4)} AS leaving_rate
FROM ({STUDENT_STATUS}) roster WHERE status <> 'not_enrolled' GROUP BY major
"""

DISTINCT_GRADES = "SELECT DISTINCT * FROM grades"

# Values

CASE_GROWTH = f"""
SELECT location_name, report_date, {percent(finite_or_null("new_cases"), finite_or_null("total_cases"))} AS growth_pct FROM epi_deaths
"""

GROSS_MULTIPLES = f"""
SELECT row_id, sign(gross) * sign(budget) * {ratio_half_up("abs(gross::HUGEINT)", "abs(budget::HUGEINT)", 2)} AS multiple
FROM ({CLEAN})
"""

WHOLE_SCORES = f"SELECT row_id, round_even({finite_or_null('score')}, 0) AS whole_score FROM movies"

BUDGET_GAPS = f"SELECT row_id, abs({finite_or_null('gross')} - {finite_or_null('budget')}) AS gap FROM movies"

PARSED_DOSES = f"SELECT * EXCLUDE (loaded_at), {parse_bigint('new_vaccinations')} AS doses FROM epi_vaccinations"

WHOLE_GROSSES = "SELECT row_id, try_cast(trunc(gross) AS BIGINT) AS gross FROM movies"

CREDITS_ON_OFFER = (
    f"SELECT dept, sum({CREDITS})::DOUBLE AS credits FROM courses GROUP BY dept"
)

REPORT_AND_LOAD_DAYS = """
SELECT location_name, report_date::DATE AS report_day, loaded_at::DATE AS load_day FROM epi_vaccinations
"""

MAILING_ADDRESSES = "SELECT unique_id, coalesce(owner_address, property_address) AS mailing_address FROM housing"

UNSIGNED_GRADES = "SELECT * REPLACE (CASE WHEN grade IN ('A-', 'B+') THEN grade[1] ELSE grade END AS grade) FROM grades"

OWNER_COMMA_POSITIONS = (
    "SELECT unique_id, strpos(owner_address, ',') AS comma_position FROM housing"
)

COURSE_CODE_PARTS = """
SELECT course, regexp_extract(course, '^[^ ]*') AS subject,
       CASE WHEN contains(course, ' ') THEN regexp_replace(course, '^[^ ]* ', '') END AS number
FROM courses
"""

OWNER_ADDRESS_LENGTHS = (
    "SELECT unique_id, length(rtrim(owner_address, ' ')) AS address_length FROM housing"
)

COMPACT_PARCEL_IDS = (
    "SELECT unique_id, replace(parcel_id, '-', '') AS parcel_id FROM housing"
)

PARCEL_LOTS = """
SELECT unique_id, CASE WHEN len(pieces) <= 4 THEN nullif(pieces[-2], '') END AS block,
       CASE WHEN len(pieces) <= 4 THEN nullif(pieces[-1], '') END AS lot
FROM (SELECT unique_id, string_split(parcel_id, '-') AS pieces FROM housing)
"""

SALE_YEARS = "SELECT unique_id, strftime(sale_date, '%Y') AS sale_year FROM housing"

LENIENT_POINTS = """
SELECT grade, (list_position(['F', 'D', 'C', 'B', 'A'], upper(trim(grade, ' +-'))) - 1)::BIGINT AS points, count(*) AS n
FROM grades GROUP BY grade
"""

SCORED_GRADES = f"SELECT *, {POINTS} AS points FROM grades"

SCORE_RANGES = """
SELECT row_id, CASE WHEN score NOT BETWEEN 1 AND 10 THEN NULL WHEN score >= 8 THEN '[8,10]' WHEN score >= 7 THEN '[7,8)'
                    WHEN score >= 5 THEN '[5,7)' WHEN score >= 1 THEN '[1,5)' END AS score_range
FROM movies
"""

TRIMMED_ADMISSIONS = """
SELECT trim(acc_term_id, ' ') AS acc_term_id, sid, trim(first_name, ' ') AS first_name,
       trim(last_name, ' ') AS last_name, trim(major, ' ') AS major
FROM accepted
"""

# Statistics

SALES_PROFILE = """
SELECT column_name, CASE WHEN column_name IN ('unique_id', 'sale_price') THEN 'bigint'
                         WHEN column_name = 'sale_date' THEN 'timestamp_ntz' ELSE 'string' END AS data_type,
       n_missing, round_even(100 * n_missing / nullif((SELECT count(*) FROM housing), 0), 0)::BIGINT AS missing_pct
FROM (
  UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM housing) ON COLUMNS(*) INTO NAME column_name VALUE n_missing
)
"""

DAILY_FIGURES = f"""
SELECT row_number() OVER () AS row_id, population, new_cases, deaths_today AS new_deaths
FROM {COUNTRIES} WHERE population IS NOT NULL AND new_cases IS NOT NULL AND deaths_today IS NOT NULL
"""
_FIGURE_NAMES = ["population", "new_cases", "new_deaths"]

EPIDEMIC_PEARSON = matrix(DAILY_FIGURES, _FIGURE_NAMES, f"{pearson('x', 'y')} AS corr")

EPIDEMIC_SPEARMAN = matrix(
    DAILY_FIGURES, _FIGURE_NAMES, f"{pearson('rank_x', 'rank_y')} AS corr"
)

_CATEGORIES = ["parcel_id", "sold_as_vacant", "tax_district"]

SALES_CODED_BY_VALUE = encode_sorted(
    f"SELECT unique_id, {', '.join(_CATEGORIES)} FROM housing", _CATEGORIES
)

SALES_CODED_BY_ENTRY = f"""
SELECT * RENAME (row_id AS unique_id)
FROM ({encode_first_seen("SELECT *, unique_id AS row_id FROM housing", _CATEGORIES)})
"""

HEAT_MAP_CELLS = matrix(
    CLEAN, ["budget", "gross", "votes"], f"{pearson('x', 'y')} AS corr"
)

STRONGLY_RELATED_FILM_FIGURES = f"SELECT * FROM ({CORR_PEARSON}) WHERE abs(corr) > 0.5"

VOTES_BY_GENRE = """
SELECT genre, count(*) AS n, q1, median, q3, min(votes) FILTER (inside) AS whisker_low,
       max(votes) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM (
  SELECT genre, votes, quantile_cont(votes, 0.25) OVER kind AS q1, quantile_cont(votes, 0.5) OVER kind AS median,
         quantile_cont(votes, 0.75) OVER kind AS q3,
         votes BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
  FROM movies WHERE votes IS NOT NULL WINDOW kind AS (PARTITION BY genre)
)
GROUP BY genre, q1, median, q3
"""

DEATHS_ON_CASES = f"""
SELECT continent, {linear_fit("new_cases", "deaths_today")}
FROM {COUNTRIES} WHERE new_cases IS NOT NULL AND deaths_today IS NOT NULL GROUP BY continent
"""

SCORE_HISTOGRAM = """
SELECT low::DOUBLE AS bin_lo, low + 1::DOUBLE AS bin_hi, count(score) AS n
FROM range(1, 10) bins(low) LEFT JOIN movies ON low = CASE WHEN score = 10 THEN 9 ELSE floor(score) END
GROUP BY low
"""
