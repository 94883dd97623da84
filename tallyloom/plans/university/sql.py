"""DuckDB SQL equivalents of the university queries."""

from tallyloom.plans.sql_parts import ratio_half_up, parsed_records

COLUMNS = {
    "accepted": ["acc_term_id", "sid", "first_name", "last_name", "major"],
    "alumni": ["sid"],
    "courses": ["dept", "course", "prereq", "credits"],
    "expelled": ["sid"],
    "faculty": ["fid", "first_name", "last_name", "dept"],
    "grades": ["term_id", "course", "sid", "fid", "grade"],
    "unretained": ["sid"],
}


def typed_rows(dataset: str) -> str:
    """Build a query that parses the raw lines of `dataset` into typed columns and an `is_malformed` flag."""
    select_exprs = []
    malformed_checks = [f"len(fields) IS DISTINCT FROM {len(COLUMNS[dataset])}"]
    for position, name in enumerate(COLUMNS[dataset], start=1):
        value = raw = f"nullif(fields[{position}], '')"
        if name in ("sid", "fid"):
            value = f"CASE WHEN regexp_full_match({raw}, '[+-]?[0-9]+') THEN try_cast({raw} AS BIGINT) END"
            malformed_checks.append(f"({raw} IS NOT NULL AND {value} IS NULL)")
        select_exprs.append(f"{value} AS {name}")
    return f"SELECT {', '.join(select_exprs)}, {' OR '.join(malformed_checks)} AS is_malformed FROM {parsed_records(dataset)}"


def _key_exists_in(key: str, table: str) -> str:
    return f"coalesce({key} IN (SELECT {key} FROM {table}), false)"


GRADES_CSV_ROWS = typed_rows("grades")

CSV_LOAD = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, count(*) AS n_rows, count(*) FILTER (is_malformed) AS n_malformed,
               {" + ".join(f"count(*) - count({name})" for name in columns)} AS n_null_values
        FROM ({typed_rows(dataset)})"""
    for dataset, columns in COLUMNS.items()
)

TABLE_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n FROM {name}" for name in COLUMNS
)

EXITS = "(FROM alumni UNION FROM unretained UNION FROM expelled)"
POINTS = "(CASE grade WHEN 'A' THEN 4 WHEN 'B' THEN 3 WHEN 'C' THEN 2 WHEN 'D' THEN 1 WHEN 'F' THEN 0 END)::BIGINT"
CREDITS = "CASE WHEN regexp_full_match(credits, ' *[0-9]+([.][0-9]+)? *') THEN credits::DECIMAL(24, 9) END"

INTEGRITY_REPORT = " UNION ALL ".join(
    [
        f"SELECT 'bad_credits' AS finding, count(*) AS n FROM courses WHERE {CREDITS} IS NULL",
        *(
            f"""SELECT 'unknown_{subject}', count(*) FROM grades WHERE NOT {_key_exists_in(key, table)}
                UNION ALL
                SELECT 'repeated_{subject}', count({key})
                FROM (SELECT {key} FROM {table} GROUP BY ALL HAVING count(*) > 1)"""
            for subject, table, key in [
                ("student", "accepted", "sid"),
                ("course", "courses", "course"),
                ("instructor", "faculty", "fid"),
            ]
        ),
        f"""SELECT 'several_exits', count(*) FROM {EXITS}
            WHERE {" + ".join(f"{_key_exists_in('sid', name)}::INT" for name in ("alumni", "unretained", "expelled"))} > 1""",
        f"SELECT 'exit_without_grades', count(sid) FROM {EXITS} WHERE NOT {_key_exists_in('sid', 'grades')}",
    ]
)

STUDENT_STATUS = f"""
SELECT *, CASE WHEN NOT {_key_exists_in("sid", "grades")} THEN 'not_enrolled'
               WHEN {_key_exists_in("sid", EXITS)} THEN 'former' ELSE 'current' END AS status
FROM accepted
"""

STATUS_COUNTS = f"""
WITH roster AS ({STUDENT_STATUS})
SELECT 'enrolled' AS status, count(*) AS n FROM roster WHERE roster.status <> 'not_enrolled'
UNION ALL SELECT 'current', count(*) FROM roster WHERE status = 'current'
UNION ALL SELECT 'former', count(*) FROM roster WHERE status = 'former'
UNION ALL FROM ({TABLE_COUNTS}) WHERE table_name IN ('accepted', 'unretained', 'expelled', 'alumni')
"""

MAJOR_DISTRIBUTION = f"""
SELECT major, count(*) AS n_students, {ratio_half_up("count(*)", "sum(count(*)) OVER ()", 4)} AS prop
FROM ({STUDENT_STATUS}) WHERE status = 'current' GROUP BY major
"""

LEAVERS_BY_MAJOR = f"""
SELECT major, count(*) AS n_former, count(*) FILTER (sid IN (FROM alumni)) AS n_alumni
FROM ({STUDENT_STATUS}) WHERE status = 'former' GROUP BY major
"""

FORMER_BY_MAJOR = f"SELECT major, n_former FROM ({LEAVERS_BY_MAJOR})"

ALUMNI_BY_MAJOR = f"SELECT major, n_alumni FROM ({LEAVERS_BY_MAJOR}) WHERE n_alumni > 0"

_GRAD_RATE = f"{ratio_half_up('n_alumni', 'n_former', 4)} AS grad_rate"

GRAD_RATE_BY_MAJOR = f"""
SELECT major, n_alumni, n_former, {_GRAD_RATE} FROM ({LEAVERS_BY_MAJOR}) WHERE major IS NOT NULL AND n_alumni > 0
"""

INTAKE_OUTCOMES = f"""
SELECT *, {_GRAD_RATE} FROM (
  SELECT acc_term_id, count(*) AS n_accepted, count(*) FILTER (status <> 'not_enrolled') AS n_enrolled,
         count(*) FILTER (status = 'current') AS n_current, count(*) FILTER (status = 'former') AS n_former,
         count(*) FILTER (status = 'former' AND sid IN (FROM alumni)) AS n_alumni
  FROM ({STUDENT_STATUS}) GROUP BY acc_term_id
)
"""

TERMS_TO_GRADUATE = """
SELECT n_terms, count(*) AS n_alumni
FROM (SELECT count(DISTINCT term_id) AS n_terms FROM grades WHERE sid IN (FROM alumni) GROUP BY sid)
GROUP BY n_terms
"""

PAIRS = f"(SELECT grades.*, dept, {POINTS} AS points, {CREDITS} AS weight FROM grades JOIN courses USING (course))"


def gpa(over: str = "") -> str:
    """Build the GPA expression for a group of `PAIRS` rows, or for the window clause `over`."""
    return ratio_half_up(
        f"sum((weight * 1e9::INT)::HUGEINT * points) {over}",
        f"sum((weight * 1e9::INT)::HUGEINT) {over}",
        2,
    )


GRADE_POINTS = f"""
SELECT term_id, course, sid, grade, points, weight::DOUBLE AS credits, weight::DOUBLE * points AS grade_points
FROM {PAIRS}
"""

CURRENT_GPA = f"""
SELECT sid, first_name, last_name, major, gpa
FROM accepted JOIN (SELECT sid, {gpa()} AS gpa FROM {PAIRS} GROUP BY sid) USING (sid)
WHERE NOT {_key_exists_in("sid", EXITS)}
"""

PERFECT_GPA_COUNT = f"SELECT count(*) AS n FROM ({CURRENT_GPA}) WHERE gpa = 4"

GPA_HISTOGRAM = f"""
SELECT bin / 4 AS bin_lo, (bin + 1) / 4 AS bin_hi, count(gpa) AS n
FROM range(16) bins(bin) LEFT JOIN ({CURRENT_GPA}) ON bin = CASE WHEN gpa = 4 THEN 15 ELSE floor(gpa * 4) END
GROUP BY bin
"""

TERM_GPA_HISTORY = f"""
SELECT DISTINCT sid, term_id, (sum(weight) OVER term)::DOUBLE AS term_credits, {gpa("OVER term")} AS term_gpa,
       (sum(weight) OVER so_far)::DOUBLE AS cumulative_credits, {gpa("OVER so_far")} AS cumulative_gpa
FROM {PAIRS} WHERE sid IS NOT NULL AND term_id IS NOT NULL
WINDOW term AS (PARTITION BY sid, term_id), so_far AS (PARTITION BY sid ORDER BY term_id)
"""

FIRST_TERM_GPA = f"""
SELECT sid, {gpa()} AS first_term_gpa FROM {PAIRS} JOIN accepted USING (sid) WHERE term_id = acc_term_id GROUP BY sid
"""

TRUE_RANGE = """
CASE WHEN first_term_gpa < 1 THEN '[0,1)' WHEN first_term_gpa < 2 THEN '[1,2)'
     WHEN first_term_gpa < 3 THEN '[2,3)' WHEN first_term_gpa <= 4 THEN '[3,4]' END
"""
LEGACY_RANGE = """
CASE WHEN first_term_gpa IN (0, 4) THEN '[3,4]' WHEN first_term_gpa < 2 THEN '[0,1)'
     WHEN first_term_gpa < 3 THEN '[1,2)' WHEN first_term_gpa < 4 THEN '[2,3)' END
"""


def _former_by_gpa_range(bin_expr: str) -> str:
    return f"""(
      SELECT {bin_expr} AS gpa_bin, count(*) FILTER (sid IN (FROM alumni)) AS n_alumni, count(*) AS n_former
      FROM ({FIRST_TERM_GPA}) WHERE first_term_gpa IS NOT NULL AND sid IN {EXITS} GROUP BY gpa_bin
    )"""


ALUMNI_BY_GPA_BIN = f"SELECT gpa_bin, n_alumni FROM {_former_by_gpa_range(TRUE_RANGE)} WHERE n_alumni > 0"

FORMER_BY_GPA_BIN = f"SELECT gpa_bin, n_former FROM {_former_by_gpa_range(TRUE_RANGE)}"

GRAD_RATE_BY_GPA_BIN = f"""
SELECT 'labelled' AS binning, *, {_GRAD_RATE} FROM {_former_by_gpa_range(TRUE_RANGE)} WHERE n_alumni > 0
UNION ALL
SELECT 'legacy', *, {_GRAD_RATE} FROM {_former_by_gpa_range(LEGACY_RANGE)} WHERE n_alumni > 0
"""

DEPT_ENROLLMENT = f"""
SELECT dept, count(*) AS n_students,
       {ratio_half_up("count(*)", "SELECT count(*) FROM grades WHERE term_id = '2021A'", 4)} AS prop
FROM {PAIRS} WHERE term_id = '2021A' GROUP BY dept
"""

PREREQ_CHAINS = """
WITH RECURSIVE links AS (
  SELECT DISTINCT course, prereq FROM courses WHERE course IS NOT NULL AND prereq IS NOT NULL
), walks AS (
  SELECT course, prereq AS required_course, [prereq] AS visited FROM links
  UNION ALL
  SELECT walks.course, prereq, list_append(visited, prereq)
  FROM walks JOIN links ON links.course = required_course WHERE NOT list_contains(visited, prereq)
)
SELECT course, required_course, min(len(visited)) AS n_links,
       coalesce(required_course IN (SELECT course FROM courses), false) AS is_listed
FROM walks GROUP BY course, required_course
"""

_SHARES = ", ".join(
    ratio_half_up(f"count(*) FILTER (grade = '{letter}')", "count(*)", 2)
    + f" AS prop_{letter.lower()}"
    for letter in "ABCDF"
)

FACULTY_GRADE_SHARES = f"""
SELECT * FROM faculty JOIN (SELECT fid, count(*) AS n, {_SHARES} FROM grades GROUP BY fid) USING (fid)
"""


def _ranked_by_a_share(direction: str) -> str:
    tiebreakers = "fid, dept NULLS FIRST, last_name NULLS FIRST, first_name NULLS FIRST"
    return f"""
    SELECT row_number() OVER (ORDER BY prop_a {direction}, {tiebreakers}) AS place, *
    FROM ({FACULTY_GRADE_SHARES}) WHERE n >= 100 QUALIFY place <= 10
    """


FEWEST_A_GRADES = _ranked_by_a_share("ASC")

MOST_A_GRADES = _ranked_by_a_share("DESC")

RETENTION_CURVES = f"""
WITH students AS (
  SELECT major, duration, {_key_exists_in("sid", "alumni")} AS graduated, {_key_exists_in("sid", EXITS)} AS has_left
  FROM accepted JOIN (SELECT sid, count(DISTINCT term_id) AS duration FROM grades GROUP BY sid) USING (sid)
), steps AS (
  SELECT major, term_no, count(*) AS n_at_risk, count(*) FILTER (term_no = duration AND graduated) AS n_graduated,
         count(*) FILTER (term_no = duration AND has_left AND NOT graduated) AS n_dropped
  FROM (SELECT *, unnest(range(1, duration + 1)) AS term_no FROM students) GROUP BY ALL
), surviving AS (
  SELECT *, coalesce(product(1 - (n_graduated + n_dropped) / n_at_risk) OVER earlier, 1) AS at_start FROM steps
  WINDOW earlier AS (PARTITION BY major ORDER BY term_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (at_start), at_start * (1 - (n_graduated + n_dropped) / n_at_risk) AS retained_share,
       sum(at_start * n_graduated / n_at_risk) OVER so_far AS graduated_share,
       sum(at_start * n_dropped / n_at_risk) OVER so_far AS dropped_share
FROM surviving WINDOW so_far AS (PARTITION BY major ORDER BY term_no)
"""
