"""DuckDB SQL fragments shared across domains."""


def parse_bigint(expr: str) -> str:
    """Build SQL that parses an optionally signed, space-padded integer as BIGINT, or yields null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({expr}) AS BIGINT) END"


def finite_or_null(expr: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def percent(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage that is null when the denominator is zero."""
    return f"({numerator})::DOUBLE / nullif({denominator}, 0) * 100"


def ratio_half_up(numerator: str, denominator: str, decimal_places: int) -> str:
    """Build SQL for a ratio of non-negative integers, rounded half up using exact integer arithmetic."""
    scale = 10**decimal_places
    return f"((2 * {scale} * ({numerator})::HUGEINT + ({denominator})) // nullif(2 * ({denominator}), 0))::DOUBLE / {scale}"


def parsed_records(dataset: str) -> str:
    """Build a subquery that parses the raw CSV lines of `dataset` into a `fields` array.

    Headers and blank lines are skipped. `fields` is null for malformed lines.
    """
    field_pattern = '("([^"]|"")*"|[^",]*)'
    return f"""(
      SELECT *, CASE WHEN regexp_full_match(line_text, '{field_pattern}(,{field_pattern})*') THEN [
                  CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
                  FOR f IN regexp_extract_all(line_text || ',', '{field_pattern},', 1)
                ] END AS fields
      FROM csv_lines WHERE dataset = '{dataset}' AND line_no <> 1 AND trim(line_text, ' ') <> ''
    )"""
