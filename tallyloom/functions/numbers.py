"""Numeric parsing for dirty columns, and safe division. Undefined results are null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName, as_column

# Accepted numeric formats. Spark's casts alone would also accept tabs, 'NaN', '1d' and similar input.
INTEGER_PATTERN = "[+-]?[0-9]+"
UNSIGNED_DECIMAL_PATTERN = "[0-9]+([.][0-9]+)?"
DECIMAL_PATTERN = f"[+-]?{UNSIGNED_DECIMAL_PATTERN}([eE][+-]?[0-9]+)?"


def full_match_pattern(pattern: str, padded: bool = False) -> str:
    """Anchor `pattern` to match the entire string, allowing surrounding spaces if `padded`."""
    padding = " *" if padded else ""
    return rf"\A{padding}{pattern}{padding}\z"


def parse_integer(
    text: ColumnOrName, padded: bool = True, strict: bool = False
) -> Column:
    """Parse optionally signed digits as a 64-bit integer.

    Invalid input, such as '', '12.0' or '1,204', returns null, or fails the query if `strict`.
    """
    text = as_column(text)
    number = F.when(
        text.rlike(full_match_pattern(INTEGER_PATTERN, padded)), text.try_cast("bigint")
    )
    if not strict:
        return number
    parse_error = F.raise_error(F.concat(F.lit("Not a whole number: "), text))
    return F.when(text.isNotNull(), F.coalesce(number, parse_error))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse digits with an optional sign, fraction and exponent as a double. Invalid input returns null."""
    text = as_column(text)
    return F.when(
        text.rlike(full_match_pattern(DECIMAL_PATTERN)), text.try_cast("double")
    )


def parse_quantity(text: ColumnOrName, shift: int = 0) -> Column:
    """Parse an unsigned decimal number, allowing surrounding spaces, and scale it by `10**shift`.

    Scaling is applied before the cast to double, so a quantity with at most `shift` decimal places
    becomes an integer value, and sums of such quantities have no rounding error.
    """
    text = as_column(text)
    scaled_text = F.concat(F.trim(text), F.lit(f"e{shift}"))
    return F.when(
        text.rlike(full_match_pattern(UNSIGNED_DECIMAL_PATTERN, padded=True)),
        scaled_text.try_cast("double"),
    )


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinities with null."""
    # Spark sorts NaN above infinity, so one comparison excludes NaN and both infinities.
    return F.when(F.abs(number) < float("inf"), as_column(number))


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN with null, preserving infinities."""
    return F.when(~F.isnan(number), as_column(number))


def truncate(number: ColumnOrName) -> Column:
    """Truncate a double toward zero to a 64-bit integer, returning null on overflow."""
    number = as_column(number)
    return F.when((number >= -(2.0**63)) & (number < 2.0**63), number.cast("bigint"))


def parse_truncated(text: ColumnOrName) -> Column:
    """Parse a decimal number and truncate it toward zero, preserving integer digits beyond double precision."""
    number = parse_decimal(text)
    magnitude = F.abs(parse_decimal(text))
    # Prepend a zero so the integer part is non-empty even if the exponent moves the point before the first digit.
    padded = F.regexp_replace(text, r"\A([+-]?)", "$10")
    integer_part, fraction, exponent = (
        F.regexp_extract(padded, r"([^.eE]*)\.?([0-9]*)[eE]?(.*)", group)
        for group in (1, 2, 3)
    )
    integer_length = F.length(integer_part) + F.zeroifnull(exponent.try_cast("int"))
    exact_value = F.rpad(
        F.concat(integer_part, fraction), integer_length, "0"
    ).try_cast("bigint")
    # A double distinguishes all numbers with up to 15 significant digits.
    is_safe_cast = (magnitude < 0.5) | ((F.length(text) <= 15) & (magnitude < 2.0**53))
    return F.when(is_safe_cast, number.cast("bigint")).when(
        magnitude <= 2.0**63, exact_value
    )


def sum_as_decimal(number: ColumnOrName) -> Column:
    """Sum 64-bit integers as decimals to avoid overflow regardless of row order."""
    return F.sum(as_column(number).cast("decimal(28,0)"))


def sum_as_long(number: ColumnOrName) -> Column:
    """Sum 64-bit integers, returning null if the final total overflows 64 bits."""
    return sum_as_decimal(number).try_cast("bigint")


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null on division by zero."""
    return F.try_divide(as_column(numerator).cast("double"), denominator) * 100


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimal_places: int
) -> Column:
    """Return `numerator / denominator` rounded half up, or null on division by zero."""
    return F.round(F.try_divide(numerator, denominator), decimal_places)


def integer_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator` as an integer percentage of `denominator`, rounded half to even."""
    return F.bround(F.try_divide(as_column(numerator) * 100, denominator)).cast(
        "bigint"
    )
