"""Film cleaning: drop incomplete rows and convert amounts to integers. Duplicates are kept."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from tallyloom.functions.numbers import truncate
from tallyloom.functions.text import left_chars
from tallyloom.operators.cleaning import drop_incomplete

# A film's position in the source data. Used for ordering rows, not as a feature.
ROW_ID = "row_id"

AMOUNT_COLUMNS = ["budget", "gross"]


def clean_films(films: DataFrame) -> DataFrame:
    """Drop incomplete rows, truncate the amounts to integers and add `yearcorrect`."""
    return with_integer_amounts(drop_incomplete(films), truncate)


def with_integer_amounts(
    complete_films: DataFrame, convert: Callable[[str], Column]
) -> DataFrame:
    """Convert the amount columns, drop rows that fail conversion, and add `yearcorrect`.

    `yearcorrect` is the first four characters of `released`, so it is a year only if the date starts with one.
    """
    converted_cols = {name: convert(name) for name in AMOUNT_COLUMNS}
    films = complete_films.withColumns(
        {**converted_cols, "yearcorrect": left_chars("released", 4)}
    )
    return drop_incomplete(films, AMOUNT_COLUMNS)
