"""String search and split functions. Positions and lengths are measured in code points."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName, as_column


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    """Check whether the text contains the literal `substring` (no wildcards), ignoring ASCII case."""
    return as_column(text).rlike("(?i)" + re.escape(substring))


def position_of(text: ColumnOrName, substring: str) -> Column:
    """Return the 1-based position of the first occurrence of `substring`, or 0 if it is not found."""
    return F.instr(text, substring).cast("bigint")


def rtrimmed_length(text: ColumnOrName) -> Column:
    """Return the length of the text, excluding trailing spaces."""
    return F.length(F.rtrim(text)).cast("bigint")


def left_chars(value: ColumnOrName, length: int) -> Column:
    """Cast the value to a string and return its first `length` characters."""
    return F.substring(as_column(value).cast("string"), 1, length)


def split_first(
    text: ColumnOrName, separator: str, trim: bool = False
) -> tuple[Column, Column]:
    """Return the text before and after the first `separator`, or (text, null) if it is not found."""
    separator_pos = F.instr(text, separator)
    head = F.substring_index(text, separator, 1)
    tail = F.when(separator_pos > 0, F.substr(text, separator_pos + len(separator)))
    return (F.trim(head), F.trim(tail)) if trim else (head, tail)


def part_from_right(
    text: ColumnOrName, position: int, separators: str = ".", max_parts: int = 4
) -> Column:
    """Split on any character in `separators` and return the part at the 1-based `position` from the right.

    A missing or empty part returns null. Text with more than `max_parts` parts has an unknown format and
    returns null for every position.
    """
    parts = F.split(text, f"[{re.escape(separators)}]", max_parts + 1)
    part = F.try_element_at(parts, F.lit(-position))
    return F.when((F.size(parts) <= max_parts) & (part != ""), part)
