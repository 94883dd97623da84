"""Test column functions against hand-computed values."""

from datetime import date, datetime
from math import inf, nan

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyloom.functions import dates, mapping, numbers, text
from tests.support import create_df, collect_rows


def check(spark, data_type, column, cases):
    """Assert that `column`, an expression over the column `v`, maps each key of `cases` to its value."""
    results = create_df(spark, [(value,) for value in cases], f"v {data_type}").select(
        column
    )
    assert (
        dict(zip(cases, (result for (result,) in results.collect()), strict=True))
        == cases
    )


def test_parse_integer_accepts_only_signed_ascii_digits(spark):
    valid = {
        "9": 9,
        " -12 ": -12,
        "+007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        "",
        " ",
        "12.0",
        "1,204",
        "1 2",
        "\t4",
        "4\n",
        "٣",
        "1e3",
        "-",
        str(2**63),
        None,
    ]
    check(spark, "string", numbers.parse_integer("v"), valid | dict.fromkeys(invalid))
    check(
        spark, "string", numbers.parse_integer("v", padded=False), {" 1": None, "1": 1}
    )


def test_parse_integer_strict_reports_invalid_value(spark):
    check(
        spark, "string", numbers.parse_integer("v", strict=True), {"3": 3, None: None}
    )
    with pytest.raises(SparkRuntimeException, match="Not a whole number: N/A"):
        check(spark, "string", numbers.parse_integer("v", strict=True), {"N/A": None})


def test_parse_decimal_and_quantity(spark):
    invalid = dict.fromkeys(["NaN", "Infinity", "1d", "0x1", ".5", "", None])
    check(
        spark,
        "string",
        numbers.parse_decimal("v"),
        {"-1.5e+07": -1.5e7, "3": 3.0, " 3": None} | invalid,
    )
    check(
        spark,
        "string",
        numbers.parse_quantity("v"),
        {" 1.5 ": 1.5, "1-3": None, "-1": None, "1e1": None} | invalid,
    )
    check(
        spark,
        "string",
        numbers.parse_quantity("v", shift=2),
        {"1.1": 110.0, "0.07": 7.0},
    )


def test_truncate_rounds_toward_zero_and_returns_null_out_of_range(spark):
    cases = {
        9.75: 9,
        -9.75: -9,
        -(2.0**63): -(2**63),
        2.0**63: None,
        nan: None,
        -inf: None,
        None: None,
    }
    check(spark, "double", numbers.truncate("v"), cases)


def test_parse_truncated_preserves_digits_beyond_double_precision(spark):
    cases = {
        "-7.9": -7,
        "1.5e+07": 15_000_000,
        "9007199254740993.9": 2**53 + 1,
        str(2**63 - 1): 2**63 - 1,
    }
    extremes = {str(2**63): None, "1e999999999": None, "1e-999999999": 0}
    check(spark, "string", numbers.parse_truncated("v"), cases | extremes)


def test_finite_and_nan_to_null(spark):
    check(
        spark,
        "double",
        numbers.finite("v"),
        {1.5: 1.5, nan: None, inf: None, -inf: None},
    )
    check(
        spark,
        "double",
        numbers.nan_to_null("v"),
        {1.5: 1.5, nan: None, inf: inf, None: None},
    )


def test_sum_as_long_handles_intermediate_overflow(spark):
    max_long = 2**63 - 1
    rows = [
        ("a", max_long),
        ("a", max_long),
        ("a", -max_long),
        ("b", max_long),
        ("b", 1),
    ]
    df = create_df(spark, rows, "k string, v bigint")
    assert dict(df.groupBy("k").agg(numbers.sum_as_long("v")).collect()) == {
        "a": max_long,
        "b": None,
    }


def test_percent_is_null_for_zero_or_null_denominator(spark):
    check(spark, "int", numbers.percent(F.lit(1), "v"), {4: 25.0, 0: None, None: None})


def test_integer_percent_rounds_half_to_even(spark):
    check(
        spark,
        "bigint",
        numbers.integer_percent("v", F.lit(200)),
        {25: 12, 27: 14, 1: 0, 200: 100},
    )


@pytest.mark.parametrize("places", [2, 4])
def test_rounded_ratio_rounds_half_up(spark, places):
    scale = 10**places
    rounded = numbers.rounded_ratio(F.col("id") * 2 + 1, F.lit(2 * scale), places)
    assert spark.range(4 * scale).filter(rounded != (F.col("id") + 1) / scale).isEmpty()


def test_contains_ignore_case_treats_wildcards_as_literals(spark):
    cases = {
        "United STATES": True,
        "estates": True,
        "ſtates": False,
        "state": False,
        None: None,
    }
    check(spark, "string", text.contains_ignore_case("v", "states"), cases)
    check(
        spark,
        "string",
        text.contains_ignore_case("v", "a.% (b"),
        {"A.% (B": True, "ax% (b": False},
    )


def test_positions_and_lengths_count_code_points(spark):
    check(spark, "string", text.position_of("v", ","), {"😀,a": 2, "a": 0, None: None})
    check(spark, "string", text.rtrimmed_length("v"), {" 😀  ": 2, "a\t": 2, "": 0})
    check(
        spark,
        "string",
        text.left_chars("v", 4),
        {"June 13, 1999": "June", "99": "99", "😀" * 5: "😀" * 4},
    )


def test_split_first(spark):
    cases = {
        "1 ELM ST, UNIT 2, TOWN": ("1 ELM ST", " UNIT 2, TOWN"),
        "UNKNOWN": ("UNKNOWN", None),
        ",": ("", ""),
    }
    check(
        spark,
        "string",
        F.struct(*text.split_first("v", ",")),
        cases | {None: (None, None)},
    )
    check(
        spark,
        "string",
        F.struct(*text.split_first("v", "--", trim=True)),
        {" a -- b ": ("a", "b")},
    )


def test_part_from_right(spark):
    cases = {
        "TOWN, TN": (None, "TOWN", " TN"),
        "1 ST. JOHN RD, TOWN, TN": (" JOHN RD", " TOWN", " TN"),
        "1 N. ST. JOHN RD, TOWN, TN": (None, None, None),
        "9 ELM ST,, ": ("9 ELM ST", None, " "),
        "a,b,c,d,": (None, None, None),
    }
    check(
        spark,
        "string",
        F.struct(
            *(text.part_from_right("v", position, ",.") for position in (3, 2, 1))
        ),
        cases,
    )


def test_dates_ignore_session_time_zone(spark):
    late_evening = datetime(2018, 11, 30, 23, 45)
    dst_gap_midnight = datetime(2018, 11, 4)
    check(
        spark,
        "timestamp_ntz",
        dates.to_calendar_date("v"),
        {late_evening: date(2018, 11, 30), None: None},
    )
    check(spark, "timestamp_ntz", dates.year_month_key("v"), {late_evening: 201811})
    check(
        spark,
        "timestamp_ntz",
        F.col("v") == dates.timestamp_ntz_literal(date(2018, 11, 4)),
        {dst_gap_midnight: True},
    )


def test_recode_and_map_lookup_require_exact_match(spark):
    check(
        spark,
        "string",
        mapping.recode("v", {"Y": "Yes"}),
        {"Y": "Yes", "y": "y", "Y ": "Y ", None: None},
    )
    check(
        spark,
        "string",
        mapping.map_lookup("v", {"A": 4}),
        {"A": 4, "a": None, None: None},
    )
    check(spark, "string", mapping.recode("v", {}), {"Y": "Y"})


def test_label_bins_includes_upper_bound_only_in_last_bin(spark):
    cases = {
        0.0: "[0,1)",
        0.99: "[0,1)",
        1.0: "[1,2.5]",
        2.5: "[1,2.5]",
        2.6: None,
        -0.1: None,
        nan: None,
        None: None,
    }
    check(spark, "double", mapping.label_bins("v", [0, 1, 2.5]), cases)
    with pytest.raises(ValueError, match="ascending"):
        mapping.label_bins("v", [1, 1])


def test_register_scale_creates_or_replaces_sql_function(spark):
    query = "SELECT marks(v) FROM VALUES ('A'), ('it\\'s'), (NULL) AS t(v)"
    mapping.register_scale(spark, "marks", {"A": 4, "it's": 1})
    assert collect_rows(spark.sql(query)) == [(4,), (1,), (None,)]
    mapping.register_scale(
        spark,
        "marks",
        lambda label: len(label) / 2 if label else -1.0,
        returns="double",
    )
    assert collect_rows(spark.sql(query)) == [(0.5,), (2.0,), (-1.0,)]
    mapping.register_scale(spark, "marks", {"A": 3.7}, returns="double")
    assert collect_rows(spark.sql(query)) == [(3.7,), (None,), (None,)]
    with pytest.raises(ValueError, match="fractions"):
        mapping.register_scale(spark, "marks", {"A": 3.7})
