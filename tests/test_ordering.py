"""Test that row numbers and running totals match window functions, even when groups span multiple partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyloom.operators.ordering import (
    number_rows,
    row_number,
    add_running_sum,
    add_running_totals,
    top_k,
)
from tests.support import assert_same_rows, create_df, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def events(spark, monkeypatch):
    """Create events with two skewed keys (one null), tied and null days, and a long run of null amounts."""
    monkeypatch.setattr("tallyloom.operators.ordering.WINDOW_ROWS", 100)
    rng = random.Random(1)
    rows = []
    for row_id in rng.sample(range(10**12), 600):
        day = rng.choice([None, *range(80)])
        amount = None if day is None or day < 30 else rng.choice([None, -4, 1, 7])
        rows.append(
            (row_id, rng.choice(["hot"] * 6 + [None] * 3 + list("abc")), day, amount)
        )
    return create_df(spark, rows, "id bigint, kind string, day int, amount bigint")


def test_running_sum_is_equal_for_ties_and_null_before_first_value(spark):
    df = create_df(spark, [(0, None), (1, 1), (1, 2), (2, None)], "day int, v int")
    expected = [(0, None, None), (1, 1, 3), (1, 2, 3), (2, None, 3)]
    assert_same_rows(add_running_sum(df, "v", [], ["day"], "total"), expected)


@pytest.mark.parametrize("groups", [[], ["kind"]])
def test_running_sum_matches_window_function(events, groups):
    expected = events.withColumn(
        "total", F.sum("amount").over(Window.partitionBy(*groups).orderBy("day"))
    )
    assert_same_rows(
        add_running_sum(events, "amount", groups, ["day"], "total"), expected
    )


def test_running_totals_supports_multiple_sums_in_descending_order(events):
    window = Window.partitionBy("kind").orderBy(F.desc("day"))
    expected = events.select(
        "*", F.sum("amount").over(window), F.count("*").over(window)
    )
    assert_same_rows(
        add_running_totals(
            events, {"total": "amount", "n": F.lit(1)}, ["kind"], [F.desc("day")]
        ),
        expected,
    )


def test_row_number_matches_window_function(events):
    expected = events.select(
        "*", F.row_number().over(Window.partitionBy("kind").orderBy("id"))
    )
    assert_same_rows(row_number(events, ["kind"], ["id"]), expected)


def test_global_row_number_is_consecutive_and_sorted(events):
    expected = [
        (row_num, *row)
        for row_num, row in enumerate(
            sorted(collect_rows(events), reverse=True), start=1
        )
    ]
    assert collect_rows(number_rows(events, [F.desc("id")])) == expected


def test_top_k_matches_first_rows_of_global_sort(events):
    assert (
        collect_rows(top_k(events, 7, ["id"]))
        == collect_rows(number_rows(events, ["id"]))[:7]
    )


def test_empty_input_returns_no_rows(events):
    assert number_rows(events.limit(0), ["id"]).isEmpty()
    assert row_number(events.limit(0), ["kind"], ["id"]).isEmpty()
