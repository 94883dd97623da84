"""Tests with hand-computed results for values at the limits of doubles and longs, and for very small tables."""

import math
from datetime import datetime

import numpy as np
import pytest

from tallyloom.functions.numbers import parse_truncated
from tallyloom.operators.bootstrap import bootstrap_band
from tallyloom.operators.correlation import correlate, correlate_pairwise
from tallyloom.operators.regression import fit_logistic, linear_fit
from tallyloom.operators.resampling import block_draw_counts
from tallyloom.operators.summaries import weighted_mean
from tallyloom.plans.films.reports import genre_fit
from tallyloom.plans.recipes.joins import resales
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, create_df


@pytest.mark.parametrize("block_rows", [1, 2, 100])
def test_bootstrap_band_resamples_every_row_of_three_row_table(spark, block_rows):
    films_df = create_df(
        spark, [(50, 0, 0), (76, 10, 100), (3, 20, 0)], "id bigint, x bigint, y bigint"
    )
    band_df = bootstrap_band(films_df, "x", "y", "id", block_rows=block_rows).filter(
        "point_no = 0"
    )
    assert_same_rows(band_df, [(0, 0.0, 100 / 3, 0.0, 200.0)])


def test_block_draw_counts_follow_multinomial_distribution():
    draws = np.array(
        [block_draw_counts(block, 100, 650, 4000, seed=1) for block in range(7)]
    )
    probabilities = np.array([100] * 6 + [50]) / 650
    assert set(draws.sum(0)) == {650}
    assert draws.mean(1) == pytest.approx(650 * probabilities, rel=0.01)
    assert draws.var(1) == pytest.approx(
        650 * probabilities * (1 - probabilities), rel=0.1
    )


def test_linear_fit_is_exact_with_large_offset(spark):
    rows = [("far", 2**60 + 256 * i, 2 * i) for i in range(5)] + [
        ("near", i, 3 * i + 1) for i in range(5)
    ]
    rows += [("one apart", 2**62 + i, i) for i in range(5)]
    films_df = create_df(spark, rows, "genre string, gross bigint, budget bigint")
    expected = [
        ("far", 1 / 128, -(2.0**53), 1.0),
        ("near", 3.0, 1.0, 1.0),
        ("one apart", 1.0, -(2.0**62), 1.0),
    ]
    fit_cols = ["slope", "intercept", "r2"]
    assert_same_rows(
        linear_fit(films_df, "gross", "budget", ["genre"]).select("genre", *fit_cols),
        expected,
    )
    assert_same_rows(
        linear_fit(films_df.filter("genre = 'far'"), "gross", "budget").select(
            fit_cols
        ),
        [expected[0][1:]],
    )
    assert_same_rows(
        genre_fit(films_df).select("genre", "slope", "intercept", "pearson"), expected
    )


@pytest.mark.parametrize("runtimes", [(1.0, 2.0, 1e200), (0.0, 0.0, 1e-200)])
def test_correlations_with_values_whose_squares_overflow_or_underflow(spark, runtimes):
    films_df = create_df(
        spark, zip(runtimes, [1, 2, 3], strict=True), "runtime double, votes bigint"
    )
    expected = [
        (a, b, 1.0 if a == b else math.sqrt(3) / 2)
        for a in films_df.columns
        for b in films_df.columns
    ]
    assert_same_rows(correlate(films_df), expected)
    assert_same_rows(
        correlate_pairwise(films_df).select("col_a", "col_b", "pearson"), expected
    )


def test_weighted_mean_handles_weight_sum_beyond_int64(spark):
    films_df = create_df(
        spark, [(2.0, 2**63 - 1), (4.0, 2**63 - 1)], "score double, votes bigint"
    )
    assert films_df.agg(weighted_mean("score", "votes")).first()[0] == 3


def test_parse_truncated_does_not_round(spark):
    cases = [
        ("0.99999999999999999", 0),
        ("-0.999999999999999999999999", 0),
        ("-12.99999999999999999999999", -12),
        ("+1.99999999999999999999e+3", 1999),
        ("99999999999999999999e-20", 0),
        ("9.223372036854775807e18", 2**63 - 1),
        ("9223372036854775808", None),
        ("0.0000000000000000e999999999", 0),
    ]
    df = create_df(spark, cases, "text string, cut bigint")
    assert_same_rows(df.select("text", parse_truncated("text")), cases)


def test_logistic_fit_handles_high_cardinality_feature(spark):
    df = spark.range(150_000).selectExpr(
        "id / 50000 AS x", "pmod(hash(id), 1e6) / 1e6 < 1 / (1 + exp(2 - x)) AS y"
    )
    model = fit_logistic(df, "x", "y")
    assert (model.intercept, model.weights["x"]) == pytest.approx((-2, 1), abs=0.05)


def test_first_sale_is_chosen_by_date_before_entry_order(spark, tmp_path):
    early = datetime(2014, 1, 1)
    late = datetime(2015, 1, 1)
    sales = [(1, None, 10), (2, late, 20), (3, early, 30), (4, early, 40)]
    data_dir = write_tables(
        tmp_path,
        {
            "housing": [
                (n, "P", None, day, price, *[None] * 4) for n, day, price in sales
            ]
        },
    )
    assert_same_rows(
        resales(spark, data_dir),
        [("P", *sale, 3, early, 30) for sale in sales if sale[0] != 3],
    )
