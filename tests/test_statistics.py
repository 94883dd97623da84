"""Test exact statistics against brute-force results, including across multiple partitions."""

from itertools import product
from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.operators.closure import transitive_closure
from tallyloom.operators.concordance import concordance
from tallyloom.operators.correlation import (
    METHODS,
    correlate,
    correlate_pairwise,
    strong_pairs,
)
from tallyloom.operators.encoding import encode_first_seen, encode_sorted, mean_ranks
from tallyloom.operators.kendall import kendall_triangle
from tallyloom.operators.quantiles import box_stats, exact_quantiles, find_outliers
from tallyloom.operators.regression import linear_fit
from tests import brute_force
from tests.support import assert_same_rows, create_df, collect_rows


@pytest.fixture
def measures():
    """Return a pandas DataFrame with continuous, low-cardinality, skewed (one hot value) and constant columns."""
    rng = np.random.default_rng(3)
    base = rng.normal(size=1500)
    return pd.DataFrame(
        {
            "smooth": base,
            "coarse v.2": np.round(rng.normal(size=1500) - base).astype("int64"),
            "hot": np.where(rng.random(1500) < 0.6, 0.25, base + rng.normal(size=1500)),
            "flat": 0.1,
        }
    )


@pytest.mark.parametrize(
    ("method", "expected"),
    [("pearson", 0.703526), ("spearman", 0.833333), ("kendall", 0.8)],
)
def test_correlations_are_numerically_stable_with_large_offset(spark, method, expected):
    points_df = create_df(
        spark,
        [(x + 2**62, y) for x, y in [(1, 1), (2, 3), (2, 2), (5, 3)]],
        "x bigint, y int",
    )
    matrix = {
        (a, b): corr for a, b, corr in correlate(points_df, method=method).collect()
    }
    assert matrix["x", "y"] == matrix["y", "x"] == pytest.approx(expected, abs=1e-6)
    assert matrix["x", "x"] == matrix["y", "y"] == 1


@pytest.mark.parametrize("method", METHODS)
def test_correlations_match_brute_force(spark, many_partitions, measures, method):
    expected = [
        (a, b, getattr(brute_force, method)(measures[a], measures[b]))
        for a, b in product(measures, repeat=2)
    ]
    assert_same_rows(
        correlate(spark.createDataFrame(measures), method=method), expected
    )


def test_kendall_matches_brute_force_with_multiple_strip_levels(
    spark, many_partitions, measures
):
    df = spark.createDataFrame(measures).toDF("_0", "_1", "_2", "_3")
    for a, b, corr in kendall_triangle(df, strip_rows=1).collect():
        assert corr == pytest.approx(
            brute_force.kendall(measures.iloc[:, a], measures.iloc[:, b]), abs=1e-12
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 20), st.integers(0, 20), st.integers(1, 9)),
        min_size=1,
        max_size=60,
    )
)
def test_concordance_matches_sum_over_all_pairs(points):
    x, y, weights = np.array(points).T
    signs = np.sign(x[:, None] - x) * np.sign(y[:, None] - y)
    assert concordance(x, y, weights.astype(float)) == weights @ signs @ weights / 2


def test_pairwise_correlations_rank_pairwise_complete_rows(
    spark, many_partitions, measures
):
    masked_pdf = measures.mask(np.random.default_rng(4).random(measures.shape) < 0.3)
    expected = []
    for a, b in product(masked_pdf, repeat=2):
        complete_pdf = masked_pdf[masked_pdf[a].notna() & masked_pdf[b].notna()]
        x, y = complete_pdf[a], complete_pdf[b]
        expected.append(
            (
                a,
                b,
                len(complete_pdf),
                brute_force.pearson(x, y),
                brute_force.spearman(x, y),
            )
        )
    assert_same_rows(correlate_pairwise(spark.createDataFrame(masked_pdf)), expected)


def test_strong_pairs_thresholds_are_strict(spark):
    rows = [
        ("a", "a", 1.0),
        ("a", "b", -0.9),
        ("b", "a", -0.9),
        ("a", "c", 0.5),
        ("a", "d", None),
    ]
    pairs_df = create_df(spark, rows, "col_a string, col_b string, corr double")
    assert collect_rows(strong_pairs(pairs_df)) == rows[:1]
    assert collect_rows(strong_pairs(pairs_df, either_sign=True)) == [
        rows[1],
        rows[2],
        rows[0],
    ]
    assert collect_rows(strong_pairs(pairs_df, either_sign=True, unique=True)) == [
        rows[1]
    ]


def test_correlate_rejects_unknown_method(spark):
    with pytest.raises(ValueError, match="cosine"):
        correlate(spark.range(3), method="cosine")


def test_label_encoding_matches_known_values(spark):
    rows = [(1, "b", 0.0), (2, "a", nan), (3, None, inf), (4, "b", -0.0)]
    df = create_df(spark, rows, "id int, `the text` string, `v.1` double")
    assert_same_rows(encode_sorted(df).drop("v.1"), [(1, 1), (2, 0), (3, -1), (4, 1)])
    assert_same_rows(
        encode_first_seen(df, "id"), [(1, 0, 0), (2, 1, -1), (3, -1, 1), (4, 0, 0)]
    )


def test_label_encoding_matches_pandas_factorize(spark, many_partitions, measures):
    df = spark.createDataFrame(measures.reset_index())
    first_seen_codes = measures.apply(lambda column: column.factorize()[0])
    sorted_codes = measures.apply(lambda column: column.factorize(sort=True)[0])
    assert_same_rows(
        encode_first_seen(df, "index"), first_seen_codes.itertuples(name=None)
    )
    assert_same_rows(
        encode_sorted(df, list(measures)), sorted_codes.itertuples(name=None)
    )


def test_mean_ranks_within_groups(spark, many_partitions, measures):
    pdf = measures[["hot"]].assign(side=measures["smooth"] > 1)
    expected = pdf.assign(rank=pdf.groupby("side")["hot"].rank())
    ranked_df = mean_ranks(spark.createDataFrame(pdf), {"hot": "rank"}, by=["side"])
    assert_same_rows(ranked_df, expected.itertuples(index=False, name=None))


def test_box_stats_and_outliers_match_known_values(spark):
    df = create_df(spark, zip([1, 2, 3, 4, 100, None]), "v int")
    assert collect_rows(box_stats(df, "v")) == [(5, 2.0, 3.0, 4.0, 1, 4, 1)]
    assert collect_rows(find_outliers(df, "v")) == [(100, "high")]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = create_df(spark, zip([-2, 2, 3, 4, 7]), "v int")
    assert collect_rows(find_outliers(df, "v")) == [(-2, "low")]


def test_quantiles_match_numpy(spark, many_partitions, measures):
    pdf = measures[["hot"]].assign(side=measures["smooth"] > 1)
    probabilities = {"least": 0, "low": 0.1, "middle": 0.5, "high": 0.93, "most": 1}
    expected = [
        (side, len(values), *np.quantile(values, list(probabilities.values())).tolist())
        for side, values in pdf.groupby("side")["hot"]
    ]
    assert_same_rows(
        exact_quantiles(spark.createDataFrame(pdf), "hot", probabilities, by=["side"]),
        expected,
    )


def test_linear_fit_returns_null_for_undefined_statistics(spark):
    groups = {
        "plain": [(1, 1), (2, 3), (2, 2), (5, 3)],
        "two points": [(0, 1), (1, 3)],
        "upright": [(0.1, 1), (0.1, 2), (0.1, 4)],
        "level": [(1, 0.1), (2, 0.1), (4, 0.1), (nan, 9)],
    }
    df = create_df(
        spark,
        [(name, *p) for name, points in groups.items() for p in points],
        "g string, x double, y double",
    )
    expected = [
        ("plain", 4, 7 / 18, 23 / 18, 49 / 99, 5 / 18),
        ("two points", 2, 2.0, 1.0, 1.0, None),
        ("upright", 3, None, None, None, None),
        ("level", 3, 0.0, 0.1, None, 0.0),
    ]
    assert_same_rows(linear_fit(df, "x", "y", by=["g"]), expected)


def test_transitive_closure_finds_shortest_paths_in_long_cycle(spark):
    size = 21
    cycle_edges = [(node, (node + 1) % size) for node in range(size)]
    edges_df = create_df(
        spark,
        [
            *cycle_edges,
            *cycle_edges,
            (30, 30),
            (31, None),
            (40, 41),
            (41, 42),
            (40, 42),
        ],
        "a int, b int",
    )
    expected = [
        (a, b, (b - a) % size or size) for a, b in product(range(size), repeat=2)
    ]
    assert_same_rows(
        transitive_closure(edges_df, "a", "b"),
        [*expected, (30, 30, 1), (40, 41, 1), (41, 42, 1), (40, 42, 1)],
    )
