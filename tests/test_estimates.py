"""Tests that results with no SQL equivalent are within tolerance of a brute-force reference."""

import csv

import numpy as np
import pytest

from tallyloom.operators import effects
from tallyloom.operators.bootstrap import bootstrap_band
from tallyloom.operators.correlation import estimate_rank_correlations
from tallyloom.operators.profile import approximate_quartiles
from tallyloom.operators.regression import fit_least_squares, fit_logistic
from tallyloom.operators.robust import fit_lad_regression
from tallyloom.operators.sketches import sketch_quantiles
from tallyloom.plans.films import queries as films
from tallyloom.plans.films.forecast import FEATURE_COLUMNS
from tallyloom.plans.films.sql import CLEAN, DELIVERED_FILMS, NUMBERS
from tallyloom.plans.recipes import statistics, storage
from tallyloom.plans.recipes.sql import DAILY_FIGURES
from tallyloom.plans.university import queries as university
from tallyloom.plans.university.sql import EXITS, FIRST_TERM_GPA, PAIRS, POINTS
from tallyloom.plans.university.teaching import dept_headcounts
from tests import brute_force
from tests.support import assert_same_rows, create_df, collect_rows, fetch_sql_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def columns(sql, data_dir):
    return zip(*fetch_sql_rows(sql, data_dir), strict=True)


def test_approximate_quartiles_are_within_rank_error_bound(spark, data_dir):
    result = films.box_stats_approx(spark, data_dir).collect()
    assert [row.column_name for row in result] == NUMBERS
    for name, n, min_value, *quartiles, max_value in result:
        values = np.sort(
            *columns(f"SELECT {name} FROM movies WHERE isfinite({name})", data_dir)
        )
        assert (n, min_value, max_value) == (len(values), values[0], values[-1])
        for level, quartile in zip([0.25, 0.5, 0.75], quartiles, strict=True):
            assert (
                np.abs(np.flatnonzero(values == quartile) + 1 - level * n).min()
                <= 0.001 * n + 1
            )


def test_approximate_quartiles_when_input_exceeds_sketch_capacity(spark):
    _, _, _, *quartiles, _ = approximate_quartiles(
        spark.range(1_000_000), ["id"]
    ).first()
    assert quartiles == pytest.approx([250_000, 500_000, 750_000], abs=1000)


def test_quantile_error_bound_holds_for_skewed_partitions(spark):
    # Each of the 300 partitions covers a distinct value range, and later partitions have progressively fewer rows.
    df = spark.range(300_000, numPartitions=300).where("id % 1000 < 1000 - id div 320")
    df = df.selectExpr("id", "double(NULL) AS absent", "if(id % 3 = 0, 7, -id) AS tied")
    summaries = sorted(sketch_quantiles(df, parts=20, accuracy=200).collect())
    assert [summary.position for summary in summaries] == [0, 2]
    for position, n, min_value, max_value, quantiles in summaries:
        values = np.sort(df.toArrow()[position].to_numpy())
        assert (n, min_value, max_value, len(quantiles)) == (
            len(values),
            values[0],
            values[-1],
            19,
        )
        for i, quantile in enumerate(quantiles, 1):
            assert (
                np.abs(np.flatnonzero(values == quantile) + 1 - i * n / 20).min()
                <= n / 200
            )


def test_estimated_film_rank_correlations_match_brute_force(spark, data_dir):
    result = films.rank_corr_approx(spark, data_dir).collect()
    assert len(result) == 15
    for a, b, n, spearman, kendall in result:
        x, y = columns(f"SELECT {a}, {b} FROM ({CLEAN})", data_dir)
        assert a < b and n == len(x)
        assert (spearman, kendall) == pytest.approx(
            (brute_force.spearman(x, y), brute_force.kendall(x, y)), abs=0.02
        )


def test_estimated_rank_correlations_handle_edge_case_columns(spark):
    df = spark.range(4000).selectExpr(
        "id",
        "id - id % 20 * 2 AS sawtooth",
        "if(id < 5, id, 7) AS rare",
        f"{2**62} + id % 3 AS huge",
        "if(id % 2 = 0, 0d, -0d) AS zero",
    )
    values = df.toPandas().assign(huge=lambda pdf: pdf["huge"] - 2**62)
    for a, b, _, spearman, kendall in estimate_rank_correlations(df).collect():
        assert spearman == pytest.approx(
            brute_force.spearman(values[a], values[b]), abs=0.02
        )
        assert kendall == pytest.approx(
            brute_force.kendall(values[a], values[b]), abs=0.02
        )


def test_exact_epidemic_kendall_matches_brute_force(spark, data_dir):
    result = statistics.epidemic_kendall(spark, data_dir).collect()
    assert len(result) == 9
    for a, b, corr in result:
        assert corr == pytest.approx(
            brute_force.kendall(
                *columns(f"SELECT {a}, {b} FROM ({DAILY_FIGURES})", data_dir)
            )
        )


def assert_near_optimal_fit(fit_df, x, y):
    n, slope, intercept, error = fit_df.first()
    assert n == len(x)
    assert error == pytest.approx(
        np.abs(np.array(y) - intercept - slope * np.array(x)).mean(), abs=1e-6
    )
    assert error <= 1.001 * brute_force.least_absolute_error(x, y) + 1e-6


def test_robust_budget_fit(spark, data_dir):
    points = columns(f"SELECT gross, budget FROM ({CLEAN})", data_dir)
    assert_near_optimal_fit(films.robust_budget_fit(spark, data_dir), *points)


@pytest.mark.parametrize(
    "points",
    [
        pytest.param([(0, 5), (3, -1)], id="two points"),
        pytest.param([(x, 3 * x + 1) for x in range(40)], id="exact line"),
        pytest.param([(x, 0) for x in range(9)], id="all zero"),
        pytest.param(
            [(x, 2 * x + x % 3) for x in range(60)]
            + [(5, 10**7), (10**15, 2 * 10**15)],
            id="outliers",
        ),
        pytest.param([(x % 2, x % 5) for x in range(50)], id="lattice"),
    ],
)
def test_lad_regression_handles_edge_cases(spark, points):
    fit_df = fit_lad_regression(
        create_df(spark, points, "x bigint, y bigint"), "x", "y"
    )
    assert_near_optimal_fit(fit_df, *zip(*points, strict=True))


def test_fit_is_undefined_for_constant_x(spark):
    points_df = create_df(spark, [(1, 4, 1), (2, 4, 9)], "id int, x int, y int")
    assert collect_rows(fit_lad_regression(points_df, "x", "y")) == [
        (2, None, None, None)
    ]
    assert bootstrap_band(points_df, "x", "y", "id").isEmpty()


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir", "larger_dir"])
def test_bootstrap_band_matches_brute_force_resampling(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    x, y = columns(f"SELECT gross, budget FROM ({CLEAN})", data_dir)
    point_no, gross, fitted, low, high = np.array(
        sorted(films.budget_fit_band(spark, data_dir).collect())
    ).T
    assert list(point_no) == list(range(100))
    assert gross == pytest.approx(np.linspace(min(x), max(x), 100))
    assert fitted == pytest.approx(np.polyval(np.polyfit(x, y, 1), gross))
    predictions = brute_force.bootstrap_predictions(x, y, gross, resamples=10_000)
    low_min, low_max, high_min, high_max = np.percentile(
        predictions, [0.5, 5, 95, 99.5], axis=0
    )
    assert np.all(
        (low_min <= low) & (low <= low_max) & (high_min <= high) & (high <= high_max)
    )


def test_bootstrap_band_depends_on_seed_but_not_partitioning(spark):
    points_df = spark.range(9000).selectExpr(
        "id", "id % 101 AS x", "id % 101 + id % 17 AS y"
    )
    band = collect_rows(
        bootstrap_band(points_df, "x", "y", "id", points=3, resamples=50)
    )
    assert_same_rows(
        bootstrap_band(
            points_df.repartition(3), "x", "y", "id", points=3, resamples=50
        ),
        band,
    )
    assert sorted(
        collect_rows(
            bootstrap_band(points_df, "x", "y", "id", points=3, resamples=50, seed=1)
        )
    ) != sorted(band)


def test_gross_model_matches_least_squares_on_held_out_films(spark, data_dir):
    finite_filter = " AND ".join(f"isfinite({name})" for name in FEATURE_COLUMNS)
    query_prefix = f"SELECT row_id, gross, 1, {', '.join(FEATURE_COLUMNS)} FROM movies WHERE {finite_filter} AND "
    train = np.array(
        fetch_sql_rows(
            query_prefix + "film_year <= 2014 AND isfinite(gross)", data_dir
        ),
        dtype=float,
    )
    holdout = np.array(
        fetch_sql_rows(query_prefix + "film_year > 2014", data_dir), dtype=float
    )
    # Scale columns to unit norm so the solver stays accurate with budgets of 1e19 alongside scores of 1.
    norms = np.linalg.norm(train[:, 2:], axis=0)
    weights = np.linalg.lstsq(train[:, 2:] / norms, train[:, 1])[0] / norms
    predicted = {
        row.row_id: row.predicted_gross
        for row in films.gross_model(spark, data_dir).collect()
    }
    assert predicted == pytest.approx(
        dict(zip(holdout[:, 0], holdout[:, 2:] @ weights, strict=True))
    )


def test_least_squares_with_constant_and_collinear_features(spark):
    df = spark.range(30).selectExpr(
        "id AS a", "a * 2 AS twice", "7 AS flat", "id % 4 AS b", "3 * a - b + 5 AS y"
    )
    features = ["a", "twice", "flat", "b"]
    model = fit_least_squares(df, features, "y")
    assert_same_rows(df.select("a", model.predict()), df.selectExpr("a", "double(y)"))
    assert fit_least_squares(df, features, "y", min_rows=31) is None


def test_least_squares_with_values_whose_squares_overflow(spark):
    df = spark.range(30).selectExpr(
        "id * 1e300 AS huge", "id % 4 AS small", "2 * id + small + 5 AS y"
    )
    model = fit_least_squares(df, ["huge", "small"], "y")
    assert_same_rows(df.select(model.predict()), df.selectExpr("double(y)"))


def test_graduation_model_minimizes_log_loss(spark, data_dir):
    result_df = university.graduation_model(spark, data_dir)
    outcome = (
        f"CASE WHEN sid IN (FROM alumni) THEN true WHEN sid IN {EXITS} THEN false END"
    )
    expected = fetch_sql_rows(
        f"SELECT *, {outcome} FROM ({FIRST_TERM_GPA}) WHERE first_term_gpa IS NOT NULL",
        data_dir,
    )
    assert_same_rows(result_df.drop("probability"), expected)
    _, gpas, graduated, probabilities = zip(
        *result_df.where("graduated IS NOT NULL").collect(), strict=True
    )
    assert (
        brute_force.log_loss(probabilities, graduated)
        <= brute_force.min_log_loss(gpas, graduated) + 1e-9
    )


@pytest.mark.parametrize(
    ("rows", "least_loss"),
    [
        pytest.param(
            [(0.0, False), (1.99, False), (2.0, True), (4.0, True)], 0, id="separable"
        ),
        pytest.param([(3.0, False), (3.0, True)], np.log(2), id="one value"),
    ],
)
def test_logistic_fit_handles_degenerate_data(spark, rows, least_loss):
    df = create_df(spark, rows, "gpa double, graduated boolean")
    scored_df = df.select(
        fit_logistic(df, "gpa", "graduated").probability(), "graduated"
    )
    assert brute_force.log_loss(
        *zip(*scored_df.collect(), strict=True)
    ) == pytest.approx(least_loss, abs=1e-3)
    assert fit_logistic(df.where("graduated"), "gpa", "graduated") is None


@pytest.mark.parametrize("broadcast_entries", [0, effects.BROADCAST_ENTRIES])
def test_leniency_matches_dense_ridge_solution(
    spark, data_dir, monkeypatch, broadcast_entries
):
    monkeypatch.setattr(effects, "BROADCAST_ENTRIES", broadcast_entries)
    valid_grades_sql = f"FROM (SELECT fid, sid, {POINTS} AS points FROM grades) WHERE COLUMNS(*) IS NOT NULL"
    result_df = university.instructor_leniency(spark, data_dir)
    expected_stats = fetch_sql_rows(
        f"SELECT fid, count(*), avg(points) {valid_grades_sql} GROUP BY fid", data_dir
    )
    assert_same_rows(result_df.drop("leniency"), expected_stats)
    exact = brute_force.rater_effects(*columns(valid_grades_sql, data_dir), penalty=5)
    assert dict(result_df.select("fid", "leniency").collect()) == pytest.approx(
        exact, abs=0.004
    )


def test_approximate_headcounts_are_within_tolerance(spark, data_dir):
    exact = fetch_sql_rows(
        f"SELECT term_id, dept, count(*), count(DISTINCT sid) FROM {PAIRS} GROUP BY ALL",
        data_dir,
    )
    estimated = {
        row[:3]: row[3]
        for row in collect_rows(university.dept_headcount_approx(spark, data_dir))
    }
    assert estimated == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.05, abs=2
    )


def test_large_headcounts_ignore_duplicates_and_row_order(spark):
    grades_df = spark.range(400_000).selectExpr(
        "string(int(log2(id + 1))) AS term_id", "'C' AS course", "id AS sid"
    )
    courses_df = create_df(spark, [("C", "D")], "course string, dept string")

    def collect_headcounts(df):
        return dict(
            dept_headcounts(df, courses_df).select("term_id", "n_students").collect()
        )

    baseline = collect_headcounts(grades_df)
    assert baseline == pytest.approx(
        dict(grades_df.groupBy("term_id").count().collect()), rel=0.05, abs=2
    )
    assert collect_headcounts(grades_df.union(grades_df).repartition(5)) == baseline


def test_film_rows_with_inferred_schema_match_source_lines(spark, data_dir):
    lines = dict(fetch_sql_rows("SELECT line_id, line_text FROM csv_lines", data_dir))
    loaded_rows = storage.delivered_films(spark, data_dir).collect()
    assert len(loaded_rows) == len(fetch_sql_rows(f"FROM {DELIVERED_FILMS}", data_dir))
    for row_id, *values in loaded_rows:
        for value, field in zip(
            values, next(csv.reader([lines[row_id]])) + [""] * 12, strict=False
        ):
            assert (
                field in ("", "NA", "N/A", "NaN", "null")
                if value is None
                else value == type(value)(field)
            )


def test_estimates_handle_empty_tables(spark, empty_dir):
    assert collect_rows(films.box_stats_approx(spark, empty_dir)) == [
        (name, 0, *[None] * 5) for name in NUMBERS
    ]
    assert [
        row[2:] for row in collect_rows(films.rank_corr_approx(spark, empty_dir))
    ] == [(0, None, None)] * 15
    assert collect_rows(films.robust_budget_fit(spark, empty_dir)) == [
        (0, None, None, None)
    ]
    for query in (
        films.budget_fit_band,
        films.gross_model,
        university.dept_headcount_approx,
        university.graduation_model,
        university.instructor_leniency,
    ):
        assert query(spark, empty_dir).isEmpty()
