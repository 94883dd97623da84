"""Test weekly trends, the price index and graduation holdout evaluation against direct calculations."""

import math
from datetime import date, datetime, timedelta

import pytest

from tallyloom.plans.epidemic.trend import seven_day_trend
from tallyloom.plans.housing import queries as housing
from tallyloom.plans.housing.price_index import repeat_sales_index
from tallyloom.plans.university import queries as university
from tallyloom.plans.university.records import TABLES
from tallyloom.sources.tables import SCHEMAS
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, create_df, fetch_sql_rows


def test_seven_day_windows_span_time_bucket_boundaries(spark):
    days = [datetime(1968, 1, 1) + timedelta(n) for n in range(1500)]
    rows = [
        ("East", "A", day, 1e5, None, float(n), None, "1", day)
        for n, day in enumerate(days)
    ]
    trend_df = seven_day_trend(create_df(spark, rows, SCHEMAS["epi_deaths"]))
    sums = {n: float(sum(range(n - 6, n + 1))) for n in range(1500)}
    expected = [
        ("A", days[n].date(), 7, sums[n], 7, sums[n], sums[n] / sums[n - 7])
        for n in range(13, 1500)
    ]
    assert_same_rows(trend_df.filter("report_day > '1968-01-13'"), expected)


def test_price_index_matches_known_values(spark):
    sales = [
        ("a", 1, 100),
        ("a", 2, 200),
        ("a", 2, 999),
        ("b", 1, 50),
        ("b", 2, 400),
        ("b", 3, 200),
    ]
    sales += [
        ("c", 5, 10),
        ("c", 6, 11),
        ("once", 7, 5),
        ("free", 7, 0),
        ("free", 8, 5),
        (None, 1, 1),
        (None, 9, 2),
    ]
    rows = [
        (n, parcel, None, datetime(2015, m, 9), price, *[None] * 4)
        for n, (parcel, m, price) in enumerate(sales)
    ]
    index = [
        (1, 1, 2, 100.0),
        (2, 1, 3, 400.0),
        (3, 1, 1, 200.0),
        (5, 5, 1, 100.0),
        (6, 5, 1, 110.0),
    ]
    expected = [
        (date(2015, month, 1), date(2015, base_month, 1), *values)
        for month, base_month, *values in index
    ]
    assert_same_rows(
        repeat_sales_index(create_df(spark, rows, SCHEMAS["housing"])), expected
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_price_index_satisfies_least_squares_normal_equations(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pairs_sql = """
    SELECT lag(month) OVER parcel AS earlier, month, ln(price / lag(price) OVER parcel)
    FROM (SELECT parcel_id, date_trunc('month', sale_date)::DATE AS month, arg_min(sale_price, unique_id) AS price
          FROM housing WHERE sale_price > 0 AND parcel_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL)
    WINDOW parcel AS (PARTITION BY parcel_id ORDER BY month) QUALIFY earlier IS NOT NULL
    """
    index = {
        row.sale_month: row
        for row in housing.repeat_sales_index(spark, data_dir).collect()
    }
    residuals = {month: [] for month in index}
    for earlier, later, log_ratio in fetch_sql_rows(pairs_sql, data_dir):
        assert index[earlier].base_month == index[later].base_month <= earlier
        residuals[later].append(
            log_ratio - math.log(index[later].price_index / index[earlier].price_index)
        )
        residuals[earlier].append(-residuals[later][-1])
    for month, row in index.items():
        assert (len(residuals[month]), sum(residuals[month])) == (
            row.n_pairs,
            pytest.approx(0, abs=1e-9),
        )
        assert index[row.base_month].price_index == 100


def build_holdout_report(spark, data_dir, students: list[tuple[str, str, bool]]):
    """Build the graduation holdout report from (admission term, first-term grade, graduated) tuples."""
    tables = dict.fromkeys(TABLES, []) | {
        "courses": [(None, "C", None, "3")],
        "accepted": [
            (term, sid, None, None, None) for sid, (term, _, _) in enumerate(students)
        ],
        "grades": [
            (term, "C", sid, None, grade)
            for sid, (term, grade, _) in enumerate(students)
        ],
        "alumni": [
            (sid,) for sid, (_, _, graduated) in enumerate(students) if graduated
        ],
        "expelled": [
            (sid,)
            for sid, (_, _, graduated) in enumerate(students)
            if graduated is not None
        ],
    }
    return university.graduation_holdout(spark, write_tables(data_dir, tables))


def test_holdout_scores_later_cohorts_with_model_trained_on_earlier_cohorts(
    spark, tmp_path
):
    train = [("2014B", "A", n > 0) for n in range(4)] + [
        ("2012A", "D", n == 0) for n in range(5)
    ]
    holdout = [
        ("2015A", "A", False),
        ("2015A", "D", False),
        ("2016A", "A", True),
        ("2016A", "A", None),
    ]
    expected = [
        ("2015A", 2, 0, 0.475, (0.75**2 + 0.2**2) / 2, 0.5),
        ("2016A", 1, 1, 0.75, 0.0625, 1.0),
    ]
    assert sorted(build_holdout_report(spark, tmp_path, train + holdout).collect()) == [
        pytest.approx(row) for row in expected
    ]


def test_holdout_metrics_are_null_when_gpa_separates_outcomes(
    spark, tmp_path, empty_dir
):
    students = [
        ("2014B", "A", True),
        ("2014B", "B", True),
        ("2014B", "B", False),
        ("2015A", "A", True),
    ]
    assert_same_rows(
        build_holdout_report(spark, tmp_path, students),
        [("2015A", 1, 1, None, None, None)],
    )
    assert university.graduation_holdout(spark, empty_dir).isEmpty()
