"""Compare every query expressible in SQL with its reference SQL on sample, edge-case and empty tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyloom.plans.epidemic import queries as epidemic
from tallyloom.plans.epidemic import sql as epidemic_sql
from tallyloom.plans.films import queries as films
from tallyloom.plans.films import sql as films_sql
from tallyloom.plans.housing import queries as housing
from tallyloom.plans.housing import sql as housing_sql
from tallyloom.plans.recipes import aggregates, joins, rows, statistics, storage, values
from tallyloom.plans.recipes import sql as recipe_sql
from tallyloom.plans.university import queries as university
from tallyloom.plans.university import sql as university_sql
from tests.support import assert_matches_sql

SQL_MODULES = {
    epidemic: epidemic_sql,
    housing: housing_sql,
    films: films_sql,
    university: university_sql,
    **dict.fromkeys([aggregates, joins, rows, statistics, storage, values], recipe_sql),
}
QUERIES = {
    f"{module.__name__.split('.')[2]}.{name}": (
        query,
        getattr(sql_module, name.upper(), None),
    )
    for module, sql_module in SQL_MODULES.items()
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

# These queries have no exact result or no fixed schema; other tests check them against brute-force implementations.
QUERIES_WITHOUT_SQL = {
    "films.box_stats_approx",
    "films.budget_fit_band",
    "films.gross_model",
    "films.rank_corr_approx",
    "films.robust_budget_fit",
    "housing.repeat_sales_index",
    "recipes.delivered_films",
    "recipes.deliveries_by_header",
    "recipes.epidemic_kendall",
    "university.dept_headcount_approx",
    "university.graduation_holdout",
    "university.graduation_model",
    "university.instructor_leniency",
}


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected comparisons on one data directory concurrently, since a single one underutilizes Spark."""
    data_dir = request.getfixturevalue(request.param)

    def compare(name: str) -> None:
        query, sql = QUERIES[name]
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    selected = [case["name"] for case in cases if case["comparisons"] == request.param]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare, name) for name in selected}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITHOUT_SQL))
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_only_exempt_queries_lack_reference_sql():
    assert {
        name for name, (_, sql) in QUERIES.items() if sql is None
    } == QUERIES_WITHOUT_SQL
