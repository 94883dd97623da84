"""Test that queries using row numbering, range sampling or randomness return the same rows after shuffle loss."""

import pytest

from tallyloom.plans.films import queries as films
from tallyloom.plans.housing import queries as housing
from tests.lost_output import assert_recovers_from_shuffle_loss, split_tables_into_files


@pytest.fixture(scope="module")
def data_dir(spark, sample_dir, tmp_path_factory) -> str:
    return split_tables_into_files(
        spark, sample_dir, ["movies", "housing"], tmp_path_factory.mktemp("split")
    )


@pytest.mark.parametrize(
    "query",
    [films.by_gross, films.encode_sorted, films.budget_fit_band, housing.duplicates],
)
def test_results_are_unchanged_after_shuffle_loss(spark, data_dir, query):
    assert_recovers_from_shuffle_loss(spark, lambda: query(spark, data_dir))
