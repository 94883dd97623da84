"""Tests that vector search prunes blocks and still matches brute-force results."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm import search
from tallyloom.llm.blocks import TopKCollector, deserialize_segment, serialize_segment
from tests.llm import brute_force
from tests.support import assert_same_rows, create_df

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


@pytest.mark.parametrize("spread", [1, 1000, 2**40])
def test_tiled_search_matches_brute_force(spark, many_partitions, spread):
    """A small value range produces mostly tied scores; a large one causes integer overflow."""
    rng = random.Random(spread)
    rows = [
        (n, [rng.randint(-spread, spread) for _ in range(rng.choice([0, 3, 5, 5]))])
        for n in range(-50, 350)
    ]
    rows += rows[:5]
    index = search.build_index(
        create_df(spark, rows, VECTORS_SCHEMA), block_rows=3, segment_rows=17
    )
    result_df = search.search(
        index, create_df(spark, rows[:400:9], VECTORS_SCHEMA), k=7, batch_queries=10
    )
    assert_same_rows(result_df, brute_force.top_k(rows, rows[:400:9], 7))


def test_index_smaller_than_k_returns_all_valid_rows_including_self_matches(spark):
    vectors = create_df(
        spark,
        [(1, [2]), (2, [-1]), (3, None), (4, [None]), (None, [5])],
        VECTORS_SCHEMA,
    )
    index = search.build_index(vectors)
    result_df = search.search(index, vectors, skip_own_id=False)
    assert_same_rows(
        result_df, [(1, 1, 1, 4), (1, 2, 2, -2), (2, 1, 2, 1), (2, 2, 1, -2)]
    )
    assert (
        search.search(index, vectors.limit(0)).collect()
        == search.search(index.limit(0), vectors).collect()
        == []
    )


def test_prunes_blocks_with_upper_bound_below_kth_score():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-1000, 1000, (40, 16)).repeat(100, 0) + rng.integers(
        -20, 20, (4000, 16)
    )
    collector = TopKCollector(
        np.array([-1]), pa.array([vectors[0]]), k=10, skip_own_id=True
    )
    blocks_scanned = collector.search(
        deserialize_segment(
            serialize_segment(rng.permutation(4000), vectors, block_rows=8)
        )
    )
    assert (
        collector.table()["score"].to_pylist()
        == sorted(vectors @ vectors[0], reverse=True)[:10]
    )
    assert blocks_scanned < 500 / 5


def test_quantize_clamps_components_to_long_range(spark):
    vectors = create_df(spark, [([3e38, -3e38, -0.0001],)], "embedding array<float>")
    assert vectors.select(search.quantize("embedding")).first()[0] == [
        2**63 - 1,
        -(2**63),
        -1,
    ]
