"""Tests that run-length bin packing matches per-item packing and that shards preserve groups, size limits and rows."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.llm.packing import best_fit_decreasing, find_min_capacity
from tallyloom.llm.sharding import assign_shards, assign_slots, write_shards
from tests.support import assert_same_rows, create_df

SIZES = st.lists(st.integers(1, 60), max_size=80)


def expand_runs_to_bins(runs) -> list[list[int]]:
    return [
        [run.size for run in runs if run.bin == bin_id for _ in range(run.length)]
        for bin_id in sorted({run.bin for run in runs})
    ]


@given(SIZES, st.integers(1, 100))
def test_run_length_packing_matches_per_item_best_fit_decreasing(sizes, capacity):
    bins = []
    for size in sorted(sizes, reverse=True):
        if candidate_bins := [items for items in bins if sum(items) + size <= capacity]:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    assert expand_runs_to_bins(best_fit_decreasing(Counter(sizes), capacity)) == bins


@given(SIZES, st.integers(1, 12))
def test_fixed_bin_count_is_balanced_to_within_one_item(sizes, num_bins):
    capacity = find_min_capacity(Counter(sizes), num_bins)
    bins = expand_runs_to_bins(best_fit_decreasing(Counter(sizes), capacity, num_bins))
    assert sorted(size for items in bins for size in items) == sorted(sizes) and len(
        bins
    ) == min(num_bins, len(sizes))
    assert all(
        sum(items) - min(items) <= capacity <= sum(items) + max(sizes) for items in bins
    )


def test_fixed_capacity_shards_are_tightly_packed_and_round_trip_through_parquet(
    spark, tmp_path, many_partitions
):
    df = spark.range(3000).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id % 700), 0) AS site", "1 + id % 50 AS bytes"
    )
    sharded_df = assign_shards(
        df.withColumn("Shard", F.lit("old")), "site", "bytes", capacity=2000
    )
    write_shards(assign_slots(sharded_df, ["id"]), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(stored_df.select(df.columns), df)
    assert (
        stored_df.select("site", "shard").distinct().count()
        == df.select("site").distinct().count()
    )
    has_contiguous_slots = F.expr(
        "sort_array(collect_list(slot)) = sequence(0L, count(*) - 1)"
    )
    _, sizes, contiguous = zip(
        *sorted(
            stored_df.groupBy("shard")
            .agg(F.sum("bytes"), has_contiguous_slots)
            .collect()
        ),
        strict=True,
    )
    assert (
        all(contiguous)
        and sizes[0] > 2000 >= max(sizes[1:])
        and len(sizes[1:]) <= sum(sizes[1:]) // 2000 + 2
    )


def test_shard_files_preserve_requested_sort_order(spark, tmp_path):
    duplicated_df = spark.range(2000).selectExpr(
        "id div 2 AS doc_id", "int(id div 1000) AS shard"
    )
    id_diffs = {}
    for name, order in {"falling": F.desc("doc_id"), "shuffled": F.rand(0)}.items():
        write_shards(duplicated_df, str(tmp_path / name), [order])
        files = (tmp_path / name).glob("shard=*/*.parquet")
        id_diffs[name] = np.concatenate(
            [np.diff(pq.ParquetFile(file).read()["doc_id"]) for file in files]
        )
    assert set(id_diffs["falling"]) == {0, -1}
    assert (
        len(id_diffs["shuffled"]) == 1998 and np.mean(id_diffs["shuffled"] == 0) < 0.01
    )


def test_null_sizes_count_as_zero_and_exactly_one_limit_is_required(spark):
    df = create_df(spark, [("a", None), ("b", 0), ("c", 8)], "name string, size bigint")
    assert {
        row.shard for row in assign_shards(df, "name", "size", capacity=10).collect()
    } == {0}
    for invalid_limits in ({}, {"capacity": 5, "shards": 2}, {"shards": 0}):
        with pytest.raises(ValueError, match="either"):
            assign_shards(df, "name", "size", **invalid_limits)
