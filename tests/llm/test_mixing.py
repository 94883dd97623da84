"""Tests for source targets, hypergeometric quota splitting and mixture assembly."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyloom.llm import mixing
from tallyloom.llm.hypergeometric import multivariate_hypergeometric_sql, split_quotas
from tests.support import assert_same_rows, create_df, collect_rows, settings

WEIGHTS_SCHEMA = "source string, weight double"


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    samples = spark.range(20_000).selectExpr(
        multivariate_hypergeometric_sql("array(5L, 0L, 3L, 2L)", "10L", "4L", "id")
        + " AS drawn"
    )
    counts = samples.groupBy("drawn").count().collect()
    assert len(counts) == 11
    for outcome, count in counts:
        probability = math.prod(map(math.comb, (5, 0, 3, 2), outcome)) / math.comb(
            10, 4
        )
        assert sum(outcome) == 4 and abs(count - 20_000 * probability) < 4 * math.sqrt(
            20_000 * probability
        )


def test_samples_from_large_population_have_expected_mean_and_stddev(spark):
    sample_sql = multivariate_hypergeometric_sql(
        "array(30000L, 70000L)", "100000L", "50000L", "id"
    )
    mean, stddev = (
        spark.range(600)
        .selectExpr(f"{sample_sql}[0] AS x")
        .agg(F.avg("x"), F.std("x"))
        .first()
    )
    assert mean == pytest.approx(15_000, abs=12) and stddev == pytest.approx(
        math.sqrt(50_000 * 0.21 / 2), rel=0.12
    )


@pytest.mark.parametrize(
    ("shards", "sources_per_tree"), [(1, 512), (7, 512), (70, 512), (5, 2)]
)
def test_quotas_are_met_exactly_by_disjoint_runs(
    spark, monkeypatch, shards, sources_per_tree
):
    monkeypatch.setattr(
        "tallyloom.llm.hypergeometric.SOURCES_PER_TREE", sources_per_tree
    )
    quotas = {"a": 1000, "b": 77, "c": 1, None: 30}
    runs = split_quotas(
        create_df(spark, quotas.items(), "source string, quota bigint"), shards, seed=3
    ).collect()
    position_counts = Counter(
        (run.source, pos)
        for run in runs
        for pos in range(run.first, run.first + run.length)
    )
    assert position_counts == Counter(
        (source, pos) for source, quota in quotas.items() for pos in range(quota)
    )
    shard_sizes = [
        sum(run.length for run in runs if run.shard == shard) for shard in range(shards)
    ]
    assert max(shard_sizes) - min(shard_sizes) <= math.ceil(
        len(quotas) / sources_per_tree
    )


def test_targets_are_capped_and_excess_is_redistributed(spark):
    sizes = create_df(
        spark,
        [("a", 10), ("b", 30), ("c", 100), (None, 0), ("unwanted", 60)],
        "source string, size bigint",
    )
    weights = create_df(
        spark, [("a", 6.0), ("b", 3.0), ("c", 1.0), (None, 5.0)], WEIGHTS_SCHEMA
    )
    expected = [
        ("a", 10, 20.0),
        ("b", 30, 60.0),
        ("c", 100, 40.0),
        (None, 0, 0.0),
        ("unwanted", 60, 0.0),
    ]
    assert_same_rows(
        mixing.compute_source_targets(sizes, weights, total_share=0.6, max_repeats=2),
        expected,
    )
    assert (
        mixing.compute_source_targets(sizes, weights, total_share=9, max_repeats=2)
        .agg(F.sum("target"))
        .first()[0]
        == 280
    )


def test_mixture_is_balanced_per_shard_and_independent_of_partitioning(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id",
        "repeat('w ', 1 + id % 9) AS text",
        "if(id % 4 = 0, 'rare', 'web') AS source",
        "'mine' AS shard",
    )

    def build_mixture(df):
        sizes = mixing.compute_document_sizes(df)
        targets = mixing.compute_source_targets(
            sizes,
            create_df(spark, [("rare", 1.0), ("web", 1.0)], WEIGHTS_SCHEMA),
            0.9,
            3,
        )
        return mixing.assemble_mixture(
            df, mixing.sample_documents(sizes, targets, shards=4, block_words=16)
        )

    mixture = build_mixture(docs)
    shard_stats = (
        mixture.groupBy("shard")
        .agg(F.expr("avg(int(document.source = 'rare'))"), F.count("*"))
        .collect()
    )
    assert sorted(shard_stats) == [
        (n, pytest.approx(0.5, abs=0.08), pytest.approx(1350, rel=0.06))
        for n in range(4)
    ]
    repeat_counts = (
        mixture.groupBy("document")
        .count()
        .select("document.source", "document.shard", "count")
        .distinct()
    )
    assert_same_rows(
        repeat_counts, [("rare", "mine", 1), ("rare", "mine", 2), ("web", "mine", 1)]
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(build_mixture(docs.repartition(5)), collect_rows(mixture))
