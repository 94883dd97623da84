"""Tests for multi-index hashing recall, exact connected components and near-duplicate removal."""

import random

import pytest
from pyspark.sql import functions as F

from tallyloom.llm.components import connected_components
from tallyloom.llm.simhash import drop_near_duplicates, find_hamming_edges
from tests.llm import brute_force
from tests.llm.corpora import generate_text
from tests.support import assert_same_rows, create_df, collect_rows


@pytest.mark.parametrize(
    ("distance", "segments", "bucket_limit"),
    [(0, 2, 32), (1, 2, 1), (2, 2, 0), (2, 2, 3), (2, 2, 999), (3, 4, 9), (4, 3, 999)],
)
def test_hamming_edges_are_within_distance_and_match_brute_force_components(
    spark, distance, segments, bucket_limit
):
    rng = random.Random(1)
    fingerprints = {0, -1, -(2**63)}
    for _ in range(40):
        variants = [rng.getrandbits(64)]
        for _ in range(rng.choice([1, 3, 20])):
            variants.append(
                rng.choice(variants)
                ^ sum(2**bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
        fingerprints |= {value - 2**63 for value in variants}
    edges = collect_rows(
        find_hamming_edges(
            create_df(spark, zip(fingerprints), "fingerprint bigint"),
            distance,
            segments,
            bucket_limit,
        )
    )
    assert all(((a ^ b) % 2**64).bit_count() <= distance for a, b in edges)
    assert brute_force.components(
        fingerprints, edges
    ) == brute_force.hamming_components(fingerprints, distance)


def test_connected_components_on_path_star_and_random_graphs(spark, many_partitions):
    rng = random.Random(2)
    path = rng.sample(range(400), 400)
    edges = [*zip(path, path[1:], strict=False), *((-1, -n) for n in range(1, 200))]
    edges += [
        (rng.randrange(1000, 1500), rng.randrange(1000, 1500)) for _ in range(250)
    ]
    expected = brute_force.components(
        {node for a, b in edges if a != b for node in (a, b)}, edges
    )
    result_df = connected_components(
        create_df(spark, edges, "a bigint, b bigint"), batch_edges=20
    )
    assert_same_rows(result_df, expected.items())


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_deduplication_keeps_one_row_per_cluster(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr("tallyloom.llm.rows.BROADCAST_ROWS", broadcast_rows)
    long_text = generate_text(5000, 1)
    short_text = generate_text(50, 2)
    null_id_text = generate_text(50, 3)
    shared_id_text = generate_text(50, 4)
    expected = [
        (1, long_text),
        (2, shared_id_text),
        (4, short_text),
        (6, None),
        (None, null_id_text),
    ]
    duplicates = [
        (2, long_text + " more"),
        (3, long_text.replace(" ba", "\nBA")),
        (None, long_text),
    ]
    duplicates += [(4, short_text), (7, " "), (None, null_id_text)]
    extra_columns = {
        "fingerprint": F.lit("mine"),
        "text_digest": F.lit(1),
        "document": F.lit(2),
        "_row": F.lit(3),
    }
    docs = create_df(
        spark, duplicates + expected, "doc_id bigint, text string"
    ).withColumns(extra_columns)
    assert_same_rows(
        drop_near_duplicates(docs), [(*row, "mine", 1, 2, 3) for row in expected]
    )
