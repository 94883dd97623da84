"""Tests that interval expansion yields correct LCP arrays and that chunking, bucketing and skew don't affect results."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.llm.bwt import compute_lcp_array, suffix_array
from tallyloom.llm.fragments import Fragmenter
from tallyloom.llm.parcels import Parcels
from tallyloom.llm.substrings import (
    _serialize_chunks,
    _DeduplicationSteps,
    deduplicate_texts,
    remove_repeats,
)
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import assert_same_rows, create_df


@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 255]), min_size=1, max_size=120),
    st.integers(1, 30),
)
def test_lcp_array_is_correct_up_to_threshold(content, threshold):
    text = np.array(content, np.uint8)
    suffixes = suffix_array(text, threshold)
    prefixes = [(bytes(content) * 31)[start : start + threshold] for start in suffixes]
    assert prefixes == sorted(prefixes)
    expected = [0] + [
        len(os.path.commonprefix(pair))
        for pair in zip(prefixes, prefixes[1:], strict=False)
    ]
    assert compute_lcp_array(text[suffixes - 1], threshold).tolist() == expected


@pytest.mark.parametrize(
    ("length", "chunk_bytes", "crowd"),
    [(50, 3000, 10**6), (50, 3000, 3), (9, 999, 20), (1, 10**6, 5)],
)
def test_substring_deduplication_matches_brute_force(spark, length, chunk_bytes, crowd):
    rng = random.Random(length)
    source_text = generate_text(300, 1) + "ab" * 100 + "\x00" * 120 + "😀" * 30

    def sample_substring() -> str:
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.choice([5, 45, 50, 55, 200])]

    docs = [
        (
            rng.choice([None, *range(-9, 60)]),
            "".join(sample_substring() for _ in range(n % 5)),
        )
        for n in range(120)
    ]
    docs += [*docs[:6], (1, None)]
    docs_df = create_df(spark, docs, "doc_id bigint, text string")
    deduplicated_df = remove_repeats(
        docs_df, min_length=length, chunk_bytes=chunk_bytes, crowd=crowd
    )
    actual = [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept))
        for row in deduplicated_df.collect()
    ]
    assert_same_rows(actual, brute_force.remove_repeated_substrings(docs, length))


def test_suffix_sorts_only_unresolved_cross_document_candidates(monkeypatch):
    input_sizes = []

    def suffix_array_spy(text: np.ndarray, depth: int) -> np.ndarray:
        input_sizes.append(len(text))
        return suffix_array(text, depth)

    monkeypatch.setattr("tallyloom.llm.bwt.suffix_array", suffix_array_spy)
    duplicates = [generate_text(500, n) for n in range(20)] * 2
    self_repeating = [generate_text(200, n) * 3 for n in range(20, 40)]
    overlapping = [
        f"{generate_text(50, n)} {generate_text(12, 99)} {generate_text(50, n + 10)}"
        for n in range(40, 44)
    ]
    docs = list(enumerate(duplicates + self_repeating + overlapping))
    batch = pa.RecordBatch.from_pylist(
        [{"owner": doc_id, "row": {"text": text}} for doc_id, text in docs]
    )
    chunk = pa.Table.from_batches(
        _serialize_chunks([batch], "text", 10**6)
    ).append_column("address", [[0]])
    steps = _DeduplicationSteps(Fragmenter(50), "text", buckets=1, crowd=10**6)

    repeated_anchors = steps.total_anchors(
        pa.Table.from_batches(steps.count_anchors(chunk.to_batches()))
    )
    trimmed = steps.trim(chunk, steps.search(steps.deal(chunk, repeated_anchors)))
    assert trimmed["kept"].to_pylist() == [
        kept for _, _, kept in brute_force.remove_repeated_substrings(docs, 50)
    ]
    assert 0 < sum(input_sizes) < len("".join(overlapping).encode())


def test_deduplicate_texts_removes_repeats_and_preserves_other_columns(spark):
    texts = [
        "one passage é",
        "two passage è!",
        "passage passage",
        None,
        "again again again again",
    ]
    docs_df = create_documents_df(spark, texts).withColumns(
        {"kept": F.lit("mine"), "owner": F.array(F.lit(1))}
    )
    expected = ["one passage é", "two!", "", None, texts[4]]
    assert_same_rows(
        deduplicate_texts(docs_df, min_length=7),
        [(n, text, "mine", [1]) for n, text in enumerate(expected)],
    )


@pytest.mark.parametrize(
    ("count", "addresses"),
    [(0, 1), (500, 3), (500, 10**9)],
    ids=["none", "large", "tiny"],
)
def test_pack_and_unpack_round_trip_records_by_address(count, addresses):
    rng = np.random.default_rng(1)
    parcels = Parcels(7, np.dtype([("text", "S5"), ("number", "<i8")]), text_bytes=5)
    records = np.frombuffer(rng.bytes(13 * count), parcels.record)
    destinations = rng.integers(addresses, size=count)
    packed = parcels.pack(destinations, records)
    assert packed["address"].to_pylist() == sorted(set(destinations))
    for row_index, address in enumerate(sorted(set(destinations))):
        assert (
            parcels.unpack(packed.slice(row_index, 1)).tobytes()
            == records[destinations == address].tobytes()
        )
    assert not len(parcels._replace(kind=8).unpack(packed))
