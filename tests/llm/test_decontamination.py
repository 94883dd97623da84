"""Tests that winnowing finds every shared window, regardless of k-gram length or prefilter saturation."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import assert_same_rows, create_df

ITEMS_SCHEMA = "item_id bigint, text string"


def test_winnowing_is_position_independent_and_has_expected_density():
    hashes = np.random.default_rng(1).integers(2**32, size=5000, dtype=np.uint64)
    fingerprints = winnow(hashes, window=10, gram=6)
    assert [
        winnow(hashes[i : i + 10], 10, 6).item() for i in range(4991)
    ] == fingerprints.tolist()
    assert len(set(fingerprints)) / len(fingerprints) == pytest.approx(2 / 6, abs=0.02)


@pytest.mark.parametrize(("gram", "screen_bits"), [(1, 2**20), (3, 64), (6, 2**20)])
def test_contamination_matches_brute_force_on_repetitive_text(
    spark, monkeypatch, gram, screen_bits
):
    monkeypatch.setattr("tallyloom.llm.decontamination.MAX_SCREEN_BITS", screen_bits)
    rng = random.Random(gram)
    texts = [" ".join(rng.choices("aBc", k=rng.randrange(60))) for _ in range(150)]
    items = [
        (n, "-".join(rng.choices("Abc", k=rng.randrange(4, 12)))) for n in range(15)
    ]
    rows = find_contamination(
        create_documents_df(spark, texts),
        create_df(spark, items, ITEMS_SCHEMA),
        window=6,
        gram=gram,
    ).collect()
    counts = [
        (
            r.doc_id,
            r.n_words,
            sum(p.stop - p.start for p in r.passages),
            len(r.item_ids),
        )
        for r in rows
    ]
    assert_same_rows(
        counts,
        [
            row[:4]
            for row in brute_force.contamination_report(
                list(enumerate(texts)), items, 6
            )
        ],
    )


def test_merges_matches_into_passages_and_drops_only_contaminated_documents(spark):
    long_item = generate_text(30, 1)
    short_item = generate_text(10, 2)
    texts = [
        f"x y {long_item} z {short_item}",
        " ".join(long_item.split()[:9]),
        generate_text(200, 3),
        None,
    ]
    docs = create_documents_df(spark, texts).withColumns(
        {"text_digest": F.lit("mine"), "passages": F.lit(0)}
    )
    benchmark = create_df(spark, [(7, long_item), (5, short_item)], ITEMS_SCHEMA)
    contaminated_row = find_contamination(docs, benchmark).filter("doc_id = 0").first()
    assert (contaminated_row.passages, contaminated_row.item_ids) == (
        [(2, 32), (33, 43)],
        [5, 7],
    )
    assert_same_rows(
        drop_contaminated(docs.union(docs), benchmark),
        docs.union(docs).filter("doc_id > 0"),
    )
    assert_same_rows(drop_contaminated(docs, benchmark.limit(0)), docs)


def test_template_shared_by_all_items_does_not_cause_join_explosion(spark):
    # Joining the template's 21 windows, 3,000 occurrences and 20,000 items would produce over a billion rows.
    template = generate_text(30, 1)
    benchmark = spark.range(20_000).select(
        F.col("id").alias("item_id"), F.expr(f"'{template} ' || id AS text")
    )
    docs = create_documents_df(
        spark,
        [
            f"{template} and " * 3000,
            " ".join([*template.split()[-9:], "7"]),
            generate_text(40, 2),
        ],
    )
    actual = sorted(
        find_contamination(docs, benchmark)
        .select("doc_id", F.size("passages"), "item_ids")
        .collect()
    )
    assert actual == [(0, 3000, list(range(20_000))), (1, 1, [7]), (2, 0, [])]
