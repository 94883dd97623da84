"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

By the pigeonhole principle, two fingerprints within a small Hamming distance are even closer in at least one
segment. Each segment has its own hash table. A fingerprint probes the small Hamming ball around its segment
value, and candidates are verified against the full distance. Each connected component of matching fingerprints
forms one cluster of documents.
"""

from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyloom.llm.components import connected_components
from tallyloom.llm.rows import (
    annotate_documents,
    join_materialized,
    apply_text_udf,
    text_digest,
)
from tallyloom.operators.joins import join_summary
from tallyloom.scratch import materialize

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of `text` as a signed long: the bits set in over half of its shingles' XXH64 hashes.

    A-Z is lowercased, words are split on ASCII whitespace, and repeated shingles count each time. A text with
    fewer than `shingle_words` words is a single shingle; a text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return each row's cluster as (doc_id, text_digest, fingerprint, class_key, component_id, class_size).

    A cluster is a connected component of fingerprints linked at a Hamming distance of at most `max_distance`,
    and `component_id` is its minimum doc_id. Null and blank texts have fingerprint zero and match like any
    other. Duplicate rows are preserved. Rows with a null id are clustered too, and a cluster of only such rows
    has a null `component_id`.
    """
    simhash = apply_text_udf(
        lambda text: fingerprint(text, shingle_words), text_col, "bigint"
    ).alias("fingerprint")
    fingerprints = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            text_digest(text_col).alias("text_digest"),
            simhash,
        )
    )
    agg_exprs = [F.min("doc_id").alias("first_id"), F.count("*").alias("rows")]
    distinct = materialize(fingerprints.groupBy("fingerprint").agg(*agg_exprs))
    roots = connected_components(
        find_hamming_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    # Most documents are singleton clusters and can be left out of the lookup table.
    duplicates = materialize(
        distinct.join(roots, "fingerprint", "left").filter(
            "rows > 1 OR root IS NOT NULL"
        )
    )
    keyed = duplicates.withColumn("class_key", F.coalesce("root", "fingerprint"))
    clusters = keyed.groupBy("class_key").agg(
        F.min("first_id").alias("component_id"), F.sum("rows").alias("class_size")
    )
    cluster_lookup = materialize(
        join_summary(keyed.select("fingerprint", "class_key"), clusters, ["class_key"])
    )
    singleton_defaults = {
        "class_key": F.col("fingerprint"),
        "component_id": F.col("doc_id"),
        "class_size": F.lit(1),
    }
    joined = join_materialized(fingerprints, cluster_lookup, ["fingerprint"])
    return joined.withColumns(
        {
            name: F.coalesce(name, default)
            for name, default in singleton_defaults.items()
        }
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep one unchanged row per cluster, chosen by smallest id (nulls last) and then smallest text digest.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    keys = {"doc_id": F.col(id_col), "text_digest": text_digest(text_col)}
    clusters = find_near_duplicates(docs, id_col, text_col, shingle_words, max_distance)
    members = materialize(
        clusters.filter("class_size > 1").groupBy("class_key", *keys).count()
    )
    sort_key = F.struct(F.isnull("doc_id"), *keys)
    representatives = materialize(
        members.groupBy("class_key").agg(F.min(sort_key).alias("first"))
    )
    joined = join_materialized(members, representatives, ["class_key"])
    duplicates = materialize(
        joined.withColumn("stays", sort_key == F.col("first")).filter(
            "NOT stays OR count > 1"
        )
    )
    unique_docs = annotate_documents(docs, keys, duplicates.select(*keys), "anti")
    tied_keys = duplicates.filter("stays").select(*keys)
    if tied_keys.isEmpty():
        return unique_docs
    deduped = (
        annotate_documents(docs, keys, tied_keys, "semi")
        .groupBy(*keys.values())
        .agg(F.first(F.struct("*")).alias("_row"))
    )
    return unique_docs.union(deduped.select("_row.*"))


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int = 2,
    bucket_limit: int = 32,
) -> DataFrame:
    """Return edges (a, b) that connect any two distinct `fingerprint` values within `max_distance` bits.

    Buckets with more than `bucket_limit` fingerprints are excluded from the index, which caps the candidates per
    probe. Connectivity is preserved: their members still probe the other buckets, and are matched with each
    other by a meet-in-the-middle search.
    """
    bounds = [64 * index // segments for index in range(segments + 1)]
    radius, remainder = divmod(max_distance, segments)
    # If the first `remainder` + 1 segments each differ by more than `radius` bits, another must differ by fewer.
    balls = [
        _hamming_ball_masks(range(bounds[i], bounds[i + 1]), radius - (i > remainder))
        for i in range(segments)
    ]
    masks = _long_array_sql(
        [2 ** bounds[index + 1] - 2 ** bounds[index] for index in range(segments)]
    )
    segmented = fingerprints.selectExpr(
        "fingerprint", f"posexplode({masks}) AS (segment, mask)"
    )
    entries = segmented.selectExpr(
        "fingerprint", "segment", "fingerprint & mask AS bucket"
    )
    bucket_sizes = entries.groupBy("segment", "bucket").count()
    hot_buckets = materialize(bucket_sizes.filter(F.col("count") > bucket_limit))
    entries = join_summary(entries, hot_buckets, ["segment", "bucket"]).withColumn(
        "crowded", F.isnotnull("count")
    )

    flipped = entries.withColumn(
        "flip",
        F.expr(f"explode(array({', '.join(map(_long_array_sql, balls))})[segment])"),
    )
    # When both buckets are indexed, only the higher one needs to probe the lower.
    probes = flipped.filter("crowded OR (bucket ^ flip) <= bucket")
    probes = probes.selectExpr(
        "fingerprint AS a", "segment", "bucket ^ flip AS bucket", "flip"
    )
    hash_index = entries.filter("NOT crowded").selectExpr(
        "fingerprint AS b", "segment", "bucket"
    )
    candidates = join_summary(probes, hash_index, ["segment", "bucket"], "inner")
    verified = candidates.filter(
        f"bit_count(a ^ b) <= {max_distance} AND (flip != 0 OR a > b)"
    ).select("a", "b")
    return verified.union(
        _link_overlapping_balls(
            entries.filter("crowded").select("fingerprint").distinct(), max_distance
        )
    )


def _link_overlapping_balls(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints whose Hamming balls of half `max_distance` overlap.

    Each fingerprint expands to one ball regardless of how many neighbours it has, so no window partition is
    larger than a ball. Each fingerprint is linked to the smallest one in the partition that is guaranteed to be
    within `max_distance` of all the others.
    """
    flip_masks = _long_array_sql(
        _hamming_ball_masks(range(64), (max_distance + 1) // 2)
    )
    ball_points = fingerprints.selectExpr(
        "fingerprint AS a", f"explode({flip_masks}) AS flip"
    )
    representative = f"min(if(bit_count(flip) <= {max_distance // 2}, a, NULL)) OVER (PARTITION BY a ^ flip)"
    return ball_points.selectExpr("a", f"{representative} AS b").filter("a != b")


def _hamming_ball_masks(bits: range, radius: int) -> list[int]:
    """Return all XOR masks that flip at most `radius` of the given bits."""
    return [
        sum(2**bit for bit in subset)
        for count in range(radius + 1)
        for subset in combinations(bits, count)
    ]


def _long_array_sql(patterns: list[int]) -> str:
    """Build a SQL array of signed longs from 64-bit patterns."""
    signed = (
        f"{pattern - 2**64 if pattern >= 2**63 else pattern}L" for pattern in patterns
    )
    return f"array({', '.join(signed)})"
