"""Queries that run each corpus operator on a full table in a data directory and return a compact per-row report.

The directory contains `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text) and `embeddings` (vec_id, embedding).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import (
    decontamination,
    mixing,
    pii,
    quality,
    search,
    secret_scan,
    sharding,
    simhash,
    toxicity,
)
from tallyloom.llm.pii_examples import generate_training_examples
from tallyloom.llm.rows import text_bytes
from tallyloom.llm.spans import Rule
from tallyloom.llm.substrings import remove_repeats
from tallyloom.operators.joins import join_summary
from tallyloom.scratch import materialize
from tallyloom.sources.tables import table_path

SHARDS = 40
TOXIC_SCORE = 0.5


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a corpus table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, which no model trains on. False for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read (doc_id, label) from one column of `labels`, excluding the holdout set."""
    return (
        read(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def default_source_targets(sizes: DataFrame) -> DataFrame:
    """Allocate 150% of the total word count across sources with cyclic weights 5, 2, 1 and at most two repeats."""
    return mixing.compute_source_targets(
        sizes, mixing.cyclic_weights(sizes, (5, 2, 1)), total_share=1.5, max_repeats=2
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 100, find the top 10 other vectors by quantised inner product."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", search.quantize("embedding").alias("vector")
    )
    return search.search(
        search.build_index(vectors), vectors.filter("vec_id % 100 = 0"), k=10
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score and whether it passes."""
    features = quality.extract_corpus_features(read(spark, data_dir, "documents"))
    model = quality.fit(features, training_labels(spark, data_dir, "quality"))
    return _predict_labels(quality.score(features, model), quality.PASS_SCORE)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a digest of the rule matches, plus all detected spans."""
    detections = pii.find_personal_data(
        read(spark, data_dir, "documents"), pii.fit(generate_training_examples(spark))
    )
    return _span_report(detections, pii.RULES, pii.KINDS)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint in hex and the smallest id in its connected component.

    Documents are connected when their fingerprints are within Hamming distance 2.
    """
    clusters = simhash.find_near_duplicates(read(spark, data_dir, "documents"))
    return clusters.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's size, its source's size and target, and how many words it contributes to the mix."""
    sizes = mixing.compute_document_sizes(read(spark, data_dir, "documents"))
    targets = default_source_targets(sizes)
    copy_counts = (
        mixing.sample_documents(sizes, targets, SHARDS)
        .groupBy("source", "doc_key")
        .count()
    )
    report = join_summary(
        join_summary(sizes, targets, ["source"]), copy_counts, ["source", "doc_key"]
    )
    return report.selectExpr(
        "doc_id", "size", "source_size", "target", "size * coalesce(count, 0) AS taken"
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: counts and a digest of the rule matches, plus all detected spans."""
    candidates = materialize(
        secret_scan.scan_candidates(read(spark, data_dir, "documents")).select(
            "doc_id", "spans"
        )
    )
    detections = secret_scan.select(
        candidates, secret_scan.compute_fdr_thresholds(candidates)
    )
    return _span_report(detections, secret_scan.RULES, secret_scan.KINDS)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot, co-locating identical texts and roughly balancing shards by bytes."""
    doc_metadata = read(spark, data_dir, "documents").select(
        "doc_id",
        sharding.document_size("text").alias("size"),
        F.crc32(text_bytes("text")).alias("text_crc32"),
        sharding.text_group_key("text").alias("group"),
    )
    assignments = sharding.assign_slots(
        sharding.assign_shards(
            materialize(doc_metadata), "group", "size", shards=SHARDS
        ),
        ["doc_id"],
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and whether it is classified as toxic."""
    docs = read(spark, data_dir, "documents")
    return _predict_labels(
        toxicity.score(
            docs, toxicity.fit(docs, training_labels(spark, data_dir, "toxic"))
        ),
        TOXIC_SCORE,
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items they match."""
    contamination = decontamination.find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "aggregate(passages, 0L, (total, p) -> total + p.stop - p.start) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(passages) > 0 AS contaminated",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50-byte substrings of an earlier one, and a digest of the rest."""
    deduplicated = remove_repeats(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn(
        "n_bytes", F.length(text_bytes("text")).cast("long")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _predict_labels(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _span_report(
    detections: DataFrame, rules: Sequence[Rule], kinds: Sequence[str]
) -> DataFrame:
    def serialize_spans(spans: str) -> str:
        sort_key = f"struct(s.start, array_position(array{tuple(kinds)}, s.kind), s.stop, s.kind)"
        sorted_spans = f"sort_array(transform({spans}, s -> {sort_key}))"
        return f"array_join(transform({sorted_spans}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')"

    counts = (
        f"bigint(size(filter(spans, s -> s.by_rule AND s.kind = '{r.kind}'))) AS n_{r.kind}"
        for r in rules
    )
    digest = (
        f"sha2({serialize_spans('filter(spans, s -> s.by_rule)')}, 256) AS base_sha256"
    )
    return detections.selectExpr(
        "doc_id", *counts, digest, f"{serialize_spans('spans')} AS spans"
    )
