"""Build a sharded training corpus from raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes the session, the output of the previous stage, and the data directory, which contains
`documents`, `labels` and `benchmark`. Each result is materialized in the checkpoint directory, so losing an
executor recomputes at most part of one stage. Extra columns are preserved, and empty input gives empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import decontamination, mixing, quality, sharding, simhash
from tallyloom.llm.queries import SHARDS, read, default_source_targets, training_labels
from tallyloom.scratch import materialize
from tallyloom.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank ones."""
    return quality.filter_by_quality(docs, training_labels(spark, sf_dir, "quality"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates, choosing the document with the lowest id."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark, or contain an entire shorter benchmark item."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, in shuffled order, so that every source (including null) meets its target."""
    sizes_df = mixing.compute_document_sizes(docs)
    return mixing.assemble_mixture(
        docs,
        mixing.sample_documents(sizes_df, default_source_targets(sizes_df), SHARDS),
    ).select("document.*")


def pack_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a `shard` column, balancing shards by byte size and assigning identical texts to the same shard."""
    return sharding.assign_shards(
        docs,
        sharding.text_group_key("text"),
        sharding.document_size("text"),
        shards=SHARDS,
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", pack_shards),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in the data directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, mix and shard a corpus."
    )
    parser.add_argument("data", help="the folder that holds the input tables")
    parser.add_argument("output", help="a new folder for the shards")
    arguments = parser.parse_args()
    corpus = run_pipeline(build_session("corpus-pipeline"), arguments.data)
    # Sharding co-locates copies of a document, so randomize the order to avoid training on them consecutively.
    sharding.write_shards(corpus, arguments.output, order_by=[F.rand(0)])
