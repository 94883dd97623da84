"""Mix data sources according to target weights, using only DataFrame operations.

Each source's documents are concatenated in a seeded order and repeated until the source reaches its target. This
stream is split into blocks of equal word count, and a binary tree allocates each source's exact block quota across
shards. Each shard receives a contiguous range of the source's permuted blocks and is shuffled locally.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.hypergeometric import split_quotas
from tallyloom.llm.positions import (
    hash_range_bucket,
    range_join_runs,
    exclusive_prefix_sum,
)
from tallyloom.llm.rows import join_documents
from tallyloom.operators.joins import join_summary
from tallyloom.operators.ordering import number_rows
from tallyloom.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"

# A prime larger than any quota, so multiplying by it modulo the quota permutes the block indices.
_PRIME = 2**61 - 1


def compute_document_sizes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Materialize (doc_id, source, doc_key, size) for every row. `size` is the word count, or 0 for a null text."""
    keys = [
        key.alias(name) for name, key in _keys(id_col, text_col, source_col).items()
    ]
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    return materialize(
        docs.select(F.col(id_col).alias("doc_id"), *keys, size.alias("size"))
    )


def cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning `cycle` round-robin to sources sorted by code point, nulls last."""
    numbered = number_rows(
        sizes.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weights = F.lit([float(weight) for weight in cycle])
    return numbered.select(
        "source",
        weights[((F.col("place") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Allocate `total_share` times the total word count by (source, weight), returning (source, source_size, target).

    Each target is capped at `max_repeats` times its source's size, and the excess is redistributed by weight until
    no target exceeds its cap. Null is treated as a regular source. Sources without a positive weight get a target
    of zero, and multiple weights for the same source are summed.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = join_summary(
        totals,
        weights.groupBy("source").agg(F.sum("weight").alias("weight")),
        ["source"],
    )
    sources = materialize(
        weighted.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        remaining_budget = F.sum("source_size") * float(total_share) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(weight * words_per_weight, cap).alias("target"),
            )
        words_per_weight = next_words_per_weight


def sample_documents(
    sizes: DataFrame,
    targets: DataFrame,
    shards: int = 40,
    block_words: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Return (source, doc_key, epoch, shard, shuffle_key) for each sampled copy of a document.

    Documents are never split and are included if their midpoint falls before the target, so each source is within
    half a document of its target. Copy counts within a source differ by at most one. Rows with the same ID, source
    and text count as one document and are sampled together; a source with no words contributes nothing. The
    result depends on the rows and the seed, not on partitioning.
    """
    quotas = targets.filter("target > 0").withColumn(
        "quota", F.ceil(F.col("target") / block_words)
    )
    doc_sizes = sizes.groupBy("source", "doc_key").agg(F.sum("size").alias("size"))
    with_sort_key = doc_sizes.withColumn("turn", F.xxhash64(F.lit(seed), "doc_key"))
    with_offsets = join_summary(
        exclusive_prefix_sum(with_sort_key, F.col("size"), "source", "turn", "offset"),
        quotas,
        ["source"],
        "inner",
    )
    copies = with_offsets.withColumn(
        "epoch", F.expr("explode(sequence(0, int(ceil(target / source_size)) - 1))")
    )
    sampled = copies.withColumn(
        "middle", F.expr("epoch * source_size + offset + size / 2")
    ).filter("middle < target")
    block_index = f"cast(floor(middle / {block_words}) AS decimal(18, 0))"
    permuted = sampled.withColumn(
        "place",
        F.expr(
            f"bigint(pmod({block_index} * {_PRIME} + xxhash64({seed}, source), quota))"
        ),
    )
    projected = permuted.select(
        "source",
        "doc_key",
        "epoch",
        "place",
        F.xxhash64("turn", "epoch").alias("shuffle_key"),
    )
    sharded = range_join_runs(
        projected, materialize(split_quotas(quotas, shards, seed)), "source", "place"
    )
    return sharded.select("source", "doc_key", "epoch", "shard", "shuffle_key")


def assemble_mixture(
    docs: DataFrame,
    sampled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return (document, epoch, shard, shuffle_key) for each sampled copy, where `document` is the full input row.

    Each partition holds contiguous ranges of shards, ordered by `shuffle_key`; there is no global sort.
    """
    copies = join_documents(
        docs, _keys(id_col, text_col, source_col), materialize(sampled)
    ).drop("source", "doc_key")
    repartitioned = copies.repartition(
        "shard", hash_range_bucket(docs.sparkSession, "shuffle_key")
    )
    return repartitioned.sortWithinPartitions("shard", "shuffle_key")


def _keys(id_col: str, text_col: str, source_col: str) -> dict[str, Column]:
    return {
        "source": F.col(source_col).cast("string"),
        "doc_key": F.xxhash64(id_col, text_col),
    }
