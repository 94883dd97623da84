"""Exact top-k inner product search with block-max pruning.

Each vector component is treated as a term weight. The index splits the rows into small blocks and stores each
term's maximum and minimum weight per block, so a query can bound every score in a block without scanning it.
Blocks are scored in descending order of their upper bounds until the bound falls below the k-th best score.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName, as_column
from tallyloom.llm.blocks import TopKCollector, deserialize_segment, serialize_segment
from tallyloom.scratch import materialize
from tallyloom.session import get_shuffle_partitions

# A task searches one tile at a time. A tile pairs roughly this many index segments with one batch of queries.
SEGMENTS_PER_TILE = 8


def quantize(vector: ColumnOrName, scale: int = 1024) -> Column:
    """Map each component to floor(scale * x). Return null if the vector is null or has a null or non-finite value."""
    doubles = as_column(vector).cast("array<double>")
    all_finite = F.forall(doubles, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def build_index(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    block_rows: int = 32,
    segment_rows: int = 5000,
) -> DataFrame:
    """Index integer vectors, without a shuffle, into a materialized table of segments of up to `segment_rows` rows.

    Rows with a null id, vector or component are dropped. Duplicate rows are indexed once per occurrence.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["vector"])
            for dim in dims.unique().to_pylist():
                same_dim_rows = batch.filter(pc.equal(dims, dim))
                for offset in range(0, len(same_dim_rows), segment_rows):
                    chunk = same_dim_rows.slice(offset, segment_rows)
                    weights = (
                        chunk["vector"].flatten().to_numpy().reshape(len(chunk), dim)
                    )
                    yield pa.record_batch(
                        {
                            "segment": [
                                serialize_segment(
                                    chunk["id"].to_numpy(), weights, block_rows
                                )
                            ]
                        }
                    )

    segments = _filter_valid_vectors(df, id_col, vector_col).mapInArrow(
        build_segments, "segment binary"
    )
    return materialize(
        segments.withColumn("segment_id", F.monotonically_increasing_id())
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    skip_own_id: bool = True,
    batch_queries: int = 2048,
) -> DataFrame:
    """Return up to `k` best matches per query by inner product, as (query_id, rank, vec_id, score).

    Ties go to the smaller id. Shorter or empty vectors are zero-padded, and scores that overflow 64 bits are
    clamped to the long range. Queries with a null id, vector or component return no rows. If several queries share
    an id, the smallest vector is used. Work is split into bounded tiles, so the index and queries can be any size.
    """
    unique_queries = materialize(
        _filter_valid_vectors(queries, id_col, vector_col)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    n_segments = index.count()
    n_index_buckets = max(
        1,
        math.ceil(n_segments / SEGMENTS_PER_TILE),
        min(n_segments, get_shuffle_partitions(index.sparkSession)),
    )
    n_batches = max(1, math.ceil(unique_queries.count() / batch_queries))

    def hash_to_bucket(key: str, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    def search_tile(segments: pa.Table, query_batch: pa.Table) -> pa.Table:
        collector = TopKCollector(
            query_batch["id"].to_numpy(),
            query_batch["vector"].combine_chunks(),
            k,
            skip_own_id,
        )
        for segment in segments["segment"]:
            collector.search(deserialize_segment(segment.as_py()))
        return collector.table()

    index_tiles = index.select(
        "segment",
        hash_to_bucket("segment_id", n_index_buckets).alias("lane"),
        explode_buckets(n_batches).alias("batch"),
    )
    query_tiles = unique_queries.select(
        "*",
        explode_buckets(n_index_buckets).alias("lane"),
        hash_to_bucket("id", n_batches).alias("batch"),
    )
    tiles = index_tiles.groupBy("lane", "batch").cogroup(
        query_tiles.groupBy("lane", "batch")
    )
    hits = tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<long>").alias("vector"),
    )
    return vectors.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
