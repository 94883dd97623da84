"""Helpers for deriving narrow tables from documents and joining the results back to the documents."""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyloom.functions.columns import ColumnOrName, as_column
from tallyloom.operators.joins import join_summary, join_null_safe

# Maximum row count for broadcasting a lookup table, which corresponds to tens of megabytes.
BROADCAST_ROWS = 500_000


def text_bytes(text: ColumnOrName) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(as_column(text).cast("binary"), F.lit(b""))


def text_digest(text: ColumnOrName) -> Column:
    """Return the text's 32-byte SHA-256 digest for use as a join key. Null and empty text share a digest."""
    return F.unhex(F.sha2(text_bytes(text), 256))


def apply_text_udf(
    func: Callable[[bytes], object], text: ColumnOrName, return_type: str
) -> Column:
    """Apply `func` to the UTF-8 bytes of each full text using an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], arrow_type)

    # Marked nondeterministic only to stop the optimizer from duplicating the call in every filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(text_bytes(text))


def join_materialized(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a narrow, materialized lookup table to `df`, which may contain many duplicates. The join is null-safe.

    A small table is broadcast to avoid shuffling `df`. A larger one uses a shuffle join that salts hot keys.
    Hot keys are found by counting, because duplicates compress too well for data size to reveal the skew.
    """
    if lookup.count() <= BROADCAST_ROWS:
        return join_null_safe(df, F.broadcast(lookup), keys, how)
    return join_summary(df, lookup, keys, how, always_count=True)


def join_documents(
    docs: DataFrame,
    keys: Mapping[str, Column],
    annotations: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join materialized `annotations` to the documents, nesting each in a `document` struct to avoid name collisions.

    `keys` maps each join key column of `annotations` to an expression over `docs`.
    """
    packed = docs.select(
        F.struct("*").alias("document"),
        *(key.alias(name) for name, key in keys.items()),
    )
    return join_materialized(packed, annotations, list(keys), how)


def annotate_documents(
    docs: DataFrame,
    keys: Mapping[str, Column],
    annotations: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Like `join_documents`, but return the document columns followed by the non-key columns of `annotations`."""
    annotation_cols = [name for name in annotations.columns if name not in keys]
    doc_cols = [
        F.col("document")[name].alias(name)
        for name in docs.columns
        if name.lower() not in annotation_cols
    ]
    return join_documents(docs, keys, annotations, how).select(
        *doc_cols, *annotation_cols
    )


def clean_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one (doc_id, label) per document, dropping nulls, values other than 0 and 1, and conflicting labels."""
    valid_labels = labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    label_bounds = valid_labels.groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label"), F.max("label").alias("highest")
    )
    return label_bounds.where("label = highest").drop("highest")


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows for model fitting, selected and ordered by hash so the result is deterministic."""
    return df.orderBy(F.xxhash64(*df.columns)).limit(max_rows)
