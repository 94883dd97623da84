"""Exact substring deduplication with suffix arrays: remove long strings that also occur in an earlier document.

No corpus-wide suffix array is built. Equal strings share an anchor (see `fragments`), so suffixes are
partitioned by anchor into buckets of bounded size, and each bucket is searched using its own Burrows-Wheeler
transform (see `bwt`). Hashes are only used for partitioning; duplicates are confirmed by comparing bytes.

1. Rows are stored as compressed chunks.
2. Anchors are counted. Text whose anchor occurs only once cannot be a duplicate and is pruned.
3. The remaining fragments are shuffled to their buckets, and deduplicated before and after the shuffle.
4. Each bucket finds the windows that also occur under a smaller id and sends their ranges back to the chunks.
   An anchor whose remaining fragments all share one id has no such window, so those fragments are not sorted.

To handle skew, fragments of a hot anchor are partitioned by content instead, then deduplicated and repartitioned
by individual window. This way, neither a passage found in every document nor a phrase found in many different
contexts overloads a bucket.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.functions.columns import quoted
from tallyloom.llm.fragments import Fragmenter, AnchorRuns
from tallyloom.llm.parcels import PARCEL_SCHEMA, Parcels
from tallyloom.llm.rows import apply_text_udf
from tallyloom.scratch import materialize

# Chunks and buckets exchange three message types: (chunk, anchor key, count), (chunk, start, stop), and fragments.
_COUNTS, _RANGES = (Parcels(kind, np.dtype((np.int64, 3))) for kind in (1, 2))

# Approximate number of fragments per Burrows-Wheeler transform.
_SORT_BATCH_SIZE = 2048


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = 50,
    chunk_bytes: int = 6 * 2**20,
    crowd: int = 16_384,
) -> DataFrame:
    """Add `removed`, the merged duplicate (start, stop) ranges in UTF-8 bytes, and `kept`, the other bytes in order.

    A byte is removed if it lies in a substring of `min_length` bytes that also occurs in the input text of a row
    with a smaller integer id. Substrings never span documents. Rows with equal ids are not deduplicated against
    each other, null ids sort last, and null text is treated as empty. All rows and columns are preserved.

    `chunk_bytes` is the amount of text a task holds at a time, plus at most one longer document. `crowd` is the
    count above which an anchor is treated as a hot key. Neither affects the result.
    """
    keyed = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("owner"),
        F.struct("*")
        .withField(quoted(text_col), F.col(text_col).cast("string"))
        .alias("row"),
    )
    packed = keyed.mapInArrow(
        lambda batches: _serialize_chunks(batches, text_col, chunk_bytes),
        "text_bytes bigint, rows binary",
    )
    chunks = materialize(packed.withColumn("address", F.monotonically_increasing_id()))
    num_buckets = max(
        1, math.ceil((chunks.agg(F.sum("text_bytes")).first()[0] or 0) / chunk_bytes)
    )
    steps = _DeduplicationSteps(Fragmenter(min_length), text_col, num_buckets, crowd)

    repeated_anchors = _apply_per_bucket(
        chunks.mapInArrow(steps.count_anchors, PARCEL_SCHEMA), steps.total_anchors
    )
    first_pass = _apply_per_bucket(
        _apply_per_chunk(chunks, repeated_anchors, steps.deal, PARCEL_SCHEMA),
        steps.search,
    )
    ranges = _apply_per_bucket(first_pass, steps.search)

    added_fields = StructType.fromDDL(
        "removed array<struct<start bigint, stop bigint>>, kept binary"
    )
    trimmed = _apply_per_chunk(
        chunks, ranges, steps.trim, StructType([keyed.schema["row"], *added_fields])
    )
    input_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_fields.names
    ]
    return trimmed.select(*input_cols, *added_fields.names)


def deduplicate_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = 50,
) -> DataFrame:
    """Remove duplicate substrings from each text, dropping any partial UTF-8 characters. Null text stays null."""
    nested = docs.select(
        F.struct("*").alias("doc"),
        F.col(id_col).alias("doc_id"),
        F.col(text_col).alias("text"),
    )
    stripped = nested.withColumn(
        "doc", F.col("doc").withField(quoted(text_col), F.lit(""))
    )
    text = F.when(
        F.isnotnull("text"),
        apply_text_udf(lambda data: data.decode(errors="ignore"), "kept", "string"),
    )
    trimmed = remove_repeats(stripped, min_length=min_length).withColumn("text", text)
    return trimmed.select(
        F.col("doc").withField(quoted(text_col), F.col("text")).alias("doc")
    ).select("doc.*")


@dataclass(frozen=True)
class _DeduplicationSteps:
    """Per-chunk and per-bucket processing steps that run on executors."""

    fragmenter: Fragmenter
    text_col: str
    buckets: int
    crowd: int

    def count_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the anchors in each chunk and route the partial counts to their buckets."""
        for batch in batches:
            for chunk_id, payload in zip(
                batch["address"].to_pylist(), batch["rows"], strict=True
            ):
                runs = self.fragmenter.runs(
                    *_flatten_texts(_deserialize_chunk(payload), self.text_col)
                )
                keys, counts = np.unique(self._keys(runs.anchor), return_counts=True)
                partial_counts = np.column_stack(
                    [np.full(len(keys), chunk_id), keys, counts]
                )
                yield from _COUNTS.pack(keys >> 32, partial_counts).to_batches()

    def total_anchors(self, messages: pa.Table) -> pa.Table:
        """Sum the partial counts and send each chunk the totals for its anchors that occur more than once."""
        chunk_ids, keys, counts = _COUNTS.unpack(messages).T
        anchor_indices = np.unique(keys, return_inverse=True)[1]
        totals = np.bincount(anchor_indices, counts).astype(np.int64)[anchor_indices]
        repeated_anchors = np.column_stack([chunk_ids, keys, totals])[totals > 1]
        return _COUNTS.pack(repeated_anchors[:, 0], repeated_anchors)

    def deal(self, chunk: pa.Table, messages: pa.Table) -> pa.Table:
        """Partition a chunk's fragments with repeated anchors into buckets."""
        _, repeated_keys, totals = _COUNTS.unpack(messages).T
        chunk_id = chunk["address"][0].as_py()
        rows = _deserialize_chunk(chunk["rows"][0])
        data, offsets = _flatten_texts(rows, self.text_col)
        runs = self.fragmenter.runs(data, offsets)
        indices = (
            pc.index_in(self._keys(runs.anchor), pa.array(repeated_keys))
            .fill_null(-1)
            .to_numpy()
        )
        runs, is_hot = (
            AnchorRuns(*(values[indices >= 0] for values in runs)),
            totals[indices[indices >= 0]] > self.crowd,
        )
        fragments = self.fragmenter.cut(
            data, runs, chunk_id, rows["owner"].to_numpy(), is_hot
        )
        runs.anchor[is_hot] = self.fragmenter.content_hashes(fragments.compress(is_hot))
        is_duplicate = self.fragmenter.fold(fragments)
        fragment_messages = self._fragments_to(
            runs.anchor[~is_duplicate], fragments.compress(~is_duplicate)
        )
        # Ranges found by local deduplication only need to return to this chunk, so any bucket can forward them.
        duplicate_ranges = _merge_ranges(
            self.fragmenter.extents(fragments.compress(is_duplicate))
        )
        relay_buckets = np.full(
            duplicate_ranges.shape[1], (chunk_id + (chunk_id >> 33)) % self.buckets
        )
        return pa.concat_tables(
            [fragment_messages, _RANGES.pack(relay_buckets, duplicate_ranges.T)]
        )

    def search(self, messages: pa.Table) -> pa.Table:
        """Route duplicate ranges to their chunks, and the windows of hot anchors to a second search pass."""
        fragments = self._fragment_parcels.unpack(messages)
        is_duplicate = self.fragmenter.fold(fragments)
        duplicate_ranges = [
            _RANGES.unpack(messages).T,
            self.fragmenter.extents(fragments.compress(is_duplicate)),
        ]
        forwarded = []

        hot_indices = np.flatnonzero(fragments["crowded"] & ~is_duplicate)
        for start in range(0, len(hot_indices), 8 * _SORT_BATCH_SIZE):
            windows = self.fragmenter.single_windows(
                fragments.take(hot_indices[start : start + 8 * _SORT_BATCH_SIZE])
            )
            forwarded.append(
                self._fragments_to(self.fragmenter.content_hashes(windows), windows)
            )

        candidates = np.flatnonzero(~fragments["crowded"] & ~is_duplicate)
        candidates = candidates[
            _find_shared_fragments(
                fragments["lot"][candidates], fragments["owner"][candidates]
            )
        ]
        group_keys = fragments["lot"][candidates]
        for batch_indices in np.split(
            candidates, np.searchsorted(group_keys, group_keys[::_SORT_BATCH_SIZE])
        ):
            if len(batch_indices):
                duplicate_ranges.append(
                    self.fragmenter.repeated(fragments.take(batch_indices))
                )
        ranges = _merge_ranges(np.hstack(duplicate_ranges))
        return pa.concat_tables([*forwarded, _RANGES.pack(ranges[0], ranges.T)])

    def trim(self, chunk: pa.Table, messages: pa.Table) -> pa.Table:
        """Return a chunk's rows with their removed ranges and remaining bytes."""
        rows = _deserialize_chunk(chunk["rows"][0])
        padded_ranges = _merge_ranges(_RANGES.unpack(messages).T)[1:]
        data, offsets = _flatten_texts(rows, self.text_col)
        row_indices = (
            np.searchsorted(
                offsets + np.arange(len(offsets)), padded_ranges[0], "right"
            )
            - 1
        )
        starts, stops = padded_ranges - row_indices
        spans = pa.StructArray.from_arrays(
            [starts - offsets[row_indices], stops - offsets[row_indices]],
            ["start", "stop"],
        )
        span_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))
        run_lengths = np.diff(
            np.column_stack([starts, stops]).ravel(), prepend=0, append=len(data)
        )
        retained = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
        retained_offsets = (
            offsets - np.append(0, np.cumsum(stops - starts))[span_offsets]
        ).astype(np.int32)
        retained = pa.Array.from_buffers(
            pa.binary(),
            len(rows),
            [None, pa.py_buffer(retained_offsets), pa.py_buffer(retained)],
        )
        return pa.table(
            {
                "row": rows["row"],
                "removed": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": retained,
            }
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to keys with the bucket number above the low 32 bits. Colliding anchors just count as repeated."""
        return (hashes % np.uint64(self.buckets << 32)).astype(np.int64)

    def _fragments_to(self, hashes: np.ndarray, fragments: np.ndarray) -> pa.Table:
        return self._fragment_parcels.pack(self._keys(hashes) >> 32, fragments)

    @property
    def _fragment_parcels(self) -> Parcels:
        return Parcels(0, self.fragmenter.record, self.fragmenter.width)


def _apply_per_bucket(
    messages: DataFrame, step: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Group messages by destination bucket and apply `step` to each group."""
    return messages.groupBy("address").applyInArrow(
        lambda bucket_messages: step(bucket_messages), PARCEL_SCHEMA
    )


def _apply_per_chunk(
    chunks: DataFrame,
    messages: DataFrame,
    step: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup each chunk with the messages addressed to it and apply `step`."""
    cogrouped = chunks.groupBy("address").cogroup(messages.groupBy("address"))
    return cogrouped.applyInArrow(
        lambda chunk, chunk_messages: step(chunk, chunk_messages), schema
    )


def _serialize_chunks(
    batches: Iterator[pa.RecordBatch], text_col: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks and serialize each as a compressed Arrow IPC stream."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))
    for batch in batches:
        sizes = (
            pc.binary_length(batch["row"].field(text_col))
            .fill_null(0)
            .to_numpy()
            .astype(np.int64)
        )
        _, starts, counts = np.unique(
            (sizes.cumsum() - sizes) // chunk_bytes,
            return_index=True,
            return_counts=True,
        )
        for start, count, size in zip(
            starts, counts, np.add.reduceat(sizes, starts), strict=True
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch.slice(start, count))
            yield pa.record_batch(
                {"text_bytes": [size], "rows": [sink.getvalue().to_pybytes()]}
            )


def _deserialize_chunk(payload: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload.as_buffer()).read_next_batch()


def _flatten_texts(
    rows: pa.RecordBatch, text_col: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of their boundaries."""
    texts = rows["row"].field(text_col).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _find_shared_fragments(group_keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the indices of fragments whose group has more than one document id, sorted by group key."""
    order = np.argsort(group_keys)
    group_keys = group_keys[order]
    doc_ids = doc_ids[order]
    is_shared = (group_keys[1:] == group_keys[:-1]) & (doc_ids[1:] != doc_ids[:-1])
    return order[np.isin(group_keys, group_keys[1:][is_shared])]


def _merge_ranges(ranges: np.ndarray) -> np.ndarray:
    """Sort and merge overlapping or adjacent ranges per group. The array's rows are groups, starts and stops."""
    group_ids, group_indices = np.unique(ranges[0], return_inverse=True)
    starts, stops = (np.sort(group_indices << 32 | bounds) for bounds in ranges[1:])
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = starts[1:] > stops[:-1]
    starts = starts[is_new_range]
    stops = stops[np.roll(is_new_range, -1)]
    return np.array([group_ids[starts >> 32], starts & 0xFFFFFFFF, stops & 0xFFFFFFFF])
