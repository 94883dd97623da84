"""Batch small records to reduce shuffle row count. A parcel holds the records one task sends to one destination."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# `size` is the uncompressed length of `content`, or 0 if the content is not compressed.
PARCEL_SCHEMA = "address bigint, kind tinyint, size bigint, content binary"

# Below this average parcel size (e.g. with many destinations), compression costs more than it saves.
MIN_COMPRESSED_BYTES = 400


class Parcels(NamedTuple):
    """Serializer for one `kind` of parcel, whose records hold `text_bytes` bytes of text followed by numeric fields."""

    kind: int
    record: np.dtype
    text_bytes: int = 0

    def pack(self, destinations: np.ndarray, records: np.ndarray) -> pa.Table:
        """Group records by destination and serialize each group into a parcel."""
        order = np.argsort(destinations, kind="stable")
        record_size = self.record.itemsize
        content = records.take(order, 0).ravel().view(np.uint8)
        group_starts = np.flatnonzero(np.diff(destinations[order], prepend=-1))
        offsets = np.append(group_starts, len(order)) * record_size
        if len(content) > MIN_COMPRESSED_BYTES * len(group_starts):
            sizes = np.diff(offsets)
            payloads = [
                self._compress(part) for part in np.split(content, offsets[1:-1])
            ]
        else:
            buffers = [
                None,
                pa.py_buffer(offsets.astype(np.int32)),
                pa.py_buffer(content),
            ]
            sizes = np.zeros_like(group_starts)
            payloads = pa.Array.from_buffers(pa.binary(), len(group_starts), buffers)
        kinds = np.full(len(group_starts), self.kind, np.int8)
        return pa.table(
            {
                "address": destinations[order[group_starts]],
                "kind": kinds,
                "size": sizes,
                "content": payloads,
            }
        )

    def unpack(self, parcels: pa.Table) -> np.ndarray:
        """Deserialize the records from all parcels of this kind."""
        matching = parcels.filter(pc.equal(parcels["kind"], self.kind))
        payloads_with_sizes = zip(
            matching["content"].to_pylist(), matching["size"].to_pylist(), strict=True
        )
        return np.frombuffer(
            b"".join(
                self._expand(part, size) if size else part
                for part, size in payloads_with_sizes
            ),
            self.record,
        )

    def _compress(self, content: np.ndarray) -> bytes:
        """Compress with zstd. Numeric bytes are grouped by significance (byte shuffle), which compresses far better."""
        texts, numbers = np.hsplit(
            content.reshape(-1, self.record.itemsize), [self.text_bytes]
        )
        return b"".join(
            pa.compress(part.tobytes(), "zstd", asbytes=True)
            for part in (texts, numbers.T)
            if part.size
        )

    def _expand(self, content: bytes, size: int) -> bytes:
        n_records = size // self.record.itemsize
        decompressed = np.frombuffer(pa.decompress(content, size, "zstd"), np.uint8)
        texts = decompressed[: n_records * self.text_bytes]
        numbers = decompressed[n_records * self.text_bytes :]
        return np.hstack(
            [texts.reshape(n_records, -1), numbers.reshape(-1, n_records).T]
        ).tobytes()
