"""Split texts into overlapping fragments so that identical byte windows can be shuffled to the same task.

A window's anchor (minimizer) is the minimum hash of its fixed-length substrings, so identical windows share an
anchor. A fragment is a run of consecutive windows with the same anchor, and is not much larger than one window.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyloom.llm.bwt import min_over_equal_substrings, concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NO_OWNER = np.iinfo(np.int64).max

# Number of windows hashed per batch, chosen to keep the working set in the CPU cache.
_STRIDE = 2**15


class AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor, as parallel arrays of start offset, window count, anchor and text row."""

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    row: np.ndarray


@dataclass(frozen=True)
class Fragmenter:
    """Splits texts into fragments and finds duplicate windows of `length` bytes."""

    length: int

    @property
    def anchor_bytes(self) -> int:
        return (self.length + 1) // 2

    @property
    def width(self) -> int:
        """Bytes spanned by all windows containing one anchor occurrence, rounded up to whole 64-bit words."""
        return -(-(2 * self.length - self.anchor_bytes) // 8) * 8

    @property
    def record(self) -> np.dtype:
        """The fragment dtype: zero-padded bytes, source location, and a partition key (`lot`) shared by equal windows."""
        content = [("bytes", "u1", self.width), ("windows", "<i2")]
        origin = [("chunk", "<i8"), ("owner", "<i8"), ("start", "<u4")]
        return np.dtype([*content, ("crowded", "?"), *origin, ("lot", "<u4")])

    def runs(self, data: np.ndarray, offsets: np.ndarray) -> AnchorRuns:
        """Return the anchor runs covering every window of the texts in `data`, which are delimited by `offsets`."""
        changes = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        prev_anchor = None
        for batch_start in range(0, len(data) - self.length + 1, _STRIDE):
            batch_anchors = self._anchors(
                data[batch_start : batch_start + _STRIDE + self.length - 1]
            )
            batch_changes = np.flatnonzero(
                np.append(
                    batch_anchors[0] != prev_anchor,
                    batch_anchors[1:] != batch_anchors[:-1],
                )
            )
            changes.append(batch_changes + batch_start)
            anchors.append(batch_anchors[batch_changes])
            prev_anchor = batch_anchors[-1]
        changes = np.concatenate(changes)
        anchors = np.concatenate(anchors)
        ends = np.maximum(offsets[:-1], offsets[1:] - self.length + 1)
        boundaries = np.sort(
            np.concatenate([changes, offsets[:-1], ends]), kind="stable"
        )
        starts, counts = boundaries[:-1], np.diff(boundaries)
        rows = np.searchsorted(offsets[:-1], starts, "right") - 1
        max_windows = self.width - self.length + 1
        fragment_counts = np.where(starts < ends[rows], -(-counts // max_windows), 0)
        window_offsets = concat_ranges(0, fragment_counts) * max_windows
        starts, counts, rows = (
            values.repeat(fragment_counts) for values in (starts, counts, rows)
        )
        anchors = _mix_hash(anchors[np.searchsorted(changes, starts, "right") - 1])
        return AnchorRuns(
            starts + window_offsets,
            np.minimum(counts - window_offsets, max_windows),
            anchors,
            rows,
        )

    def cut(
        self,
        data: np.ndarray,
        runs: AnchorRuns,
        chunk_id: int,
        owners: np.ndarray,
        is_hot: np.ndarray,
    ) -> np.ndarray:
        """Build a fragment per run. Start offsets leave a gap after each text, so ranges of two texts are never adjacent."""
        fragments = np.empty(len(runs.start), self.record)
        padded = np.append(data, np.zeros(self.width, np.uint8))
        fragments["bytes"] = sliding_window_view(padded, self.width)[
            runs.start
        ] * self._used(runs.windows)
        origin = {
            "chunk": chunk_id,
            "owner": owners[runs.row],
            "start": runs.start + runs.row,
        }
        for name, values in {
            "windows": runs.windows,
            "crowded": is_hot,
            "lot": runs.anchor,
            **origin,
        }.items():
            fragments[name] = values
        return fragments

    def fold(self, fragments: np.ndarray) -> np.ndarray:
        """Return a mask of fragments that exactly duplicate one with a lower owner ID and need no further matching."""
        key_size = self.width + self.record["windows"].itemsize
        contents = (
            fragments.view(np.uint8)
            .reshape(-1, self.record.itemsize)[:, :key_size]
            .copy()
        )
        keys = pa.Array.from_buffers(
            pa.binary(key_size), len(fragments), [None, pa.py_buffer(contents)]
        )
        encoded = keys.dictionary_encode()
        codes = encoded.indices.to_numpy()
        min_owners = np.full(len(encoded.dictionary), _NO_OWNER)
        np.minimum.at(min_owners, codes, fragments["owner"].copy())
        return fragments["owner"] > min_owners[codes]

    def content_hashes(self, fragments: np.ndarray) -> np.ndarray:
        """Hash the bytes of each fragment."""
        hashes = np.zeros(len(fragments), np.uint64)
        for word in fragments["bytes"].copy().view("<u8").T:
            hashes = _mix_hash(hashes ^ word)
        return hashes

    def single_windows(self, fragments: np.ndarray) -> np.ndarray:
        """Explode the fragments into one fragment per window."""
        counts = fragments["windows"].astype(np.int64)
        indices = np.arange(len(fragments)).repeat(counts)
        window_offsets = concat_ranges(0, counts)
        exploded = fragments.take(indices)
        exploded["bytes"][:, : self.length] = sliding_window_view(
            fragments["bytes"], self.length, 1
        )[indices, window_offsets]
        exploded["bytes"][:, self.length :] = 0
        exploded["start"], exploded["windows"], exploded["crowded"] = (
            exploded["start"] + window_offsets,
            1,
            False,
        )
        exploded["lot"] = self.content_hashes(exploded)
        return exploded

    def repeated(self, fragments: np.ndarray) -> np.ndarray:
        """Return the ranges covered by windows that also occur under a lower owner ID, as [chunks, starts, stops]."""
        byte_mask = self._used(fragments["windows"])
        is_window = np.arange(self.width) < fragments["windows"][:, None]
        owners = np.where(is_window, fragments["owner"][:, None], _NO_OWNER)[byte_mask]
        is_duplicate = np.zeros(byte_mask.shape, bool)
        is_duplicate[byte_mask] = (
            min_over_equal_substrings(
                fragments["bytes"][byte_mask], owners, self.length
            )
            < owners
        )
        indices, boundaries = np.nonzero(
            np.diff(is_duplicate & is_window, prepend=False, append=False)
        )
        matched = fragments.take(indices[::2])
        return np.array(
            [
                matched["chunk"],
                matched["start"] + boundaries[::2],
                matched["start"] + boundaries[1::2] + self.length - 1,
            ]
        )

    def extents(self, fragments: np.ndarray) -> np.ndarray:
        """Return the full byte range of each fragment, as [chunks, starts, stops]."""
        starts = fragments["start"].astype(np.int64)
        return np.array(
            [
                fragments["chunk"],
                starts,
                starts + fragments["windows"] + self.length - 1,
            ]
        )

    def _used(self, window_counts: np.ndarray) -> np.ndarray:
        return (
            np.arange(self.width, dtype=np.int16)
            < (window_counts + self.length - 1).astype(np.int16)[:, None]
        )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute the anchor of each window in `data`."""
        n_substrings = len(data) - self.anchor_bytes + 1
        step = min(8, self.anchor_bytes)
        words = sliding_window_view(np.append(data, np.zeros(7, np.uint8)), 8).view(
            "<u8"
        )[:, 0]
        words = words & np.uint64(256**step - 1)
        hashes = np.zeros(n_substrings, np.uint64)
        for offset in (
            *range(0, self.anchor_bytes - step, step),
            self.anchor_bytes - step,
        ):
            hashes = _mix_hash(hashes ^ words[offset : offset + n_substrings])
        covered = 1
        hashes_per_window = self.length - self.anchor_bytes + 1
        while covered < hashes_per_window:
            step = min(covered, hashes_per_window - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed
