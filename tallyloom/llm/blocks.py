"""Block-max index segments and batched top-k search over them. This code runs on the executors."""

import io
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_LONG = np.iinfo(np.int64)

# Integer dot products below this limit are exact as doubles, with headroom for rounding in the estimate itself.
_MAX_EXACT_DOUBLE = 2.0**52


class Segment(NamedTuple):
    """Per-block arrays: row ids, a mask of non-padding rows, the forward index, and max and min term weights."""

    ids: np.ndarray
    filled: np.ndarray
    forward: np.ndarray
    highest: np.ndarray
    lowest: np.ndarray


def serialize_segment(ids: np.ndarray, weights: np.ndarray, block_rows: int) -> bytes:
    """Index equal-length weight vectors in blocks of `block_rows` rows and serialize the segment."""
    order = _order_by_similarity(weights.astype(float), np.argsort(ids), block_rows)
    blocks = np.pad(order, (0, -len(order) % block_rows), "edge").reshape(
        -1, block_rows
    )
    valid_mask = np.arange(blocks.size).reshape(blocks.shape) < len(order)
    forward_index = weights[blocks]
    buffer = io.BytesIO()
    np.savez(
        buffer,
        **Segment(
            ids[blocks],
            valid_mask,
            forward_index,
            forward_index.max(1),
            forward_index.min(1),
        )._asdict()
    )
    return buffer.getvalue()


def deserialize_segment(payload: bytes) -> Segment:
    """Load a segment from the bytes produced by `serialize_segment`."""
    return Segment(**np.load(io.BytesIO(payload)))


class TopKCollector:
    """Collect the top `k` rows for each query in a batch, using the k-th best scores to prune later segments."""

    def __init__(
        self, query_ids: np.ndarray, vectors: pa.ListArray, k: int, skip_own_id: bool
    ) -> None:
        self._query_ids = query_ids
        self._vectors = vectors
        self._k = k
        self._skip_own_id = skip_own_id
        self._kth = np.full(len(query_ids), _LONG.min)
        # Three rows: query index within the batch, matched id, and score.
        self._best = np.empty((3, 0), np.int64)

    def search(self, segment: Segment) -> int:
        """Update the top-k results from a segment and return the number of (query, block) pairs scored."""
        offsets = self._vectors.offsets.to_numpy()
        value_indices = offsets[:-1, None] + np.arange(segment.forward.shape[2])
        query_weights = np.append(self._vectors.values.to_numpy(), 0)[
            np.where(value_indices < offsets[1:, None], value_indices, -1)
        ]
        max_abs_scores = np.abs(query_weights.astype(float)).sum(1) * np.abs(
            segment.forward.astype(float)
        ).max(initial=0)
        fits_double = max_abs_scores < _MAX_EXACT_DOUBLE
        indices_by_dtype = {
            float: np.flatnonzero(fits_double),
            object: np.flatnonzero(~fits_double),
        }
        return sum(
            self._descend(segment, indices, query_weights[indices].astype(dtype))
            for dtype, indices in indices_by_dtype.items()
            if len(indices)
        )

    def table(self) -> pa.Table:
        """Return (query_id, vec_id, score) rows, sorted by descending score within each query."""
        query_indices, ids, scores = self._best
        return pa.table(
            {"query_id": self._query_ids[query_indices], "vec_id": ids, "score": scores}
        )

    def _descend(
        self, segment: Segment, query_indices: np.ndarray, query_weights: np.ndarray
    ) -> int:
        """Score each query's blocks in growing batches, by descending upper bound, until none can reach its top k."""
        upper_bounds = _as_long(
            np.maximum(query_weights, 0) @ segment.highest.T
            + np.minimum(query_weights, 0) @ segment.lowest.T
        )
        block_order = np.argsort(~upper_bounds)
        start = 0
        num_scored = 0
        while True:
            block_batch = block_order[:, start : 4 * start + 4]
            query_rows, batch_positions = np.nonzero(
                np.take_along_axis(upper_bounds, block_batch, 1)
                >= self._kth[query_indices, None]
            )
            if not len(query_rows):
                return num_scored
            blocks = block_batch[query_rows, batch_positions]
            self._admit(
                query_indices[query_rows],
                segment,
                blocks,
                _score_blocks(segment, blocks, query_weights, query_rows),
            )
            start = 4 * start + 4
            num_scored = num_scored + len(blocks)

    def _admit(
        self,
        query_indices: np.ndarray,
        segment: Segment,
        blocks: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        pairs, rows = np.nonzero(
            segment.filled[blocks] & (scores >= self._kth[query_indices, None])
        )
        candidates = np.array(
            [
                query_indices[pairs],
                segment.ids[blocks[pairs], rows],
                scores[pairs, rows],
            ]
        )
        if self._skip_own_id:
            candidates = candidates[:, candidates[1] != self._query_ids[candidates[0]]]
        merged = np.hstack([self._best, candidates])
        merged = merged[:, np.lexsort((merged[1], ~merged[2], merged[0]))]
        ranks = np.arange(merged.shape[1]) - np.searchsorted(merged[0], merged[0])
        self._best, kth_best = (
            merged[:, ranks < self._k],
            merged[:, ranks == self._k - 1],
        )
        self._kth[kth_best[0]] = kth_best[2]


def _score_blocks(
    segment: Segment,
    blocks: np.ndarray,
    query_weights: np.ndarray,
    query_rows: np.ndarray,
) -> np.ndarray:
    """Score the rows of each (query, block) pair, reading each block's forward index once for all its queries."""
    scores = np.empty((len(blocks), segment.ids.shape[1]), query_weights.dtype)
    order = np.argsort(blocks)
    for pairs in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
        scores[pairs] = (
            query_weights[query_rows[pairs]] @ segment.forward[blocks[pairs[0]]].T
        )
    return _as_long(scores)


def _as_long(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(_LONG.min, _LONG.max) if scores.dtype == object else scores
    ).astype(np.int64)


def _order_by_similarity(
    points: np.ndarray, indices: np.ndarray, block_rows: int
) -> np.ndarray:
    """Order `indices` by recursive bisection between two distant pivots, which tightens the block score bounds."""
    if len(indices) <= block_rows:
        return indices
    subset = points[indices]
    pivot_a = subset[((subset - subset[0]) ** 2).sum(1).argmax()]
    pivot_b = subset[((subset - pivot_a) ** 2).sum(1).argmax()]
    sorted_indices = indices[np.argsort(subset @ (pivot_b - pivot_a), kind="stable")]
    halves = np.split(
        sorted_indices, [math.ceil(len(indices) / block_rows / 2) * block_rows]
    )
    return np.concatenate(
        [_order_by_similarity(points, half, block_rows) for half in halves]
    )
