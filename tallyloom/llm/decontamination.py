"""Benchmark decontamination: detect benchmark passages in training documents using winnowing fingerprints.

Each sliding window of words is fingerprinted by its minimum k-gram hash. Identical windows have the same
fingerprint, so any shared passage at least one window long shares a fingerprint. Document windows whose
fingerprint appears in the benchmark become candidates. These are joined to the benchmark windows on both
fingerprint and words, which makes the result exact, and the matches are merged into passages.
"""

import string
import zlib
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.rows import (
    annotate_documents,
    join_materialized,
    apply_text_udf,
    text_digest,
)
from tallyloom.llm.spans import merge_ranges
from tallyloom.operators.joins import join_summary
from tallyloom.scratch import materialize

# Maximum size of the fingerprint prefilter bitmap, in bits (32 MB). A saturated bitmap does not affect
# correctness; it only lets more candidate windows into the join.
MAX_SCREEN_BITS = 2**28

_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(128, 256)}
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_TYPE = "array<struct<fingerprint bigint, words binary, start int, stop int>>"
_WINDOW_KEY = ["fingerprint", "words"]


def split_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


def winnow(word_hashes: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Return the minimum k-gram hash (k = `gram`) of each window of `window` words, as a non-negative long."""
    gram = min(gram, window)
    n_grams, n_windows = (
        max(0, len(word_hashes) - length + 1) for length in (gram, window)
    )
    hashes = np.zeros(n_grams, np.uint64)
    for offset in range(gram):
        hashes = (hashes ^ word_hashes[offset : offset + n_grams]) * _HASH_MULTIPLIER
    min_hashes = hashes[:n_windows]
    for offset in range(1, window - gram + 1):
        min_hashes = np.minimum(min_hashes, hashes[offset : offset + n_windows])
    return (min_hashes >> np.uint64(16)).view(np.int64)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 10,
    gram: int = 6,
) -> DataFrame:
    """Report each row's overlap with `benchmark` (item_id, text) as (doc_id, text_digest, n_words, passages, item_ids).

    `passages` holds the maximal (start, stop) ranges covered by matching windows, as zero-based word offsets. An
    item shorter than `window` words forms a single window, and an item with no words has none. `item_ids` is
    sorted and distinct; an item with a null ID contributes passages but is not listed. Null texts have no words,
    and duplicate rows are preserved. Each distinct text is matched only once.
    """
    item_windows = _build_item_windows(benchmark, window, gram)
    benchmark_windows = _deduplicate_windows(item_windows)
    scanned = _scan_candidate_windows(docs, id_col, text_col, benchmark_windows, gram)
    passages = F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("passages")
    matches = (
        _match_windows(scanned, benchmark_windows)
        .groupBy("text_digest")
        .agg(passages, F.collect_set("item_set").alias("item_sets"))
    )
    merged = materialize(
        matches.withColumn("passages", F.expr(merge_ranges("passages")))
    )

    item_set_members = materialize(
        join_summary(item_windows, benchmark_windows, _WINDOW_KEY)
        .select("item_set", "item_id")
        .distinct()
    )
    matched_sets = merged.select(
        "text_digest", F.explode("item_sets").alias("item_set")
    )
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    matched_items = (
        join_materialized(matched_sets, item_set_members, ["item_set"])
        .groupBy("text_digest")
        .agg(item_ids)
    )
    contamination = materialize(
        merged.drop("item_sets").join(matched_items, "text_digest")
    )
    report = join_materialized(scanned.drop("windows"), contamination, ["text_digest"])
    return report.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("passages", "item_ids")}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 10,
    gram: int = 6,
) -> DataFrame:
    """Drop rows that share a window with any benchmark item. Other rows, including null and empty texts, are unchanged."""
    benchmark_windows = _deduplicate_windows(
        _build_item_windows(benchmark, window, gram)
    )
    contaminated = materialize(
        _match_windows(
            _scan_candidate_windows(docs, id_col, text_col, benchmark_windows, gram),
            benchmark_windows,
        )
        .select("text_digest")
        .distinct()
    )
    return annotate_documents(
        docs, {"text_digest": text_digest(text_col)}, contaminated, "anti"
    )


def _build_item_windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Materialize (fingerprint, words, length, item_id) for each distinct window of each benchmark item."""
    windows = apply_text_udf(
        lambda text: _all_windows(text, window, gram), "text", _WINDOWS_TYPE
    )
    items = benchmark.select("item_id", windows.alias("windows")).select(
        "item_id", F.inline("windows")
    )
    return materialize(
        items.selectExpr(*_WINDOW_KEY, "stop - start AS length", "item_id").distinct()
    )


def _deduplicate_windows(item_windows: DataFrame) -> DataFrame:
    """Materialize the distinct windows, each with `item_set`: a 128-bit hash of the items that contain it.

    A match on a template shared by thousands of items then yields one row, and its windows all have the same hash.
    """
    hash_halves = (
        F.bit_xor(F.xxhash64(F.lit(half), "item_id")).alias(half)
        for half in ("high", "low")
    )
    return materialize(
        item_windows.groupBy(*_WINDOW_KEY, "length").agg(
            F.struct(*hash_halves).alias("item_set")
        )
    )


def _scan_candidate_windows(
    docs: DataFrame, id_col: str, text_col: str, benchmark_windows: DataFrame, gram: int
) -> DataFrame:
    """Materialize (doc_id, text_digest, n_words, windows) for every row, keeping windows that pass the prefilter."""
    prefiltered = apply_text_udf(
        _build_prefilter(benchmark_windows, gram),
        text_col,
        f"struct<n_words bigint, windows {_WINDOWS_TYPE}>",
    )
    keyed = docs.select(
        F.col(id_col).alias("doc_id"),
        text_digest(text_col).alias("text_digest"),
        prefiltered.alias("s"),
    )
    return materialize(keyed.select("doc_id", "text_digest", "s.*"))


def _match_windows(scanned: DataFrame, benchmark_windows: DataFrame) -> DataFrame:
    """Return one row per occurrence of a benchmark window in each distinct text."""
    candidates = scanned.filter("size(windows) > 0").dropDuplicates(["text_digest"])
    return join_materialized(
        candidates.select("text_digest", F.inline("windows")),
        benchmark_windows,
        _WINDOW_KEY,
        "inner",
    )


def _build_prefilter(
    benchmark_windows: DataFrame, gram: int
) -> Callable[[bytes], tuple[int, list[tuple]]]:
    """Build a function that returns a text's word count and the windows whose fingerprint may be in the benchmark."""
    counts_by_length = dict(benchmark_windows.groupBy("length").count().collect())
    n_bits = min(MAX_SCREEN_BITS, 4096 << sum(counts_by_length.values()).bit_length())
    bit_index = F.col("fingerprint") % n_bits
    bitmap_words = (
        benchmark_windows.groupBy(F.shiftright(bit_index, 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    broadcast_bitmap = benchmark_windows.sparkSession.sparkContext.broadcast(bitmap)

    def find_candidate_windows(text: bytes) -> tuple[int, list[tuple]]:
        words = split_words(text)
        hashes, candidates = _hash_words(words), []
        for length in counts_by_length:
            fingerprints = winnow(hashes, length, gram)
            is_candidate = (
                broadcast_bitmap.value[(fingerprints & (n_bits - 1)) >> 6]
                >> (fingerprints & 63)
                & 1
            )
            candidates += _windows_at(
                np.flatnonzero(is_candidate).tolist(), words, fingerprints, length
            )
        return len(words), candidates

    return find_candidate_windows


def _all_windows(text: bytes, window: int, gram: int) -> list[tuple]:
    words = split_words(text)
    length = max(1, min(window, len(words)))
    fingerprints = winnow(_hash_words(words), length, gram)
    return _windows_at(range(len(fingerprints)), words, fingerprints, length)


def _windows_at(
    starts: Iterable[int], words: list[bytes], fingerprints: np.ndarray, length: int
) -> list[tuple]:
    return [
        (
            int(fingerprints[start]),
            b" ".join(words[start : start + length]),
            start,
            start + length,
        )
        for start in starts
    ]


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
