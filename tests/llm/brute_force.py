"""Brute-force reference implementations of the corpus queries."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import xxhash

from tallyloom.sources.tables import table_path

WHITESPACE_TOKEN_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
WORD_TOKEN_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(table_path(data_dir, name))
    return list(
        zip(*(arrow_table[column].to_pylist() for column in columns), strict=True)
    )


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def top_k(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        dot_products = (
            (sum(x * y for x, y in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in rows
        )
        scored = sorted(
            (-max(-(2**63), min(dot, 2**63 - 1)), vec_id)
            for dot, vec_id in dot_products
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results


def exact_nearest_neighbors(rows: list[tuple]) -> list[tuple]:
    quantized_rows = [
        (vec_id, tuple(math.floor(1024 * x) for x in vector))
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    return top_k(
        quantized_rows, sorted({row for row in quantized_rows if row[0] % 100 == 0}), 10
    )


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: all(int(octet) <= 255 for octet in m[0].split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 12 <= len(_extract_digits(m)) <= 19
        and passes_luhn(_extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: 9 <= len(_extract_digits(m)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def find_rule_spans(rules: dict, text: str | None) -> list[str]:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return [span for _, _, span in sorted(matches)]


def span_report(rules: dict, docs: list[tuple]) -> list[tuple]:
    doc_spans = [(doc_id, find_rule_spans(rules, text)) for doc_id, text in docs]
    return [
        (
            doc_id,
            *(sum(span.startswith(kind) for span in spans) for kind in rules),
            sha256(",".join(spans)),
        )
        for doc_id, spans in doc_spans
    ]


def simhash(text: str | None) -> int:
    words = WHITESPACE_TOKEN_PATTERN.findall(ascii_lower(text))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        2**bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(2**bit)) > len(hashes)
    )


def components(nodes: set[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    neighbors = defaultdict(set)
    component_by_node = {}
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = root
                stack += neighbors[node]
    return component_by_node


def hamming_components(fingerprints: set[int], distance: int) -> dict[int, int]:
    return components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) % 2**64).bit_count() <= distance
        ],
    )


def near_duplicate_clusters(docs: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    roots = hamming_components({fp for _, fp in fingerprints}, 2)
    doc_ids_by_root = defaultdict(list)
    for doc_id, fp in fingerprints:
        doc_ids_by_root[roots[fp]] += [doc_id] * (doc_id is not None)
    return [
        (doc_id, f"{fp:016x}", min(doc_ids_by_root[roots[fp]], default=None))
        for doc_id, fp in fingerprints
    ]


def source_targets(sizes: Counter) -> dict[str | None, float]:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)
    }, {}
    while True:
        uncapped = [source for source in sources if source not in targets]
        budget = Fraction(3, 2) * sizes.total() - sum(targets.values())
        shares = {
            source: budget * weights[source] / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return {
                source: float(target) for source, target in (targets | shares).items()
            }
        targets |= newly_capped


def contamination_report(
    docs: list[tuple], items: list[tuple], window: int = 10
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := WORD_TOKEN_PATTERN.findall(ascii_lower(text)):
            for i in range(max(1, len(words) - window + 1)):
                item_ids_by_ngram[tuple(words[i : i + window])].add(item_id)
    report = []
    for doc_id, text in docs:
        words = WORD_TOKEN_PATTERN.findall(ascii_lower(text))
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for i in range(len(words) - length + 1):
                if (ngram := tuple(words[i : i + length])) in item_ids_by_ngram:
                    hit_positions.update(range(i, i + length))
                    item_ids |= item_ids_by_ngram[ngram] - {None}
        report.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(item_ids),
                sha256(",".join(sorted(map(str, item_ids)))),
                bool(hit_positions),
            )
        )
    return report


def remove_repeated_substrings(docs: list[tuple], min_length: int) -> list[tuple]:
    """Return (doc_id, removed byte ranges, retained bytes) for each document."""
    encoded_docs = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    first_doc_by_substring = {}
    for doc_key, text in sorted(encoded_docs):
        for i in range(len(text) - min_length + 1):
            first_doc_by_substring.setdefault(text[i : i + min_length], doc_key)
    report = []
    for (doc_id, _), (doc_key, text) in zip(docs, encoded_docs, strict=True):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if first_doc_by_substring[text[i : i + min_length]] < doc_key:
                removal_mask[i : i + min_length] = b"x" * min_length
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        report.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                retained_bytes,
            )
        )
    return report


def repeated_substring_report(docs: list[tuple]) -> list[tuple]:
    report = []
    for doc_id, spans, retained_bytes in remove_repeated_substrings(docs, 50):
        num_removed = sum(stop - start for start, stop in spans)
        report.append(
            (
                doc_id,
                len(retained_bytes) + num_removed,
                num_removed,
                len(spans),
                sha256(retained_bytes),
            )
        )
    return report
