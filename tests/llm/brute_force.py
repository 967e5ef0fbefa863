"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from hashlib import sha256

import numpy as np
import xxhash

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def digest(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def runs(flags: Iterable[int]) -> list[tuple[int, int]]:
    return [match.span() for match in re.finditer(b"\1+", bytes(flags))]


def total_span_length(spans: Iterable[tuple[int, int]]) -> int:
    return sum(end - start for start, end in spans)


def repeats(
    texts: Sequence[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Remove repeated substrings and return the removed spans and remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        removed_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if substring_counts[data[i : i + length]] > 1:
                removed_mask[i : i + length] = b"\1" * length
        results.append(
            (
                runs(removed_mask),
                bytes(
                    byte
                    for byte, is_removed in zip(data, removed_mask)
                    if not is_removed
                ),
            )
        )
    return results


def fingerprint(text: str | None, size: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_ASCII))
    shingles = [
        " ".join(words[i : i + size])
        for i in range(max(len(words) - size + 1, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def min_id_per_component(ids: Sequence, edges: Iterable[tuple[int, int]]) -> list:
    """Return the minimum non-null ID in each index's connected component."""
    components = [{index} for index in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for member in components[right]:
                components[member] = components[left]
    return [
        min(
            (ids[member] for member in component if ids[member] is not None),
            default=None,
        )
        for component in components
    ]


def find_near_fingerprint_pairs(
    fingerprints: Sequence[int], radius: int
) -> list[tuple[int, int]]:
    hashes = np.array(fingerprints, np.uint64)
    within_radius = np.bitwise_count(hashes[:, None] ^ hashes) <= radius
    return [tuple(pair) for pair in np.argwhere(np.triu(within_radius, 1)).tolist()]


def cosine_adjacency_matrix(vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= min_cosine) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def find_secrets_by_pattern(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(matches, key=lambda secret: secret[1])


def peak_entropy(text: str, window: int) -> float:
    return max(
        -sum(
            count / window * math.log2(count / window)
            for count in Counter(text[i : i + window]).values()
        )
        for i in range(len(text) - window + 1)
    )


def benchmark_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_ASCII)
    )


def find_contamination(
    texts: Sequence[str | None], items: Iterable[tuple[object, str | None]], size: int
) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
    """Return the word count, contaminated word spans and matching benchmark item IDs for each text."""
    items_by_ngram: dict[tuple[str, ...], set] = {}
    for item_id, text in items:
        words = benchmark_words(text)
        for i in range(max(len(words) - size + 1, min(len(words), 1))):
            items_by_ngram.setdefault(tuple(words[i : i + size]), set()).add(item_id)
    ngram_sizes = set(map(len, items_by_ngram))
    results = []
    for words in map(benchmark_words, texts):
        hit_mask, matched_ids = bytearray(len(words)), set()
        for ngram_size in ngram_sizes:
            for i in range(len(words) - ngram_size + 1):
                if item_ids := items_by_ngram.get(tuple(words[i : i + ngram_size])):
                    hit_mask[i : i + ngram_size] = b"\1" * ngram_size
                    matched_ids |= item_ids
        results.append(
            (
                len(words),
                runs(hit_mask),
                sorted(str(item_id) for item_id in matched_ids - {None}),
            )
        )
    return results
