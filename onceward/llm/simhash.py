"""Detect near-duplicate documents with SimHash and bit-sliced fingerprint comparison.

Fingerprints within Hamming distance ``radius`` differ in at most that many *bands* of bits, so they share a bucket
for some combination of the other bands (Manku, Jain and Das Sarma, 2007). The search is therefore exact.
Fingerprints are deduplicated first, large buckets are tiled, and tasks emit spanning forest edges, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onceward.llm.components import (
    EDGE_SCHEMA,
    UnionFind,
    connected_components,
    with_component_id,
)
from onceward.llm.rows import (
    ROW_KEY_COLUMNS,
    nest_input_columns,
    named,
    unnest_input_columns,
    row_key,
    text_or_empty,
)
from onceward.llm.texts import apply_text_udf, iter_chunks
from onceward.llm.tiles import TileBatch, compare_in_buckets
from onceward.runtime.scratch import materialize, temporary_tables

SEED = 42

_BITS = _LANES = 64
_ALL_LANES_MASK = ~np.uint64(0)
_TARGET_BUCKET_SIZE = 1024
_MAX_TABLES = 64
_COMPARISON_BATCH_SIZE = 1 << 14
_PLANES_BETWEEN_CHECKS = 8
_MAX_BROADCAST_KEYS = 1_000_000


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = 8192,
) -> DataFrame:
    """Return the id, ``fingerprint`` (a signed long) and ``component_id`` of every document.

    Text is split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is set in more than
    half of the shingles' XXH64 hashes. A text shorter than ``shingle_words`` forms a single shingle; null or blank
    text has fingerprint 0 and is matched like any other. Texts are never truncated.
    ``component_id`` is the smallest id reachable through edges of Hamming distance at most ``radius``.

    Each input row, including duplicates, produces one output row, so empty input gives empty output. Rows that
    share an id are separate documents. ``component_id`` is null only if all ids in the group are null. Other
    columns are ignored. ``block_rows`` limits the work per task and does not affect the result.
    """
    fingerprints_df = materialize(
        _fingerprint_documents(docs, shingle_words, id_column, text_column).select(
            "id", "node"
        )
    )
    with temporary_tables() as keep:
        nodes_df = materialize(
            fingerprints_df.groupBy("node").agg(F.min("id").alias("first_id"))
        )
        components_df = keep(
            with_component_id(
                nodes_df, find_near_duplicate_edges(nodes_df, radius, block_rows)
            )
        )
    labeled_df = fingerprints_df.join(components_df, "node").select(
        "id", "node", "component_id"
    )
    return labeled_df.toDF(id_column, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = 8192,
    broadcast_keys: int = _MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group that ``simhash_groups`` finds.

    The row with the smallest id is kept (nulls last). Ties are broken by text hash, then by the other columns.
    If at most ``broadcast_keys`` keys have rows to drop, those keys are broadcast and the remaining texts are not
    shuffled. Otherwise, all texts are shuffled once. Both strategies give the same result.
    """
    nested_df = nest_input_columns(docs, **row_key(id_column, text_column))
    tiebreakers = [
        F.col("doc").getField(name).cast("string")
        for name in docs.columns
        if name != text_column
    ]

    def deduplicate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*ROW_KEY_COLUMNS).agg(
            F.min_by("doc", F.array(*tiebreakers)).alias("doc")
        )

    with temporary_tables() as keep:
        fingerprints_df = _fingerprint_documents(
            docs, shingle_words, id_column, text_column
        )
        duplicates_df = keep(_find_duplicate_keys(fingerprints_df, radius, block_rows))
    num_keys, num_canonical = duplicates_df.agg(
        F.count("*"), F.count_if("wins")
    ).first()
    if num_keys > broadcast_keys:
        return unnest_input_columns(
            deduplicate_by_key(nested_df).join(
                duplicates_df.where(~F.col("wins")), ROW_KEY_COLUMNS, "left_anti"
            )
        )
    deduped_df = nested_df.join(
        F.broadcast(duplicates_df), ROW_KEY_COLUMNS, "left_anti"
    )
    if num_canonical:
        deduped_df = deduped_df.unionByName(
            deduplicate_by_key(
                nested_df.join(
                    F.broadcast(duplicates_df.where("wins")),
                    ROW_KEY_COLUMNS,
                    "left_semi",
                )
            )
        )
    return unnest_input_columns(deduped_df)


def find_near_duplicate_edges(
    nodes_df: DataFrame, radius: int, block_rows: int
) -> DataFrame:
    """Return edges over the distinct ``node`` fingerprints with the same components as all pairs within ``radius``."""
    if not 0 <= radius < _BITS:
        raise ValueError(f"radius must be from 0 to {_BITS - 1}")
    masks = (
        np.array(build_band_masks(nodes_df.count(), radius), np.uint64)
        .view(np.int64)
        .tolist()
    )
    buckets = [
        F.xxhash64(F.lit(table), F.col("node").bitwiseAND(F.lit(mask)))
        for table, mask in enumerate(masks)
    ]
    bucketed_df = nodes_df.select("node", F.explode(F.array(*buckets)).alias("bucket"))
    return compare_in_buckets(
        bucketed_df, partial(_find_tile_edges, radius=radius), EDGE_SCHEMA, block_rows
    )


def build_band_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Build bit masks so that any pair within ``radius`` matches under at least one. Larger inputs get wider masks."""
    num_bands = radius + 1
    while (
        num_fingerprints >> (_BITS * (num_bands - radius) // num_bands)
        > _TARGET_BUCKET_SIZE
    ):
        if comb(num_bands + 1, radius) > _MAX_TABLES:
            break
        num_bands += 1
    band_masks = [
        sum(1 << bit for bit in range(band, _BITS, num_bands))
        for band in range(num_bands)
    ]
    return [sum(selected) for selected in combinations(band_masks, num_bands - radius)]


def iter_near_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i, j`` with ``starts[i] <= j < stops[i]`` and Hamming distance within ``radius``.

    Fingerprints are transposed into bit planes: word ``planes[bit, block]`` holds that bit for 64 fingerprints, one
    per *lane*. Each word operation therefore updates 64 distances at once.
    """
    bits = _to_bit_matrix(
        np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    ).T.copy()
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    block_counts = np.where(
        starts < stops, (stops - 1) // _LANES - starts // _LANES + 1, 0
    )
    end_offsets = np.cumsum(block_counts)
    for batch_start in range(0, end_offsets[-1], _COMPARISON_BATCH_SIZE):
        comparison_ids = np.arange(
            batch_start, min(batch_start + _COMPARISON_BATCH_SIZE, end_offsets[-1])
        )
        query = end_offsets.searchsorted(comparison_ids, "right")
        block = (
            starts[query] // _LANES
            + comparison_ids
            - (end_offsets - block_counts)[query]
        )
        active_lanes = _lane_mask_from(
            starts[query] - block * _LANES
        ) & ~_lane_mask_from(stops[query] - block * _LANES)
        query, block, active_lanes = _filter_within_radius(
            planes, bits, query, block, active_lanes, radius
        )
        match_indices, lane = np.nonzero(_to_bit_matrix(active_lanes))
        yield query[match_indices], block[match_indices] * _LANES + lane


def _find_duplicate_keys(
    fingerprints_df: DataFrame, radius: int, block_rows: int
) -> DataFrame:
    """Return the row keys that have rows to drop. ``wins`` marks a group's canonical key, which keeps one row."""
    sort_key = F.struct(F.col("id").isNull().alias("nameless"), "id", *ROW_KEY_COLUMNS)
    key_counts_df = materialize(
        fingerprints_df.groupBy("node", "id", *ROW_KEY_COLUMNS).count()
    )
    nodes_df = materialize(
        key_counts_df.groupBy("node").agg(F.min(sort_key).alias("claim"))
    )
    labeled_df = nodes_df.join(
        connected_components(find_near_duplicate_edges(nodes_df, radius, block_rows)),
        "node",
        "left",
    )
    canonical_df = labeled_df.groupBy(F.coalesce("component", "node")).agg(
        F.min("claim").alias("claim")
    )
    canonical_keys_df = canonical_df.select("claim.*").select(
        *ROW_KEY_COLUMNS, F.lit(True).alias("wins")
    )
    flagged_df = key_counts_df.join(canonical_keys_df, ROW_KEY_COLUMNS, "left").fillna(
        False, ["wins"]
    )
    return flagged_df.where(~F.col("wins") | (F.col("count") > 1)).select(
        *ROW_KEY_COLUMNS, "wins"
    )


def _filter_within_radius(
    planes: np.ndarray,
    bits: np.ndarray,
    query: np.ndarray,
    block: np.ndarray,
    active_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query/block pairs with at least one lane within ``radius``, and the masks of those lanes."""
    # These words hold one binary counter per lane, initialized to overflow when the distance exceeds the radius.
    counter_bits = max(radius.bit_length(), 1)
    initial_count = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(query), _ALL_LANES_MASK if initial_count >> i & 1 else 0, np.uint64)
        for i in range(counter_bits)
    ]
    for bit in range(0, _BITS, 2):
        diff_a, diff_b = (
            planes[plane][block] ^ (bits[plane][query] * _ALL_LANES_MASK)
            for plane in (bit, bit + 1)
        )
        # A carry-save adder adds two planes to the lowest counter bit and propagates a single carry.
        partial_sum = diff_a ^ diff_b
        carry, counters[0] = (diff_a & diff_b) | (counters[0] & partial_sum), counters[
            0
        ] ^ partial_sum
        for i in range(1, counter_bits):
            carry, counters[i] = counters[i] & carry, counters[i] ^ carry
        active_lanes = active_lanes & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            remaining = np.flatnonzero(active_lanes)
            query, block, active_lanes, *counters = (
                column[remaining] for column in (query, block, active_lanes, *counters)
            )
            if not len(remaining):
                break
    return query, block, active_lanes


def _find_tile_edges(tiles: TileBatch, radius: int) -> pa.RecordBatch:
    fingerprints = tiles.rows["node"].to_numpy()
    union_find = UnionFind(len(fingerprints))
    for left, right in iter_near_pairs(fingerprints, tiles.first, tiles.stop, radius):
        union_find.link(left, right)
    roots = fingerprints[union_find.roots]
    return pa.record_batch(
        {
            "node": fingerprints[roots != fingerprints],
            "other": roots[roots != fingerprints],
        }
    )


def _lane_mask_from(lane: np.ndarray) -> np.ndarray:
    return np.where(
        lane < _LANES,
        _ALL_LANES_MASK << lane.clip(0, _LANES - 1).astype(np.uint64),
        np.uint64(0),
    )


def _to_bit_matrix(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, _BITS
    )


def _fingerprint_documents(
    docs: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    fingerprint = apply_text_udf(
        partial(_compute_simhash, shingle_words=shingle_words),
        text_or_empty(text_column),
        "long",
    )
    return nest_input_columns(
        docs, id=named(id_column), node=fingerprint, **row_key(id_column, text_column)
    ).drop("doc")


def _compute_simhash(data: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(data, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)),
            np.uint64,
        )
        bit_counts += _to_bit_matrix(hashes).sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def _iter_shingles(data: bytes, size: int) -> Iterator[Iterator[tuple[bytes, ...]]]:
    """Yield the word shingles of a text, one chunk at a time."""
    words, has_full_shingle = [], False
    for chunk in iter_chunks(data):
        words += chunk.lower().split()
        if len(words) >= size:
            yield zip(*(words[offset:] for offset in range(size)))
            words, has_full_shingle = words[len(words) - size + 1 :], True
    if words and not has_full_shingle:
        yield iter([tuple(words)])
