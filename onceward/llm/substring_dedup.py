"""Remove every long byte substring that occurs more than once in a corpus, using sharded suffix arrays.

A *window* is a substring of the minimum length. Its *anchor* is its minimizer: the smallest hash among its shorter,
fixed-width substrings. Identical windows have the same anchor, and adjacent windows usually share one. A *segment*
is the byte range covered by consecutive windows with the same anchor. Segments are partitioned by anchor, which
colocates all occurrences of a window in one shard, and each shard's suffix array finds the duplicate windows.

Only hashes are shuffled until the repeated anchors are known. Segments are deduplicated by anchor and 64-bit
digest, so each enters the suffix array once, with its count. If an anchor is skewed, with too many distinct
segments for one shard (e.g. at the edge of boilerplate), its segments are split again using wider anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onceward.llm.rows import (
    ROW_KEY_COLUMNS,
    nested_text_or_empty,
    nest_input_columns,
    unnest_input_columns,
    row_key,
)
from onceward.llm.spans import (
    SPANS_SCHEMA,
    replace_spans,
    merge_spans,
    spans_or_empty,
    span,
)
from onceward.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from onceward.llm.texts import TEXT_CHUNK_BYTES
from onceward.runtime.scratch import materialize, temporary_tables
from onceward.runtime.sizing import slice_count

_SEGMENT_KEYS = ["anchor", "digest"]
_SEGMENT_COLUMNS = ["start", "size", "anchor", "digest", "sightings"]
_PASSTHROUGH_COLUMNS = [*ROW_KEY_COLUMNS, "copies"]
# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Add ``removed``, the merged byte spans of duplicate substrings, and ``kept``, the remaining bytes.

    A substring of ``min_bytes`` UTF-8 bytes is a duplicate if it also starts at another position in any text.
    All occurrences are removed, including overlapping ones, and matches never cross text boundaries. Removal may
    split a multibyte character, so ``kept`` is binary; use ``make_valid_utf8`` to convert it to text. Each task
    sorts about ``shard_bytes`` at a time, which does not affect the result.

    Each input row produces one output row, so empty input gives empty output. Null text is treated as empty, and
    texts are never truncated. Ids may be null or duplicated; repeated rows count as duplicates of each other.
    Other columns pass through, unless they share a name with an output column.
    """
    if min_bytes < 1 or shard_bytes < 1:
        raise ValueError("min_bytes and shard_bytes must be positive")
    nested_df = nest_input_columns(docs, **row_key(id_column, text_column))
    data = nested_text_or_empty(text_column).cast("binary")
    widths = sorted({max(min_bytes // 4, 1), min_bytes - min_bytes // 16, min_bytes})
    texts_df = nested_df.select(
        *ROW_KEY_COLUMNS, data.alias("data"), F.lit(1).cast("long").alias("copies")
    )
    with_spans_df = nested_df.join(
        _find_duplicate_spans(texts_df, widths, shard_bytes), ROW_KEY_COLUMNS, "left"
    )
    duplicate_spans = spans_or_empty(F.col("runs"))
    return unnest_input_columns(
        with_spans_df,
        removed=duplicate_spans,
        kept=replace_spans(data, duplicate_spans),
    )


def _find_duplicate_spans(
    texts_df: DataFrame, widths: Sequence[int], shard_bytes: int
) -> DataFrame:
    """Return the row key and duplicate spans (``runs``) of each text that contains a duplicate window.

    ``texts_df`` has the row key, ``data`` and ``copies``. ``widths`` lists the remaining anchor widths to try.
    The last equals the window length, where each anchor identifies a single window and cannot be skewed.
    """
    length = widths[-1]
    with temporary_tables() as keep:
        candidates_df = _find_candidate_segments(texts_df, length, widths[0])
        segments_df = materialize(_deduplicate_segments(texts_df, candidates_df))
        anchor_sizes_df = segments_df.groupBy("anchor").agg(F.sum("size").alias("load"))
        skewed_anchors_df = materialize(
            anchor_sizes_df.where(
                (F.col("load") > shard_bytes) & F.lit(len(widths) > 1)
            )
        )
        duplicates_df = _search_shards(
            segments_df.join(skewed_anchors_df, "anchor", "left_anti"),
            length,
            shard_bytes,
        )
        if not skewed_anchors_df.isEmpty():
            skewed_df = segments_df.join(
                skewed_anchors_df, "anchor", "left_semi"
            ).select(*_SEGMENT_KEYS, "data", "copies")
            skewed_df = materialize(
                skewed_df.toDF(*ROW_KEY_COLUMNS, "data", "copies").repartition(
                    slice_count(segments_df), *ROW_KEY_COLUMNS
                )
            )
            duplicates_df = duplicates_df.union(
                _find_duplicate_spans(skewed_df, widths[1:], shard_bytes)
            )

        matches_df = candidates_df.join(duplicates_df, _SEGMENT_KEYS).select(
            *ROW_KEY_COLUMNS, "start", F.explode("runs").alias("run")
        )
        absolute_span = span(
            *(
                (F.col("start") + F.col("run")[field]).cast("int")
                for field in ("start", "end")
            )
        )
        spans_df = matches_df.groupBy(*ROW_KEY_COLUMNS).agg(
            F.collect_set(absolute_span).alias("runs")
        )
        return keep(
            spans_df.select(*ROW_KEY_COLUMNS, merge_spans(F.col("runs")).alias("runs"))
        )


def _find_candidate_segments(texts_df: DataFrame, length: int, width: int) -> DataFrame:
    """Locate the segments whose anchor occurs more than once. Only these can contain a duplicate window."""
    schema = ", ".join(
        f"{name} long" for name in [*_PASSTHROUGH_COLUMNS, *_SEGMENT_COLUMNS]
    )
    with temporary_tables() as keep:
        segments_df = materialize(
            texts_df.mapInArrow(
                partial(_segment_batches, length=length, width=width), schema
            )
        )
        anchor_counts_df = segments_df.groupBy("anchor").agg(
            F.sum(F.col("sightings") * F.col("copies")).alias("times")
        )
        return keep(
            segments_df.drop("sightings").join(
                materialize(anchor_counts_df.where("times > 1")), "anchor", "left_semi"
            )
        )


def _deduplicate_segments(texts_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return one row per distinct segment, with its bytes and occurrence count."""
    distinct_df = candidates_df.groupBy(*_SEGMENT_KEYS).agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct(*ROW_KEY_COLUMNS, "start", "size")).alias("first"),
    )
    segments_by_text_df = distinct_df.groupBy(
        *(F.col("first")[name].alias(name) for name in ROW_KEY_COLUMNS)
    ).agg(
        F.collect_list(
            F.struct(*_SEGMENT_KEYS, "copies", "first.start", "first.size")
        ).alias("wanted")
    )
    with_bytes = F.transform(
        "wanted",
        lambda segment: segment.withField(
            "data", F.substring("data", segment["start"] + 1, segment["size"])
        ),
    )
    sources_df = texts_df.select(*ROW_KEY_COLUMNS, "data").dropDuplicates(
        ROW_KEY_COLUMNS
    )
    return (
        sources_df.join(segments_by_text_df, ROW_KEY_COLUMNS)
        .select(F.inline(with_bytes))
        .drop("start")
    )


def _search_shards(segments_df: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    num_shards = (segments_df.agg(F.sum("size")).first()[0] or 0) // shard_bytes + 1
    sharded_df = segments_df.withColumn(
        "shard", F.pmod(F.xxhash64("anchor"), F.lit(num_shards)).cast("int")
    )
    grouped = sharded_df.repartitionById(
        min(num_shards, slice_count(segments_df)), "shard"
    ).groupBy("shard")
    return grouped.applyInArrow(
        lambda shard: _search_shard(shard, length),
        f"anchor long, digest long, runs {SPANS_SCHEMA}",
    )


def _search_shard(shard: pa.Table, length: int) -> pa.Table:
    """Return the byte spans covered by consecutive duplicate windows in each segment of a shard."""
    sizes = shard["size"].to_numpy() + 1
    segment_ends = np.cumsum(sizes)
    anchors = shard["anchor"].to_numpy()
    has_copies = shard["copies"].to_numpy() > 1
    is_full_window = (
        np.repeat(segment_ends, sizes) - np.arange(segment_ends[-1]) > length
    )
    is_duplicate = is_full_window & np.repeat(has_copies, sizes)
    # Skip anchors whose segments all have multiple copies: their windows are already marked as duplicates.
    needs_search = np.isin(anchors, anchors[~has_copies])
    if needs_search.any():
        positions = np.flatnonzero(np.repeat(needs_search, sizes))
        text = _concat_segments(shard.filter(needs_search))
        predecessors, lcp = compute_permuted_lcp(text, build_suffix_array(text))
        is_match = is_full_window[positions] & (lcp >= length)
        is_duplicate[positions[is_match]] = is_duplicate[
            positions[predecessors[is_match]]
        ] = True

    starts, stops = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    segment_ids = segment_ends.searchsorted(starts, "right")
    segment_starts = (segment_ends - sizes)[segment_ids]
    bounds = [
        pa.array(bound - segment_starts, pa.int32())
        for bound in (starts, stops - 1 + length)
    ]
    distinct_ids, offsets = np.unique(segment_ids, return_index=True)
    spans = pa.ListArray.from_arrays(
        np.r_[offsets, len(segment_ids)],
        pa.StructArray.from_arrays(bounds, ["start", "end"]),
    )
    return shard.select(_SEGMENT_KEYS).take(distinct_ids).append_column("runs", spans)


def _concat_segments(segments: pa.Table) -> np.ndarray:
    """Concatenate segments for ``build_suffix_array``, ending each with a sentinel that no byte maps to."""
    text = (
        np.frombuffer(b" ".join([*segments["data"].to_pylist(), b""]), np.uint8).astype(
            np.int16
        )
        + _FIRST_BYTE
    )
    text[np.cumsum(segments["size"].to_numpy() + 1) - 1] = _SEPARATOR
    text[-1] = _END
    return text


def _segment_batches(
    batches: Iterator[pa.RecordBatch], length: int, width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, parts = [], []
        for row_index, text in enumerate(batch["data"]):
            data = text.as_py()
            for start in range(0, len(data) - length + 1, TEXT_CHUNK_BYTES):
                row_indices.append(row_index)
                parts.append(
                    _segment_text(
                        data[start : start + TEXT_CHUNK_BYTES + length - 1],
                        start,
                        length,
                        width,
                    )
                )
        if parts:
            passthrough = batch.select(_PASSTHROUGH_COLUMNS).take(
                np.repeat(row_indices, [part.shape[1] for part in parts])
            )
            yield pa.record_batch(
                [*passthrough.columns, *np.hstack(parts)],
                [*_PASSTHROUGH_COLUMNS, *_SEGMENT_COLUMNS],
            )


def _segment_text(data: bytes, base_offset: int, length: int, width: int) -> np.ndarray:
    """Segment ``data`` and return an array with one row per ``_SEGMENT_COLUMNS`` field and one column per segment."""
    hashes_per_window = length - width + 1
    hashes = _rolling_reduce(
        np.frombuffer(data, np.uint8) * _HASH_MULTIPLIER, width, _combine_hashes
    )
    anchors = _rolling_reduce(hashes, hashes_per_window, np.minimum)
    bounds = [
        0,
        *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist(),
        len(anchors),
    ]
    # Periodic text can keep the same anchor indefinitely, so split long runs to limit segment size.
    splits = [
        split
        for start, stop in zip(bounds, bounds[1:])
        for split in range(start, stop, hashes_per_window)
    ] + bounds[-1:]
    digests = [
        xxhash.xxh3_64_intdigest(data[start : stop + length - 1])
        for start, stop in zip(splits, splits[1:])
    ]

    first = np.array(splits[:-1])
    last = np.array(splits[1:]) - 1
    windows = sliding_window_view(hashes, hashes_per_window)
    anchor_repeats = first + windows[first].argmin(
        axis=1
    ) != last + hashes_per_window - 1 - windows[last, ::-1].argmin(axis=1)
    fields = [
        base_offset + first,
        last - first + length,
        anchors[first],
        np.array(digests, np.uint64),
        anchor_repeats + 1,
    ]
    return np.stack(fields, dtype=np.int64, casting="unsafe")


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, in O(log ``width``) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ (left >> np.uint64(29))) * _HASH_MULTIPLIER + right
