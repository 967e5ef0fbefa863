"""Pairwise comparison within buckets of any size.

A large bucket is hash-partitioned into *blocks* of bounded size. Each pair of blocks, including a block with itself,
is a *tile* that any task can process, so each pair of members is compared exactly once. A small bucket is one tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onceward.runtime.scratch import materialize
from onceward.runtime.sizing import slice_count

_TILE_KEYS = ["bucket", "low_block", "high_block"]


class TileBatch(NamedTuple):
    """A batch of complete, contiguous tiles. Row ``i`` must be compared with rows ``first[i]`` to ``stop[i] - 1``."""

    rows: pa.Table
    first: np.ndarray
    stop: np.ndarray


def compare_in_buckets(
    members: DataFrame,
    compare: Callable[[TileBatch], pa.RecordBatch],
    schema: str,
    rows_per_block: int,
) -> DataFrame:
    """Apply ``compare`` to the tiles of ``members``, which must have the bigint columns ``bucket`` and ``node``."""
    bucket_sizes = members.groupBy("bucket").count().where(F.col("count") > 1)
    # Materialize first, because AQE does not split a skewed join that reads directly from an aggregate.
    block_counts = materialize(
        bucket_sizes.select(
            "bucket", F.ceil(F.col("count") / rows_per_block).alias("blocks")
        )
    )
    replicated = members.join(block_counts, "bucket").select(
        *members.columns,
        F.pmod(F.xxhash64("node", "bucket"), "blocks").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("partner"),
    )
    tiled = replicated.withColumns(
        {
            "low_block": F.least("block", "partner"),
            "high_block": F.greatest("block", "partner"),
        }
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            compare(_build_tile_batch(table)) for table in _rebatch_by_tile(batches)
        )

    sorted_tiles = (
        tiled.drop("partner")
        .repartition(slice_count(members), *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "block")
    )
    return sorted_tiles.mapInArrow(compare_partition, schema)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile spans a batch boundary."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        last_tile_start = _find_run_boundaries(table, _TILE_KEYS)[-2]
        if last_tile_start:
            yield table.slice(0, last_tile_start)
        pending_batches = table.slice(last_tile_start).to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _build_tile_batch(table: pa.Table) -> TileBatch:
    tile_stop, block_stop = (
        np.repeat(bounds[1:], np.diff(bounds))
        for bounds in (
            _find_run_boundaries(table, _TILE_KEYS),
            _find_run_boundaries(table, [*_TILE_KEYS, "block"]),
        )
    )
    is_diagonal = table["low_block"].to_numpy() == table["high_block"].to_numpy()
    return TileBatch(
        table, np.where(is_diagonal, np.arange(len(table)) + 1, block_stop), tile_stop
    )


def _find_run_boundaries(table: pa.Table, columns: list[str]) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the row count."""
    values = np.stack([table[name].to_numpy() for name in columns])
    return np.flatnonzero(
        np.r_[True, (values[:, 1:] != values[:, :-1]).any(axis=0), True]
    )
