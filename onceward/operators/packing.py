"""Pack a sequence of messages into consecutive, size-limited groups.

Each group boundary depends on all preceding groups, but a block of messages only needs the size of
the open group at the start of the block. Every block therefore computes, in parallel, its end state
for each possible start state. One short sequential pass over those summaries resolves the actual
start state of every block, and the blocks are then split into groups in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onceward.operators.sequences import block_number
from onceward.runtime.scratch import materialize

Frames = Iterator[pd.DataFrame]

_BLOCK_KEYS = ["partition_no", "block"]
_BLOCK_SUMMARY_SCHEMA = "partition_no int, block long, head array<long>, opened array<long>, left array<long>"
_BLOCK_START_STATE_SCHEMA = (
    "partition_no int, block long, fill long, groups_before long"
)
_GROUP_SCHEMA = "partition_no int, group_no long, first_offset long, records long, payload_bytes long"


def pack_by_bytes(messages: DataFrame, limit: int) -> DataFrame:
    """Pack each partition's messages, in offset order, into groups of at most ``limit`` bytes.

    ``messages`` must have ``partition_no``, consecutive ``log_offset`` values and ``payload_bytes``. A
    message above the limit gets its own group. The result has one row per group.
    """
    sorted_messages = F.sort_array(
        F.collect_list(F.struct("log_offset", "payload_bytes"))
    )
    blocks = messages.groupBy(
        "partition_no", block_number(messages, "log_offset").alias("block")
    ).agg(
        F.min("log_offset").alias("first_offset"),
        sorted_messages["payload_bytes"].alias("sizes"),
    )
    blocks = materialize(blocks)
    start_states = (
        blocks.mapInPandas(partial(_summarize_blocks, limit), _BLOCK_SUMMARY_SCHEMA)
        .repartition("partition_no")
        .sortWithinPartitions(*_BLOCK_KEYS)
        .mapInPandas(partial(_propagate_block_state, limit), _BLOCK_START_STATE_SCHEMA)
    )
    partial_groups = blocks.join(materialize(start_states), _BLOCK_KEYS).mapInPandas(
        partial(_split_blocks_into_groups, limit), _GROUP_SCHEMA
    )
    return partial_groups.groupBy("partition_no", "group_no").agg(
        F.min("first_offset").alias("first_offset"),
        F.sum("records").alias("records"),
        F.sum("payload_bytes").alias("payload_bytes"),
    )


def _compute_group_boundaries(
    sizes: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix sums of ``sizes`` and, for a group starting at each index, the start of the next group."""
    prefix_sums = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    group_ends = (
        np.searchsorted(prefix_sums, prefix_sums[:-1] + limit, side="right") - 1
    )
    return prefix_sums, np.maximum(group_ends, np.arange(1, len(sizes) + 1))


def _summarize_blocks(limit: int, frames: Frames) -> Frames:
    """For each possible start of a block's first new group, compute the group count and the last group's bytes."""
    for frame in frames:
        summaries = []
        for block in frame.itertuples():
            prefix_sums, next_start = _compute_group_boundaries(block.sizes, limit)
            head = prefix_sums[prefix_sums <= limit]
            start = np.arange(min(len(head), len(next_start)))
            group_counts = np.ones_like(start)
            while (has_next := next_start[start] < len(next_start)).any():
                start = np.where(has_next, next_start[start], start)
                group_counts += has_next
            summaries.append(
                (
                    block.partition_no,
                    block.block,
                    head,
                    group_counts,
                    prefix_sums[-1] - prefix_sums[start],
                )
            )
        yield pd.DataFrame(summaries, columns=[*_BLOCK_KEYS, "head", "opened", "left"])


def _propagate_block_state(limit: int, frames: Frames) -> Frames:
    """Compute each block's start state from its partition's summaries, which must be in block order."""
    partition_no = None
    open_group_bytes = 0
    group_count = 0
    for frame in frames:
        start_states = []
        for block in frame.itertuples():
            if block.partition_no != partition_no:
                partition_no = block.partition_no
                open_group_bytes = limit + 1
                group_count = 0
            start_states.append(
                (partition_no, block.block, open_group_bytes, group_count)
            )
            num_fitting = _count_fitting_messages(block.head, limit - open_group_bytes)
            if num_fitting < len(block.opened):
                open_group_bytes = block.left[num_fitting]
                group_count = group_count + block.opened[num_fitting]
            else:
                open_group_bytes += block.head[num_fitting]
        yield pd.DataFrame(
            start_states, columns=[*_BLOCK_KEYS, "fill", "groups_before"]
        )


def _split_blocks_into_groups(limit: int, frames: Frames) -> Frames:
    """Yield the groups of each block. The first may continue a group from an earlier block."""
    for frame in frames:
        for block in frame.itertuples():
            prefix_sums, next_start = _compute_group_boundaries(block.sizes, limit)
            boundaries = [0, _count_fitting_messages(prefix_sums, limit - block.fill)]
            while boundaries[-1] < len(next_start):
                boundaries.append(next_start[boundaries[-1]])
            groups = pd.DataFrame(
                {
                    "partition_no": block.partition_no,
                    "group_no": block.groups_before
                    - 1
                    + np.arange(len(boundaries) - 1),
                    "first_offset": block.first_offset + np.array(boundaries[:-1]),
                    "records": np.diff(boundaries),
                    "payload_bytes": np.diff(prefix_sums[boundaries]),
                }
            )
            yield groups[groups["records"] > 0]


def _count_fitting_messages(prefix_sums: np.ndarray, remaining_bytes: int) -> int:
    return max(int(np.searchsorted(prefix_sums, remaining_bytes, side="right")) - 1, 0)
