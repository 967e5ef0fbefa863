"""Determine the delivery progress of an interrupted batch from end offsets alone."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onceward.errors import UnsafeResume
from onceward.functions.journal_bodies import explode_base_offsets, parse_valid_entries
from onceward.functions.routing import Offsets
from onceward.operators.joins import lookup_join
from onceward.plans.history import (
    BATCH_KEYS,
    PARTITION_KEYS,
    open_batches,
    count_planned_rows,
    rebuild_planned_records,
)
from onceward.runtime.scratch import materialize_if_needed
from onceward.topics.records import get_stored_offset_ranges


class PartitionProgress(NamedTuple):
    """A batch's progress in one partition: base offset, planned row count and current end offset."""

    partition_no: int
    base_offset: int
    planned: int
    current_offset: int

    @property
    def to_skip(self) -> int:
        return self.current_offset - self.base_offset

    @property
    def to_send(self) -> int:
        return self.planned - self.to_skip


def check_resumable(
    topic: str, bases: Offsets, planned_counts: Mapping[int, int], end_offsets: Offsets
) -> list[PartitionProgress]:
    """Return each partition's progress, or raise ``UnsafeResume`` if an end offset is outside the batch's range."""
    progress = [
        PartitionProgress(
            partition_no,
            base_offset,
            planned_counts.get(partition_no, 0),
            end_offsets.get(partition_no, 0),
        )
        for partition_no, base_offset in sorted(bases.items())
    ]
    errors = [
        f"{topic}[{partition.partition_no}] is {'truncated' if partition.to_skip < 0 else 'overrun'}: it ends at "
        f"{partition.current_offset}, but the batch has {partition.planned} rows from {partition.base_offset}"
        for partition in progress
        if partition.to_skip < 0 or partition.to_send < 0
    ]
    if errors:
        raise UnsafeResume("; ".join(errors))
    return progress


def open_batch_progress(
    rows: DataFrame,
    files: DataFrame,
    journal: DataFrame,
    commits: DataFrame,
    records: DataFrame,
) -> DataFrame:
    """Return the state of each partition of each open batch, with the row counts a restart would skip and send."""
    entries = _get_open_batch_entries(files, journal, commits)
    end_offsets = get_stored_offset_ranges(records).select(
        *PARTITION_KEYS, F.col("end_offset").alias("current_offset")
    )
    base_offset = F.col("base_offset")
    current_offset = F.col("current_offset")
    planned_count = F.col("planned")
    delivered_count = F.try_subtract(current_offset, base_offset)
    to_skip = F.when(delivered_count.between(0, planned_count), delivered_count)
    state = (
        F.when(current_offset < base_offset, "truncated")
        .when(to_skip.isNull(), "overrun")
        .when(to_skip == planned_count, "done")
        .when(to_skip == 0, "untouched")
        .otherwise("partial")
    )
    return (
        explode_base_offsets(entries)
        .join(
            count_planned_rows(rows, files, entries),
            [*BATCH_KEYS, "partition_no"],
            "left",
        )
        .join(end_offsets, PARTITION_KEYS, "left")
        .fillna(0, ["planned", "current_offset"])
        .select(
            *PARTITION_KEYS,
            "batch_id",
            base_offset,
            current_offset,
            planned_count,
            to_skip.alias("to_skip"),
            (planned_count - to_skip).alias("to_send"),
            state.alias("state"),
        )
    )


def find_unsent_records(
    rows: DataFrame,
    files: DataFrame,
    journal: DataFrame,
    commits: DataFrame,
    records: DataFrame,
) -> DataFrame:
    """Return the planned records of open batches that are at or beyond their partition's end offset."""
    planned = rebuild_planned_records(
        rows, files, _get_open_batch_entries(files, journal, commits)
    )
    with_end_offsets = lookup_join(
        planned,
        get_stored_offset_ranges(records).select(*PARTITION_KEYS, "end_offset"),
        PARTITION_KEYS,
        "left",
    )
    return with_end_offsets.where(
        F.col("log_offset") >= F.coalesce("end_offset", F.lit(0))
    ).drop("end_offset")


def committed_records(
    records: DataFrame, files: DataFrame, journal: DataFrame, commits: DataFrame
) -> DataFrame:
    """Return records below the base offsets of their topic's open batch, or all if no open batch has a valid entry.

    Delivery is not transactional, so consumers use this filter to avoid reading a partial batch.
    """
    open_batch_bases = _get_open_batch_entries(files, journal, commits).select(
        "topic", "bases"
    )
    is_below_base = F.col("log_offset") < F.get("bases", "partition_no")
    return (
        lookup_join(records, open_batch_bases, ["topic"], "left")
        .where(F.col("bases").isNull() | is_below_base)
        .drop("bases")
    )


def _get_open_batch_entries(
    files: DataFrame, journal: DataFrame, commits: DataFrame
) -> DataFrame:
    """Return the valid journal entries of open batches, at most one per topic."""
    return materialize_if_needed(
        parse_valid_entries(journal.join(open_batches(files, commits), BATCH_KEYS))
    )
