"""Validate the offset journal for replay and rebuild missing or unreadable entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onceward.functions.journal_bodies import (
    encode_journal_entry,
    explode_base_offsets,
    parse_valid_entries,
    with_base_offsets,
)
from onceward.operators.numbering import add_running_total
from onceward.operators.sequences import as_of_join, with_previous_value
from onceward.plans.history import BATCH_KEYS, count_planned_rows
from onceward.runtime.scratch import materialize_if_needed

_BATCH_PARTITION_KEYS = [*BATCH_KEYS, "partition_no"]


def entry_health(files: DataFrame, journal: DataFrame, commits: DataFrame) -> DataFrame:
    """Classify each known batch's entry as ``missing``, ``unreadable``, ``regressed``, ``grown`` or ``ok``.

    Each entry is compared with the nearest preceding readable entry.
    """
    entries = with_base_offsets(journal).select(
        *BATCH_KEYS, "bases", F.lit(True).alias("saved")
    )
    batches = (
        entries.unionByName(
            commits.select(*BATCH_KEYS, "committed_at"), allowMissingColumns=True
        )
        .unionByName(files.select(*BATCH_KEYS).dropna(), allowMissingColumns=True)
        .groupBy(*BATCH_KEYS)
        .agg(
            F.max("bases").alias("bases"),
            (F.count("saved") > 0).alias("saved"),
            (F.count("committed_at") > 0).alias("committed"),
        )
    )
    num_partitions = F.array_size("bases")
    prev_num_partitions = F.array_size("earlier")
    offset_regressed = F.array_contains(
        F.zip_with("bases", "earlier", lambda curr, prev: curr < prev), True
    )
    status = (
        F.when(~F.col("saved"), "missing")
        .when(num_partitions.isNull(), "unreadable")
        .when((num_partitions < prev_num_partitions) | offset_regressed, "regressed")
        .when(num_partitions > prev_num_partitions, "grown")
        .otherwise("ok")
    )
    with_prev_offsets = with_previous_value(
        batches, ["topic"], "batch_id", F.col("bases"), "earlier"
    )
    return with_prev_offsets.select(
        *BATCH_KEYS, status.alias("status"), num_partitions.alias("width"), "committed"
    )


def count_mismatches(
    rows: DataFrame, files: DataFrame, journal: DataFrame
) -> DataFrame:
    """Return partitions whose offset delta between consecutive entries differs from the planned row count."""
    entries = materialize_if_needed(parse_valid_entries(journal))
    next_entries = entries.selectExpr(
        "topic", "batch_id - 1 AS batch_id", "bases AS ends"
    )
    offset_delta = F.get("ends", "partition_no") - F.col("base_offset")
    return (
        explode_base_offsets(entries.join(next_entries, BATCH_KEYS))
        .select(*_BATCH_PARTITION_KEYS, offset_delta.alias("advanced"))
        .join(count_planned_rows(rows, files, entries), _BATCH_PARTITION_KEYS, "left")
        .select(
            *_BATCH_PARTITION_KEYS, F.zeroifnull("planned").alias("planned"), "advanced"
        )
        .withColumn("excess", F.col("advanced") - F.col("planned"))
        .where(F.col("excess") != 0)
    )


def rebuilt_bases(rows: DataFrame, files: DataFrame, journal: DataFrame) -> DataFrame:
    """Rebuild missing or unreadable base offsets from the last valid entry plus the rows planned since.

    ``anchor_batch_id`` identifies that entry's batch. Batches with no preceding valid entry are omitted.
    """
    batches = files.select(*BATCH_KEYS).dropna().distinct()
    invalid_and_anchor_batches = materialize_if_needed(
        as_of_join(
            batches, parse_valid_entries(journal), ["topic"], "batch_id", "anchor"
        )
        .where(F.col("anchor.batch_id") < F.col("batch_id"))
        .select(
            *BATCH_KEYS,
            F.col("anchor.batch_id").alias("anchor_batch_id"),
            "anchor.width",
            "anchor.bases",
        )
        .withColumn("batch_id", F.explode(F.array("batch_id", "anchor_batch_id")))
        .distinct()
    )
    planned_counts = materialize_if_needed(
        explode_base_offsets(invalid_and_anchor_batches)
        .join(
            count_planned_rows(rows, files, invalid_and_anchor_batches),
            _BATCH_PARTITION_KEYS,
            "left",
        )
        .fillna(0, ["planned"])
    )
    group_keys = ["topic", "anchor_batch_id", "partition_no"]
    base_offset = F.col("base_offset") + F.col("since_anchor") - F.col("planned")
    return (
        add_running_total(
            planned_counts, group_keys, ["batch_id"], "planned", "since_anchor"
        )
        .where(F.col("batch_id") != F.col("anchor_batch_id"))
        .select(
            *_BATCH_PARTITION_KEYS, "anchor_batch_id", base_offset.alias("base_offset")
        )
    )


def repair_journal(rows: DataFrame, files: DataFrame, journal: DataFrame) -> DataFrame:
    """Return the journal with all recoverable entries rebuilt. Only rebuilt entries have an ``anchor_batch_id``."""
    ordered_offsets = F.sort_array(
        F.collect_list(F.struct("partition_no", "base_offset"))
    )["base_offset"]
    rebuilt_entries = (
        rebuilt_bases(rows, files, journal)
        .groupBy(*BATCH_KEYS, "anchor_batch_id")
        .agg(ordered_offsets.alias("bases"))
        .select(
            *BATCH_KEYS,
            "anchor_batch_id",
            encode_journal_entry("topic", "bases").alias("rebuilt"),
        )
    )
    return journal.join(rebuilt_entries, BATCH_KEYS, "full").select(
        *BATCH_KEYS,
        F.coalesce("rebuilt", "body").alias("body"),
        F.coalesce("written_at", F.current_timestamp()).alias("written_at"),
        "anchor_batch_id",
    )
