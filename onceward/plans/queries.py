"""Planning queries over a directory of tables. These queries do not send any records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onceward.functions.journal_bodies import parse_valid_entries
from onceward.jobs.sandbox import PARTITIONS, TOPIC, zero_offsets
from onceward.operators.packing import pack_by_bytes
from onceward.plans.backlog import plan_backlog
from onceward.plans.delivery import first_in_send_order, plan_delivery, route_rows
from onceward.plans.history import (
    BATCH_KEYS,
    OFFSET_KEYS,
    rebuild_planned_records,
    with_batch_bases,
)
from onceward.plans.progress import open_batch_progress, find_unsent_records
from onceward.sources.tables import ID_COLUMN, Tables
from onceward.topics.records import payload_text

FILES_PER_BATCH = 200
SEND_GROUP_BYTES = 16384

# A preview shows PREVIEW_ROWS + p rows for partition p.
PREVIEW_ROWS = 3


def hash_route(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every source row with the partition that its id hashes to."""
    return route_rows(Tables(spark, sf_dir).data(), ID_COLUMN, PARTITIONS).select(
        "partition_no", "content.*"
    )


def sort_within_partition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank source rows in send order by ``account_id``, where most ties are broken by the payload."""
    plan = plan_delivery(
        Tables(spark, sf_dir).data(), TOPIC, "account_id", zero_offsets()
    )
    return plan.records.select(
        "partition_no", "send_rank", F.col("id").alias("account_id"), payload_text()
    )


def record_envelope(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the planned records for delivering the source as the first batch of an empty topic."""
    plan = plan_delivery(Tables(spark, sf_dir).data(), TOPIC, ID_COLUMN, zero_offsets())
    return plan.records.select(
        *OFFSET_KEYS, F.col("msg_key").cast("string"), payload_text()
    )


def partition_prefix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the first rows that each partition would receive."""
    limits = {
        partition_no: PREVIEW_ROWS + partition_no for partition_no in range(PARTITIONS)
    }
    preview = first_in_send_order(Tables(spark, sf_dir).data(), ID_COLUMN, limits)
    return preview.select("partition_no", "send_rank", _record_id(), payload_text())


def send_groups_by_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack each partition's messages into send groups of at most 16 KiB."""
    plan = plan_delivery(Tables(spark, sf_dir).data(), TOPIC, ID_COLUMN, zero_offsets())
    with_sizes = plan.records.withColumn("payload_bytes", F.octet_length("msg_value"))
    return pack_by_bytes(with_sizes, SEND_GROUP_BYTES)


def base_offset_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up the partition and base offset for every row of each journalled batch."""
    tables = Tables(spark, sf_dir)
    entries = parse_valid_entries(tables["offset_journal"])
    with_base_offsets = with_batch_bases(
        tables.messages(), tables["source_files"], entries
    )
    return with_base_offsets.select(
        *BATCH_KEYS, "partition_no", _record_id(), "base_offset"
    )


def assign_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the planned partition and offset for every row of each journalled batch."""
    tables = Tables(spark, sf_dir)
    planned = rebuild_planned_records(
        tables.messages(),
        tables["source_files"],
        parse_valid_entries(tables["offset_journal"]),
    )
    return planned.select(*OFFSET_KEYS, "batch_id", _record_id(), payload_text())


def skip_delivered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the planned records of interrupted batches that are at or beyond their partition's end offset."""
    unsent = find_unsent_records(*Tables(spark, sf_dir).history())
    return unsent.select(*OFFSET_KEYS, "batch_id", _record_id(), payload_text())


def delivery_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-partition progress for every interrupted batch, flagging partitions that are unsafe to resume."""
    return open_batch_progress(*Tables(spark, sf_dir).history())


def delivery_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the planned batch, partition and offset for every unread row."""
    tables = Tables(spark, sf_dir)
    planned = plan_backlog(
        tables.messages(),
        tables["source_files"],
        tables["topics"],
        tables["topic_records"],
        FILES_PER_BATCH,
    )
    return planned.select(
        *OFFSET_KEYS, F.col("batch_id").alias("batch_no"), _record_id(), payload_text()
    )


def _record_id() -> Column:
    return F.col("id").alias(ID_COLUMN)
