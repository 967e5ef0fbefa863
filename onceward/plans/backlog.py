"""Multi-topic delivery plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onceward.functions.routing import partition_for_id
from onceward.operators.joins import lookup_join
from onceward.operators.numbering import SortOrder, add_row_number
from onceward.plans.delivery import SEND_ORDER, build_records
from onceward.plans.history import PARTITION_KEYS
from onceward.topics.records import get_stored_offset_ranges


def plan_topics(
    messages: DataFrame, bases: DataFrame, order_by: SortOrder = SEND_ORDER
) -> DataFrame:
    """Assign offsets to routed messages for multiple topics in one job.

    ``messages`` has columns ``topic, partition_no, batch_id, id, msg_value``. ``bases`` has one
    ``base_offset`` per partition; missing partitions start at offset 0.
    """
    ranked = add_row_number(messages, PARTITION_KEYS, order_by, "send_rank")
    return build_records(
        lookup_join(ranked, bases, PARTITION_KEYS, "left").fillna(0, ["base_offset"])
    )


def plan_backlog(
    rows: DataFrame,
    files: DataFrame,
    topics: DataFrame,
    records: DataFrame,
    files_per_batch: int,
) -> DataFrame:
    """Plan the records for all unread files, batching the oldest files first. Batch ids start at 0."""
    unread_files = files.where(F.col("batch_id").isNull()).join(topics, "topic")
    backlog = unread_files.select("file_id", "topic", "modified_at", "partition_count")
    batched_files = add_row_number(
        backlog, ["topic"], ["modified_at", "file_id"], "place"
    ).withColumn("batch_id", F.expr(f"place div {files_per_batch:d}"))
    messages = lookup_join(rows, batched_files, ["file_id"]).select(
        "topic",
        partition_for_id("id", F.col("partition_count")).alias("partition_no"),
        "batch_id",
        *SEND_ORDER,
    )
    bases = get_stored_offset_ranges(records).select(
        *PARTITION_KEYS, F.col("end_offset").alias("base_offset")
    )
    return plan_topics(messages, bases, ["batch_id", *SEND_ORDER])
