"""Detect modified or skipped source files, which break deterministic replay or leave rows undelivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onceward.audits.content import MESSAGE_KEYS, with_digest
from onceward.operators.joins import lookup_join
from onceward.operators.numbering import add_running_total
from onceward.plans.history import BATCH_KEYS
from onceward.runtime.scratch import materialize_if_needed


def changed_after_reading(
    rows: DataFrame, files: DataFrame, journal: DataFrame, records: DataFrame
) -> DataFrame:
    """Return files modified after their batch started, with the number of rows missing from the topic."""
    is_modified = F.col("written_at") < F.col("modified_at")
    modified_files = materialize_if_needed(
        files.join(journal, BATCH_KEYS)
        .where(is_modified)
        .select("file_id", *BATCH_KEYS)
    )
    message_counts = (
        lookup_join(with_digest(rows), modified_files, ["file_id"])
        .groupBy("file_id", "topic", "digest")
        .agg(F.count("*").alias("copies"))
    )
    topic_digests = (
        with_digest(records.select("topic", "msg_value"))
        .distinct()
        .withColumn("held", F.lit(True))
    )
    row_counts = (
        lookup_join(message_counts, topic_digests, MESSAGE_KEYS, "left")
        .groupBy("file_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.when(F.col("held").isNull(), F.col("copies"))).alias("absent_rows"),
        )
    )
    return modified_files.join(row_counts, "file_id", "left").fillna(
        0, ["row_count", "absent_rows"]
    )


def passed_over(
    rows: DataFrame, files: DataFrame, journal: DataFrame, min_batches: int = 2
) -> DataFrame:
    """Return unread files that already existed when at least ``min_batches`` later batches started."""
    unread_files = files.where(F.col("batch_id").isNull()).select(
        "topic", F.col("modified_at").alias("at"), F.lit(0).alias("began"), "file_id"
    )
    batch_starts = journal.select(
        "topic", F.col("written_at").alias("at"), F.lit(1).alias("began")
    )
    timeline = unread_files.unionByName(batch_starts, allowMissingColumns=True)
    skipped_files = add_running_total(
        timeline, ["topic"], [F.desc("at"), "began"], "began", "batches_since"
    ).where(F.col("file_id").isNotNull() & (F.col("batches_since") >= min_batches))
    row_counts = rows.groupBy("file_id").agg(F.count("*").alias("row_count"))
    return skipped_files.join(row_counts, "file_id", "left").select(
        "file_id",
        "topic",
        "batches_since",
        F.zeroifnull("row_count").alias("row_count"),
    )
