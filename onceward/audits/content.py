"""Reconcile each topic with its source to detect missing or extra messages.

Messages are compared byte for byte. Duplicates are counted map-side before any shuffle, and only the
digest is shuffled when the result does not include the message itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onceward.functions.journal_bodies import parse_valid_entries
from onceward.functions.payloads import digest
from onceward.operators.joins import lookup_join
from onceward.operators.numbering import add_row_number
from onceward.operators.sequences import find_consecutive_runs
from onceward.plans.history import (
    BATCH_KEYS,
    PARTITION_KEYS,
    OFFSET_KEYS,
    with_owning_batch,
)
from onceward.runtime.scratch import materialize_if_needed

# Put the highest-cardinality column first because Spark sorts fastest on the leading key.
MESSAGE_KEYS = ["digest", "topic"]


def with_digest(messages: DataFrame) -> DataFrame:
    """Replace ``msg_value`` with its ``digest``."""
    return messages.withColumn("digest", digest("msg_value")).drop("msg_value")


def differences(rows: DataFrame, files: DataFrame, records: DataFrame) -> DataFrame:
    """Return values that occur more (``surplus``) or less (``lost``) often in a topic than in the rows its job read."""
    read_rows = rows.join(files.where(F.col("batch_id").isNotNull()), "file_id")
    counts = _count_by_key(
        read_rows, records.where(F.col("msg_value").isNotNull()), ["topic", "msg_value"]
    )
    status = F.when(F.col("source_count") > F.col("topic_count"), "lost").otherwise(
        "surplus"
    )
    return materialize_if_needed(
        counts.where(F.col("source_count") != F.col("topic_count")).withColumn(
            "status", status
        )
    )


def surplus_copies(rows: DataFrame, files: DataFrame, records: DataFrame) -> DataFrame:
    """Return duplicate records of a source message in excess of ``allowed``, its count in the source."""
    topic_digests = materialize_if_needed(
        with_digest(records.select(*OFFSET_KEYS, "msg_value"))
    )
    duplicate_keys = (
        _count_by_key(
            with_digest(rows).join(files, "file_id"), topic_digests, MESSAGE_KEYS
        )
        .where(
            (F.col("source_count") > 0) & (F.col("topic_count") > F.col("source_count"))
        )
        .select(*MESSAGE_KEYS, F.col("source_count").alias("allowed"))
    )
    duplicates = materialize_if_needed(
        lookup_join(topic_digests, duplicate_keys, MESSAGE_KEYS)
    )
    return (
        add_row_number(
            duplicates, MESSAGE_KEYS, ["partition_no", "log_offset"], "earlier"
        )
        .where(F.col("earlier") >= F.col("allowed"))
        .select(*OFFSET_KEYS, (F.col("earlier") + 1).alias("copy_no"), "allowed")
    )


def foreign_runs(rows: DataFrame, files: DataFrame, records: DataFrame) -> DataFrame:
    """Return contiguous offset ranges of records that have a key or match no row in their topic's source."""
    source_digests = (
        with_digest(rows).join(files, "file_id").select(*MESSAGE_KEYS).distinct()
    )
    has_key = F.col("msg_key").isNotNull().cast("long").alias("keyed_records")
    topic_digests = with_digest(records.select(*OFFSET_KEYS, "msg_value", has_key))
    foreign = lookup_join(
        topic_digests,
        source_digests.withColumn("own", F.lit(True)),
        MESSAGE_KEYS,
        "left",
    ).where(F.col("own").isNull() | (F.col("keyed_records") == 1))
    return find_consecutive_runs(
        foreign, PARTITION_KEYS, "log_offset", ["keyed_records"]
    ).select(
        *PARTITION_KEYS,
        F.col("first").alias("first_offset"),
        F.col("last").alias("last_offset"),
        (F.col("last") - F.col("first") + 1).alias("records"),
        "keyed_records",
    )


def lineage(
    rows: DataFrame, files: DataFrame, journal: DataFrame, records: DataFrame
) -> DataFrame:
    """Return each record's batch, its position in that batch, and the batch's first file containing its message."""
    batch_records = with_owning_batch(
        with_digest(records.select(*OFFSET_KEYS, "msg_value")),
        parse_valid_entries(journal),
    ).select(
        *OFFSET_KEYS,
        "digest",
        "owner.batch_id",
        (F.col("log_offset") - F.col("owner.log_offset")).alias("batch_position"),
    )
    first_source_files = (
        with_digest(rows)
        .join(files.where(F.col("batch_id").isNotNull()), "file_id")
        .groupBy(*BATCH_KEYS, "digest")
        .agg(F.min("file_id").alias("file_id"))
    )
    records_with_file = lookup_join(
        batch_records, first_source_files, [*MESSAGE_KEYS, "batch_id"], "left"
    )
    return records_with_file.select(
        *OFFSET_KEYS, "batch_id", "batch_position", "file_id"
    )


def batch_checksums(
    rows: DataFrame,
    files: DataFrame,
    journal: DataFrame,
    commits: DataFrame,
    records: DataFrame,
) -> DataFrame:
    """Compare each committed batch's source rows and topic records by count and CRC-32 sum.

    Run this audit first: it aggregates the source per file before any shuffle.
    Sums are compared as decimals and reported as null if they overflow a bigint.
    """
    checksum = (
        F.coalesce(F.crc32("msg_value"), F.lit(0))
        .cast("decimal(18,0)")
        .alias("checksum")
    )
    source_checksums = (
        rows.groupBy("file_id")
        .agg(F.count("*").alias("source_count"), F.sum(checksum).alias("source_sum"))
        .join(files.select("file_id", *BATCH_KEYS), "file_id")
        .drop("file_id")
    )
    topic_checksums = with_owning_batch(
        records.select(*OFFSET_KEYS, checksum), parse_valid_entries(journal)
    ).select(
        "topic",
        "owner.batch_id",
        F.lit(1).alias("topic_count"),
        F.col("checksum").alias("topic_sum"),
    )
    metrics = ["source_count", "topic_count", "source_sum", "topic_sum"]
    totals = [F.zeroifnull(F.sum(name)).alias(name) for name in metrics]
    is_match = (F.col("source_count") == F.col("topic_count")) & (
        F.col("source_sum") == F.col("topic_sum")
    )
    return (
        commits.select(*BATCH_KEYS, F.lit(True).alias("committed"))
        .unionByName(source_checksums, allowMissingColumns=True)
        .unionByName(topic_checksums, allowMissingColumns=True)
        .groupBy(*BATCH_KEYS)
        .agg(F.max("committed").alias("committed"), *totals)
        .where("committed")
        .select(
            *BATCH_KEYS,
            *(F.col(name).try_cast("long").alias(name) for name in metrics),
            is_match.alias("agrees"),
        )
    )


def _count_by_key(source: DataFrame, topic: DataFrame, keys: list[str]) -> DataFrame:
    """Count source and topic rows per key, using a single shuffle and no join."""
    combined = source.select(*keys, F.lit(True).alias("in_source")).union(
        topic.select(*keys, F.lit(False))
    )
    return combined.groupBy(*keys).agg(
        F.count_if("in_source").alias("source_count"),
        F.count_if(~F.col("in_source")).alias("topic_count"),
    )
