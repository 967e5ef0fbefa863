"""Consumer-facing schema of topic records, with decoding and aggregation helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onceward.functions.payloads import utf8_text

RECORD_SCHEMA = (
    "topic string, partition_no int, log_offset bigint, "
    "msg_key binary, msg_value binary, sent_at timestamp"
)
RECORD_COLUMNS = [field.split()[0] for field in RECORD_SCHEMA.split(",")]


def payload_text() -> Column:
    """Cast the value of a record produced by this library to a string column named ``payload``."""
    return F.col("msg_value").cast("string").alias("payload")


def decode_records(records: DataFrame) -> DataFrame:
    """Decode record keys and values as UTF-8, returning null for those that are invalid."""
    return records.select(
        "topic",
        "partition_no",
        "log_offset",
        "sent_at",
        utf8_text("msg_key").alias("key_text"),
        utf8_text("msg_value").alias("value_text"),
        F.octet_length("msg_value").cast("long").alias("value_bytes"),
    )


def value_bytes() -> Column:
    """Sum message value sizes as ``value_bytes``, counting nulls as 0."""
    return F.coalesce(F.sum(F.octet_length("msg_value")), F.lit(0)).alias("value_bytes")


def get_stored_offset_ranges(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``start_offset``, exclusive ``end_offset``, ``records`` and ``extra_aggs`` per non-empty partition."""
    return records.groupBy("topic", "partition_no").agg(
        F.expr("min(log_offset) AS start_offset"),
        F.expr("max(log_offset) + 1 AS end_offset"),
        F.expr("count(*) AS records"),
        *extra_aggs,
    )


def get_partition_offset_ranges(topics: DataFrame, records: DataFrame) -> DataFrame:
    """Return the offset range and record count of every partition of ``topics``, with zeros for empty partitions."""
    partition_numbers = F.sequence(F.lit(0), F.col("partition_count") - 1)
    partitions = topics.select(
        "topic", F.explode(partition_numbers).alias("partition_no")
    )
    return partitions.join(
        get_stored_offset_ranges(records), ["topic", "partition_no"], "left"
    ).fillna(0)
