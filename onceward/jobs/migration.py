"""Moving topics to another partition count without breaking up the records of an id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from onceward.errors import UnsafeResume
from onceward.functions.payloads import decode_records
from onceward.topics.store import TopicStore
from onceward.topics.writer import write_topics


def migrate(
    records: DataFrame, store: TopicStore, partition_count: int, id_field: StructField
) -> int:
    """Copy every topic in ``records`` into ``store`` as one batch and return the number of records sent.

    Keys, values and per-id ordering are preserved. A record whose id cannot be parsed is routed as a
    null id. Each copy stores its original position in ``source_partition`` and ``source_offset``.
    The call is idempotent and resumable as long as ``records`` is unchanged.
    """
    topic_names = [row.topic for row in records.select("topic").distinct().collect()]
    for name in topic_names:
        if not store.has(name):
            store.create(name, partition_count)
        elif store.state(name).partition_count != partition_count:
            raise UnsafeResume(f"{name} already exists with another partition count")

    messages = decode_records(records, StructType([id_field])).select(
        "topic",
        F.lit(0).alias("batch_id"),
        F.col(id_field.name).alias("id"),
        F.col("partition_no").alias("source_partition"),
        F.col("log_offset").alias("source_offset"),
        "msg_key",
        "msg_value",
    )
    base_offsets = {
        name: dict.fromkeys(range(partition_count), 0) for name in topic_names
    }
    sent_count, rejections = write_topics(
        messages, store, base_offsets, ["id", "source_partition", "source_offset"]
    )
    if rejections:
        raise UnsafeResume("; ".join(rejections.values()))
    return sent_count
