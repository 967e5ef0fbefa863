"""Backfills that determine what to send from topic contents rather than from a checkpoint.

No replay is needed: after an interruption, the next run recomputes which messages are missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from onceward.errors import UnsafeResume
from onceward.functions.payloads import decode_records
from onceward.operators.dedup import get_latest_per_key
from onceward.operators.sequences import explode_range
from onceward.runtime.paths import Location
from onceward.runtime.scratch import materialize_if_needed, temporary_tables
from onceward.streaming.journal import OffsetJournal
from onceward.topics.store import TopicStore
from onceward.topics.writer import write_topics


def find_missing_messages(messages: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``topic, id, msg_value`` for each source message missing from its topic (multiset difference)."""
    expected = messages.select("topic", "msg_value", "id", F.lit(1).alias("owed"))
    delivered = records.select("topic", "msg_value", F.lit(-1).alias("owed"))
    missing_counts = (
        expected.unionByName(delivered, allowMissingColumns=True)
        .groupBy("topic", "msg_value")
        .agg(F.max("id").alias("id"), F.sum("owed").alias("owed"))
        .where(F.col("owed") > 0)
    )
    return explode_range(missing_counts, F.lit(1), F.col("owed"), "copy_no").select(
        "topic", "id", "msg_value"
    )


def new_ids(
    messages: DataFrame, records: DataFrame, id_field: StructField, time_column: str
) -> DataFrame:
    """Return the latest message for each non-null id not found among its topic's decodable records."""
    candidates = messages.where(F.col("id").isNotNull()).select(
        "topic", "id", time_column, "msg_value"
    )
    existing_ids = (
        decode_records(records, StructType([id_field]))
        .select("topic", F.col(id_field.name).alias("id"))
        .distinct()
    )
    latest = get_latest_per_key(
        candidates, ["id", "topic"], time_column, F.col("msg_value")
    )
    # An anti join would be pushed below the aggregate, where hot keys are not yet deduplicated.
    joined = latest.join(
        existing_ids.withColumn("held", F.lit(True)), ["id", "topic"], "left"
    )
    return joined.where(F.col("held").isNull()).select("topic", "id", "msg_value")


def send_new_batch(
    messages: DataFrame, store: TopicStore, checkpoint_dir: Location
) -> int:
    """Append ``messages`` at the current end offsets of the store's topics and return the number sent.

    Each call writes new journal entries under ``checkpoint_dir`` and does not rely on existing ones.
    """
    journals = {
        name: OffsetJournal(store.spark, checkpoint_dir, name) for name in store.names()
    }
    batch_id = max(
        (journal.next_batch_id() for journal in journals.values()), default=0
    )
    base_offsets = {
        name: journal.bases_for(batch_id, store.topic(name).end_offsets)
        for name, journal in journals.items()
    }
    with temporary_tables():
        batch = materialize_if_needed(messages).withColumn("batch_id", F.lit(batch_id))
        sent_count, rejections = write_topics(batch, store, base_offsets)
    if rejections:
        raise UnsafeResume("; ".join(rejections.values()))
    return sent_count
