"""Topic read and write queries that run against a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onceward.errors import ensure
from onceward.jobs.sandbox import PARTITIONS, TOPIC, zero_offsets, routing_id, sandbox
from onceward.operators.joins import lookup_join
from onceward.plans.delivery import Encoding
from onceward.plans.history import PARTITION_KEYS, OFFSET_KEYS
from onceward.plans.progress import committed_records
from onceward.runtime.scratch import create_work_folder
from onceward.sources.tables import ID_COLUMN, Tables
from onceward.topics.capture import CapturedTopic
from onceward.topics.quarantine import Quarantine, exceeds_size_limit
from onceward.topics.records import (
    decode_records,
    get_partition_offset_ranges,
    payload_text,
    get_stored_offset_ranges,
)
from onceward.topics.writer import write_batch

MAX_MESSAGE_BYTES = 16384


def log_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all topics from their earliest offsets, with keys and values as text."""
    return decode_records(Tables(spark, sf_dir)["topic_records"])


def end_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the start offset, exclusive end offset and record count of every partition, including empty ones."""
    tables = Tables(spark, sf_dir)
    offset_ranges = get_partition_offset_ranges(
        tables["topics"], tables["topic_records"]
    )
    return offset_ranges.select(
        *PARTITION_KEYS, "start_offset", "end_offset", "records"
    )


def committed_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all topics, excluding records from uncommitted batches."""
    tables = Tables(spark, sf_dir)
    committed = committed_records(
        tables["topic_records"],
        tables["source_files"],
        tables["offset_journal"],
        tables["batch_commits"],
    )
    return committed.select(*OFFSET_KEYS, "msg_value")


def idempotent_batch_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a table with duplicate ids twice from the same base offsets and check that the replay sends nothing."""
    line_items = Tables(spark, sf_dir)["lineitem"]
    with sandbox(spark) as env:
        write_batch(line_items, env.topic, "l_orderkey", zero_offsets())
        replay_results = write_batch(
            line_items, env.topic, "l_orderkey", zero_offsets()
        )
    ensure(
        not any(result.sent for result in replay_results),
        "the first write was incomplete",
    )
    return env.delivered(routing_id("l_orderkey"), payload_text())


def ordered_produce(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Send the source rows through a broker client and return one receipt per acknowledged group."""
    folder = create_work_folder(spark, "captured")
    topic = CapturedTopic(
        spark, TOPIC, folder / "topic", PARTITIONS, receipts_dir=folder / "receipts"
    )
    write_batch(Tables(spark, sf_dir).data(), topic, ID_COLUMN, zero_offsets())
    return topic.receipts().select(
        "partition_no",
        "group_no",
        "first_offset",
        "last_offset",
        "records",
        "payload_bytes",
    )


def partition_end_offset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the observed and current end offsets for each failed or unfinished send attempt."""
    tables = Tables(spark, sf_dir)
    unsuccessful = tables["send_attempts"].where(~F.col("outcome").eqNullSafe("ok"))
    joined = lookup_join(
        unsuccessful,
        get_stored_offset_ranges(tables["topic_records"]),
        PARTITION_KEYS,
        "left",
    ).fillna(0, ["end_offset"])
    return joined.select("attempt_id", *PARTITION_KEYS, "seen_offset", "end_offset")


def oversize_quarantine_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deliver documents, quarantining those over the size limit, and return each document's delivery status."""
    documents = Tables(spark, sf_dir)["documents"]
    encoding = Encoding("doc_id")
    with sandbox(spark) as env:
        quarantine = Quarantine(
            env.quarantine_dir, exceeds_size_limit(MAX_MESSAGE_BYTES, encoding)
        )
        write_batch(
            documents, env.topic, encoding, zero_offsets(), quarantine=quarantine
        )
        replay_results = write_batch(
            documents, env.topic, encoding, zero_offsets(), quarantine=quarantine
        )
    ensure(
        not any(result.sent for result in replay_results),
        "the first write was incomplete",
    )

    delivered = env.delivered(routing_id("doc_id"), payload_text())
    quarantined = quarantine.read(spark, documents.schema).select(
        "doc_id", encoding.payload().alias("payload")
    )
    return delivered.unionByName(quarantined, allowMissingColumns=True).select(
        "doc_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.col("log_offset").isNotNull().alias("delivered"),
        "partition_no",
        "log_offset",
    )
