"""Streaming queries that write to and consume from topics, run against a directory of tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onceward.functions.payloads import from_payload
from onceward.jobs.sandbox import routing_id, sandbox
from onceward.plans.history import OFFSET_KEYS, encode_source_messages
from onceward.runtime.paths import SharedPath
from onceward.runtime.scratch import temporary_folder, create_work_folder
from onceward.runtime.session import create_local_dataframe, session_settings
from onceward.runtime.sizing import state_store_settings
from onceward.sources.staging import MicroBatchFeed
from onceward.sources.tables import DATA_COLUMNS, DATA_SCHEMA, ID_COLUMN, Tables
from onceward.streaming.consumers import (
    ArchiveConsumer,
    LatestStateConsumer,
    OverdueRowMonitor,
    ThroughputMonitor,
)
from onceward.streaming.dedup import deduplicate_by_id, deduplicate_within_watermark
from onceward.streaming.sink import drain, exactly_once
from onceward.topics.quarantine import Quarantine
from onceward.topics.records import payload_text
from onceward.topics.writer import DeliveryResult

SPARSE_PARTITIONS = 64
LATENESS = "24 hours"
RECORD_INSTALMENTS = 3
BATCHES_BEFORE_STOP = 2
DUE_EARLY = timedelta(hours=1)
DUE_LATE = timedelta(hours=6)


def exactly_once_stream_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the source in daily micro-batches, each starting at the previous batch's end offsets."""
    return _deliver_daily(spark, sf_dir, ID_COLUMN)


def hot_key_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the source in deterministic order, partitioned by account ID, a skewed, non-unique key."""
    return _deliver_daily(spark, sf_dir, "account_id")


def _deliver_daily(spark: SparkSession, sf_dir: str, id_column: str) -> DataFrame:
    with sandbox(spark) as env:
        feed = env.daily_feed(Tables(spark, sf_dir)["source_rows"])
        drain(
            exactly_once(feed.stream(), env.topic, env.checkpoint_dir, id_column),
            arrivals=feed.arrivals(),
        )
    return env.delivered("batch_id", routing_id(id_column), payload_text())


def skip_empty_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partition by a low-cardinality key to show that empty partitions are skipped."""
    partition_stats = []

    def collect_stats(batch_id: int, results: list[DeliveryResult]) -> None:
        for result in results:
            partition_stats.append(
                (
                    batch_id,
                    result.partition_no,
                    result.sent,
                    result.sent > 0,
                    result.end_offset,
                )
            )

    with sandbox(spark, SPARSE_PARTITIONS) as env:
        feed = env.daily_feed(Tables(spark, sf_dir)["source_rows"])
        env.sink("kind", on_batch=collect_stats).drain(
            feed.stream(), arrivals=feed.arrivals()
        )
    schema = (
        "batch_id long, partition_no int, sent long, opened boolean, end_offset long"
    )
    return create_local_dataframe(spark, partition_stats, schema)


def stream_dedup_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate by ID across a query restart, sending each ID on the day it first appears."""
    source_df = Tables(spark, sf_dir)["source_rows"]
    with sandbox(spark) as env, session_settings(
        spark, state_store_settings(source_df)
    ):
        feed = env.daily_feed(source_df)
        null_id_quarantine = Quarantine(env.quarantine_dir, F.col(ID_COLUMN).isNull())
        for max_batches in (BATCHES_BEFORE_STOP, None):
            deduped_df = deduplicate_by_id(feed.stream(), ID_COLUMN, read_once=True)
            env.sink(ID_COLUMN, quarantine=null_id_quarantine).drain(
                deduped_df, arrivals=feed.arrivals(max_batches)
            )
    return env.delivered("batch_id", routing_id(ID_COLUMN), payload_text())


def stream_dedup_within_watermark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate by payload, using a 24-hour event-time watermark to bound the state."""
    source_df = Tables(spark, sf_dir)["source_rows"]
    # No-data micro-batches would only evict state sooner, and would consume batch IDs.
    skip_empty_batches = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    with sandbox(spark) as env, session_settings(
        spark, state_store_settings(source_df) | skip_empty_batches
    ):
        feed = env.daily_feed(source_df)
        null_time_quarantine = Quarantine(
            env.quarantine_dir, F.col("event_time").isNull()
        )
        deduped_df = deduplicate_within_watermark(feed.stream(), "event_time", LATENESS)
        env.sink(ID_COLUMN, quarantine=null_time_quarantine).drain(
            deduped_df, arrivals=feed.arrivals()
        )
    return env.delivered("batch_id", payload_text())


def stream_enriched_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each message with its source folder and file name using a stream-static join."""
    tables = Tables(spark, sf_dir)
    with sandbox(spark) as env:
        feed = env.daily_feed(tables["source_rows"], [*DATA_COLUMNS, "file_id"])
        enriched_df = feed.stream().join(tables["source_files"], "file_id", "left")
        env.sink(ID_COLUMN).drain(
            enriched_df.select(*DATA_COLUMNS, "folder", "file_name"),
            arrivals=feed.arrivals(),
        )
    return env.delivered("batch_id", payload_text())


def stream_aggregate_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Send every update to each account's running total, across a query restart."""
    source_df = Tables(spark, sf_dir)["source_rows"]
    with sandbox(spark) as env, session_settings(
        spark, state_store_settings(source_df)
    ):
        feed = env.daily_feed(source_df, ["account_id", "amount"])
        totals_df = (
            feed.stream()
            .groupBy("account_id")
            .agg(F.count("*").alias("row_count"), F.sum("amount").alias("total_amount"))
        )
        for max_batches in (BATCHES_BEFORE_STOP, None):
            env.sink("account_id").drain(
                totals_df, "update", arrivals=feed.arrivals(max_batches)
            )
    decoded_df = env.delivered(
        "batch_id", from_payload(payload_text(), totals_df.schema).alias("total")
    )
    return decoded_df.select("partition_no", "log_offset", "batch_id", "total.*")


def stream_union_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union orders and line items into one writer, so that each order is adjacent to its line items."""
    tables = Tables(spark, sf_dir)
    orders_df = tables.stream("orders").select(
        F.col("o_orderkey").alias("order_key"), "*"
    )
    line_items_df = tables.stream("lineitem").select(
        F.col("l_orderkey").alias("order_key"), "*"
    )
    with sandbox(spark) as env:
        # The other table's columns are null in every row, and payloads omit null fields.
        env.sink("order_key").drain(
            orders_df.unionByName(line_items_df, allowMissingColumns=True)
        )
    return env.delivered(routing_id("order_key"), payload_text())


def latest_state_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert topic records into a table of the latest version per ID, across a query restart."""
    folder = create_work_folder(spark, "latest")
    with temporary_folder(spark, "source") as staging_dir:
        feed = _create_record_feed(Tables(spark, sf_dir), staging_dir)
        for max_batches in (BATCHES_BEFORE_STOP, None):
            consumer = LatestStateConsumer(
                feed.stream(), folder, DATA_SCHEMA, ID_COLUMN, "event_time"
            )
            drain(consumer.writer(), arrivals=feed.arrivals(max_batches))
    return consumer.read()


def topic_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive records by topic and day across a query restart, and return a summary of the archive."""
    folder = create_work_folder(spark, "archive")
    with temporary_folder(spark, "source") as staging_dir:
        feed = _create_record_feed(Tables(spark, sf_dir), staging_dir)
        for max_batches in (BATCHES_BEFORE_STOP, None):
            consumer = ArchiveConsumer(feed.stream(), folder)
            drain(consumer.writer(), arrivals=feed.arrivals(max_batches))
    return consumer.summary()


def stream_topic_throughput(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track each topic's hourly record and byte counts, and the load on its busiest partition."""
    tables = Tables(spark, sf_dir)
    # State size scales with the number of partitions and hours, not with the record count.
    with temporary_folder(spark, "source") as tmp_dir, session_settings(
        spark, state_store_settings(tables["topics"])
    ):
        feed = _create_record_feed(tables, tmp_dir)
        monitor = ThroughputMonitor(
            feed.stream(), create_work_folder(spark, "throughput")
        )
        drain(monitor.writer(), arrivals=feed.arrivals())
    return monitor.read()


def stream_overdue_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the source and topic streams and count, per file, the rows not sent within six hours."""
    tables = Tables(spark, sf_dir)
    messages_df = encode_source_messages(
        tables.stream("source_rows"), ID_COLUMN, DATA_COLUMNS
    )
    monitor = OverdueRowMonitor(
        messages_df.join(tables["source_files"], "file_id"),
        tables.stream("topic_records"),
        create_work_folder(spark, "overdue"),
        DUE_EARLY,
        DUE_LATE,
    )
    drain(monitor.writer())
    return monitor.read()


def _create_record_feed(tables: Tables, folder: SharedPath) -> MicroBatchFeed:
    """Hash all topic records into evenly sized micro-batches, so they arrive out of offset and time order."""
    records_df = tables["topic_records"]
    return MicroBatchFeed(
        records_df,
        F.pmod(F.hash(*OFFSET_KEYS), RECORD_INSTALMENTS),
        records_df.columns,
        folder,
    )
