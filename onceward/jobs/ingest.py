"""Config-driven ingestion: stream a source into a topic exactly once and stop when it is drained."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onceward.errors import ConfigError, EmptySource
from onceward.functions.routing import partition_for_id
from onceward.jobs.config import JobConfig
from onceward.jobs.schemas import SchemaHistory
from onceward.sources.json_lines import corrupt_column
from onceward.streaming.journal import OffsetJournal
from onceward.streaming.sink import ExactlyOnceSink
from onceward.topics.base import Topic
from onceward.topics.client import ClientFactory
from onceward.topics.kafka import KafkaClient, KafkaTopic
from onceward.topics.quarantine import Quarantine, exceeds_size_limit
from onceward.topics.store import TopicStore

log = logging.getLogger(__name__)


def run_job(
    spark: SparkSession,
    config: JobConfig | Mapping[str, Any],
    topic: Topic | None = None,
    arrivals: Iterable | None = None,
    connect: ClientFactory = KafkaClient,
) -> dict[int, int]:
    """Deliver source data added since the last run and return the number of rows sent per batch.

    ``topic`` overrides the configured topic, e.g. for a dry run; ``connect`` overrides only its client library.
    If the source schema has changed since a batch was interrupted, that batch is first completed with the old
    schema: different types would change row partitioning and ordering, so the wrong rows would be skipped. For a
    backfill, each iteration of ``arrivals`` lands more input, which the same run delivers as a separate batch.
    """
    if not isinstance(config, JobConfig):
        config = JobConfig.from_mapping(config)
    topic = topic or open_topic(spark, config, connect)
    log.info(
        "delivering to %s, which has %d partitions",
        topic.name,
        len(topic.end_offsets()),
    )
    try:
        schema = config.source.resolve_schema(spark)
    except EmptySource as error:
        log.warning("%s: %s", topic.name, error)
        return {}
    stream = config.source.with_schema(schema).stream(spark)
    _validate_id_column(stream, config.encoding.id_column)

    journal = OffsetJournal(spark, config.checkpoint_dir, topic.name)
    sent_counts = {}

    def create_sink(df: DataFrame) -> ExactlyOnceSink:
        return ExactlyOnceSink(
            topic,
            journal,
            config.encoding,
            quarantine=open_quarantine(config, df),
            verify_replays=config.verify_replays,
            on_batch=lambda batch_id, report: sent_counts.update(
                {batch_id: sum(part.sent for part in report)}
            ),
        )

    schema_history = SchemaHistory(journal.checkpoint_dir)
    previous_schema = schema_history.latest()
    if schema is not None and schema != previous_schema:
        if previous_schema is not None and journal.has_open_batch():
            log.info(
                "%s: finishing the interrupted batch under its old schema", topic.name
            )
            replay_stream = config.source.with_schema(previous_schema).stream(spark)
            create_sink(replay_stream).drain(replay_stream, one_batch=True)
        schema_history.add(schema)
    create_sink(stream).drain(stream, arrivals=arrivals)
    log.info(
        "%s is up to date: %d rows in %d batches",
        topic.name,
        sum(sent_counts.values()),
        len(sent_counts),
    )
    return sent_counts


def _validate_id_column(stream: DataFrame, id_column: str) -> None:
    try:
        stream.select(partition_for_id(id_column, 1))
    except AnalysisException as error:
        raise ConfigError(
            f"cannot route {stream.schema.simpleString()} by {id_column}"
        ) from error


def open_topic(
    spark: SparkSession, config: JobConfig, connect: ClientFactory = KafkaClient
) -> Topic:
    if config.topic_store is not None:
        return TopicStore(spark, config.topic_store).topic(config.target_topic)
    return KafkaTopic(
        spark,
        config.target_topic,
        config.bootstrap_servers,
        config.client_options,
        config.reader_options,
        connect,
        send_log_dir=config.send_log_dir,
        check_last_record=config.check_last_record,
    )


def open_quarantine(config: JobConfig, source: DataFrame) -> Quarantine | None:
    """Return a quarantine for corrupt records and oversized rows, or None if it is not configured."""
    if config.quarantine_dir is None:
        return None
    is_invalid = F.lit(False)
    corrupt_field = corrupt_column(config.source.options)
    if source.columns.count(corrupt_field) > 1:
        raise ConfigError(
            f"the source has a member {corrupt_field} of its own; set the option columnNameOfCorruptRecord"
        )
    if corrupt_field in source.columns:
        is_invalid |= F.col(corrupt_field).isNotNull()
    if config.max_message_bytes is not None:
        is_invalid |= exceeds_size_limit(config.max_message_bytes, config.encoding)
    return Quarantine(config.quarantine_dir, is_invalid)
