"""Rebuild a job's checkpoint when the old one is lost or can no longer be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onceward.errors import ConfigError, ensure
from onceward.jobs.backfill import find_missing_messages
from onceward.jobs.config import JobConfig
from onceward.jobs.ingest import open_quarantine, open_topic
from onceward.plans.delivery import PassthroughEncoding, Encoding
from onceward.runtime.paths import SharedPath
from onceward.runtime.scratch import materialize, temporary_tables
from onceward.streaming.sink import create_batch_writer, drain
from onceward.topics.base import Topic
from onceward.topics.writer import write_batch


def recover_job(
    spark: SparkSession, config: JobConfig, topic: Topic | None = None
) -> int:
    """Backfill source rows missing from the topic and create a checkpoint covering the entire source.

    Returns the number of rows sent. The checkpoint is published only after the backfill completes, so
    an interrupted recovery is safe to rerun. Messages are compared byte for byte: a row is resent if
    its record has expired or the current schema encodes it differently.
    """
    checkpoint = SharedPath(spark, config.checkpoint_dir)
    # The entire source is revalidated, so reusing a quarantine directory would duplicate its rows.
    for folder in (config.checkpoint_dir, config.quarantine_dir):
        if folder is not None and SharedPath(spark, folder).exists():
            raise ConfigError(
                f"{folder} exists; a recovery needs a new checkpoint-dir and quarantine-dir"
            )
    topic, stream, sent_counts = (
        topic or open_topic(spark, config),
        config.source.stream(spark),
        [],
    )
    quarantine = open_quarantine(config, stream)

    def backfill_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = quarantine.screen(batch_df, batch_id) if quarantine else batch_df
        sent_counts.append(send_missing(valid_df, topic, config.encoding))

    with checkpoint.parent().draft("recovering") as temp_checkpoint:
        # Process all files in a single batch, ignoring any rate limit in the source options.
        drain(
            create_batch_writer(stream, temp_checkpoint, backfill_batch), one_batch=True
        )
        ensure(
            temp_checkpoint.publish_as(checkpoint),
            f"another job created {checkpoint} during the recovery",
        )
    return sum(sent_counts)


def send_missing(df: DataFrame, topic: Topic, encoding: Encoding | str) -> int:
    """Append the rows of ``df`` missing from ``topic`` (a multiset difference) and return the number sent."""
    encoding = Encoding.of(encoding)
    base_offsets = topic.end_offsets()
    messages = df.select(
        F.lit(topic.name).alias("topic"),
        F.col(encoding.id_column).alias("id"),
        encoding.payload().cast("binary").alias("msg_value"),
    )
    with temporary_tables():
        missing_df = materialize(find_missing_messages(messages, topic.records()))
        return sum(
            result.sent
            for result in write_batch(
                missing_df, topic, PassthroughEncoding("id"), base_offsets
            )
        )
