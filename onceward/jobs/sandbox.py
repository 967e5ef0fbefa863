"""An isolated topic, checkpoint and source directory for running a delivery end to end."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onceward.jobs.config import SECTION
from onceward.plans.delivery import Encoding
from onceward.runtime.paths import SharedPath
from onceward.runtime.scratch import temporary_folder, create_work_folder
from onceward.runtime.session import SHARED_CODEGEN_SETTINGS, session_settings
from onceward.sources import json_lines
from onceward.sources.staging import MicroBatchFeed
from onceward.sources.tables import DATA_COLUMNS
from onceward.streaming.journal import OffsetJournal
from onceward.streaming.sink import ExactlyOnceSink
from onceward.topics.base import Topic
from onceward.topics.store import TopicStore

TOPIC = "delivered"
PARTITIONS = 16


class Sandbox:
    """An isolated environment for a delivery job.

    The topic and checkpoint last until the application ends; ``source_dir`` is deleted when the ``with`` block exits.
    """

    def __init__(self, kept: SharedPath, source_dir: SharedPath, partitions: int):
        self.source_dir = source_dir
        self.checkpoint_dir = kept / "checkpoint"
        self.quarantine_dir = kept / "quarantine"
        self.store = TopicStore(kept.spark, kept / "topics")
        self.topic = self.store.create(TOPIC, partitions)
        self.journal = OffsetJournal(kept.spark, self.checkpoint_dir, TOPIC)

    def config(
        self,
        source_format: str,
        id_column: str,
        options: dict[str, Any] | None = None,
        schema: str | None = None,
        columns: dict[str, str] | None = None,
        settings: dict[str, Any] | None = None,
    ) -> dict[str, Any]:
        """Build the config for a job that writes to this topic. If ``schema`` is omitted, the job infers it."""
        source_config = {
            "format": source_format,
            "explicit-infer-schema": schema is None,
            "schema": schema,
            "columns": columns,
            "options": {"path": str(self.source_dir), **(options or {})},
        }
        job_config = {
            "source-config": source_config,
            "id-column": id_column,
            "topic-store": str(self.store.root),
            "target-topic": TOPIC,
            "checkpoint-dir": str(self.checkpoint_dir),
        }
        return {SECTION: {**job_config, **(settings or {})}}

    def json_lines_config(self, id_field: str) -> dict[str, Any]:
        """Build a job config that routes JSON lines by an integer field, regardless of its inferred type."""
        options = {json_lines.INTEGER_ID_OPTION: id_field}
        return self.config(
            json_lines.FORMAT,
            json_lines.INTEGER_ID_COLUMN,
            options,
            settings={"send-id": False},
        )

    def daily_feed(
        self, source_rows: DataFrame, columns: Sequence[str] = DATA_COLUMNS
    ) -> MicroBatchFeed:
        """Create a feed with one micro-batch per ``load_date``, none of them published to ``source_dir`` yet."""
        return MicroBatchFeed(
            source_rows, F.unix_date("load_date"), columns, self.source_dir
        )

    def sink(
        self, encoding: Encoding | str, topic: Topic | None = None, **options
    ) -> ExactlyOnceSink:
        """Create a new sink on this checkpoint, as a restarted job would."""
        return ExactlyOnceSink(topic or self.topic, self.journal, encoding, **options)

    def delivered(self, *columns: Column | str) -> DataFrame:
        """Read the topic, selecting each record's partition and offset followed by ``columns``."""
        return self.topic.read().select("partition_no", "log_offset", *columns)


@contextmanager
def sandbox(spark: SparkSession, partitions: int = PARTITIONS) -> Iterator[Sandbox]:
    with temporary_folder(spark, "source") as temp_dir, session_settings(
        spark, SHARED_CODEGEN_SETTINGS
    ):
        yield Sandbox(
            create_work_folder(spark, "delivery"), temp_dir / "files", partitions
        )


def routing_id(name: str, data_type: str = "long") -> Column:
    """Return a stored record's routing id with its original column name and type."""
    return F.col("routing_id").cast(data_type).alias(name)


def zero_offsets(partitions: int = PARTITIONS) -> dict[int, int]:
    """Return the base offsets for the first batch written to an empty topic."""
    return dict.fromkeys(range(partitions), 0)
