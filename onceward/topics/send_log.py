"""Audit log of send attempts, with one row per partition connection.

Tasks write directly to a shared folder, so the log survives when Spark discards the output of a failed task or run.
"""

from __future__ import annotations

import json
import logging
import socket
from dataclasses import dataclass, field
from datetime import UTC, datetime
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onceward.runtime.paths import Location, SharedPath

log = logging.getLogger(__name__)

_SCHEMA = (
    "attempt_id long, topic string, batch_id long, partition_no int, client_id string, worker string, "
    "base_offset long, seen_offset long, started_at timestamp, "
    "ended_at timestamp, sent_records long, sent_bytes long, outcome string"
)
_COMPLETION_FIELDS = ("ended_at", "sent_records", "sent_bytes", "outcome")


def _now() -> str:
    return datetime.now(UTC).isoformat()


@dataclass
class SendAttempt:
    """Metadata and metrics for one connection.

    ``seen_offset`` is the end offset observed on connecting. Only acknowledged messages count as sent.
    """

    topic: str
    batch_id: int
    partition_no: int
    client_id: str
    base_offset: int
    seen_offset: int
    sent_records: int = 0
    sent_bytes: int = 0
    attempt_id: int = field(default_factory=lambda: uuid4().int % 2**62)
    worker: str = field(default_factory=socket.gethostname)
    started_at: str = field(default_factory=_now)


@dataclass(frozen=True)
class SendLog:
    """Logs attempts to the folder ``uri``; None disables logging. A failed log write never fails a delivery."""

    uri: str | None = None

    def started(self, attempt: SendAttempt) -> None:
        self._save(attempt, "start", dict.fromkeys(_COMPLETION_FIELDS))

    def ended(self, attempt: SendAttempt, outcome: str) -> None:
        self._save(attempt, "end", {"ended_at": _now(), "outcome": outcome})

    def _save(
        self, attempt: SendAttempt, event_type: str, completion_fields: dict
    ) -> None:
        if self.uri is None:
            return
        file_name = f"{attempt.attempt_id}-{event_type}.json"
        try:
            fs, folder = FileSystem.from_uri(self.uri)
            with fs.open_output_stream(f"{folder}/_{file_name}") as temp_file:
                temp_file.write(json.dumps(vars(attempt) | completion_fields).encode())
            fs.move(f"{folder}/_{file_name}", f"{folder}/{file_name}")
        except OSError as error:
            log.warning("could not log %s in %s: %s", attempt, self.uri, error)


def read_send_log(spark: SparkSession, folder: Location) -> DataFrame:
    """Read the send log as one row per attempt. ``outcome`` is ``ok`` or ``failed``.

    If the sender is still running or has crashed, ``ended_at``, ``outcome`` and both sent counters are null.
    """
    events = spark.read.schema(_SCHEMA).json(
        str(SharedPath(spark, folder).make_folder())
    )
    group_columns = [name for name in events.columns if name not in _COMPLETION_FIELDS]
    return events.groupBy(*group_columns).agg(
        *(F.max(name).alias(name) for name in _COMPLETION_FIELDS)
    )
