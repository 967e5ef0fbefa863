"""Resume stopped jobs in bulk from checkpoints supplied as tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from onceward.functions.journal_bodies import with_base_offsets
from onceward.functions.routing import Offsets
from onceward.plans.history import BATCH_KEYS
from onceward.runtime.parquet import read_parquet
from onceward.runtime.paths import Location, SharedPath
from onceward.runtime.session import create_local_dataframe
from onceward.sources.staging import write_if_absent
from onceward.streaming.journal import OffsetJournal
from onceward.topics.store import TopicStore
from onceward.topics.writer import write_topics

log = logging.getLogger(__name__)

_BATCH_SCHEMA = "topic string, batch_id long"


class RestartResult(NamedTuple):
    """The number of records sent by a restart, and the reason for each topic it refused to resume."""

    sent: int
    refused: dict[str, str]


class RestartJob:
    """Completes each topic's uncommitted batch, then delivers its unread files as a new batch.

    The input tables are read-only. New state is stored in ``folder``. The write order makes a restart safe
    to interrupt: a batch's file assignments, then its journal entry, its records and its commit marker.
    All topics share a few Spark jobs; the driver collects only one row per topic and one count per partition.
    """

    def __init__(
        self,
        topics: DataFrame,
        rows: DataFrame,
        files: DataFrame,
        journal: DataFrame,
        commits: DataFrame,
        store: TopicStore,
        folder: Location,
    ):
        self._spark = store.spark
        self._topics = topics
        self._rows = rows
        self._files = files
        self._old_journal = journal
        self._old_commits = commits
        self._store = store
        self._folder = SharedPath(self._spark, folder)
        self._assignments = (self._folder / "files").make_folder()

    def run(self) -> RestartResult:
        jobs = self._last_batches()
        open_batches, saved_offsets, refused = {}, {}, {}
        for job in jobs:
            if job.last_id is None or self.is_committed(job.topic, job.last_id):
                continue
            if job.last_id != job.batch_id:
                open_batches[job.topic] = job.last_id
            elif job.committed_at is not None:
                continue
            elif job.body is not None and job.bases is None:
                refused[job.topic] = (
                    f"the journal entry of open batch {job.last_id} is unreadable"
                )
            else:
                open_batches[job.topic] = job.last_id
                if job.bases is not None:
                    saved_offsets[job.topic] = dict(enumerate(job.bases))
        resume_result = self._deliver(open_batches, saved_offsets)
        refused |= resume_result.refused

        backlog = {
            job.topic: 0 if job.last_id is None else job.last_id + 1
            for job in jobs
            if job.unread_files and job.topic not in refused
        }
        self._assign_unread_files(backlog)
        backlog_result = self._deliver(backlog, {})
        refused |= backlog_result.refused
        for topic, reason in sorted(refused.items()):
            log.warning("not resuming %s: %s", topic, reason)
        return RestartResult(resume_result.sent + backlog_result.sent, refused)

    def journal(self, topic: str) -> OffsetJournal:
        """Return the journal where restarts save base offsets for batches that had no entry."""
        return OffsetJournal(self._spark, self._folder, topic)

    def is_committed(self, topic: str, batch_id: int) -> bool:
        """Return whether a restart has committed this batch."""
        return self._commit_file(topic, batch_id).exists()

    def _commit_file(self, topic: str, batch_id: int) -> SharedPath:
        return self._folder / f"commits-{quote(topic, safe='')}" / batch_id

    def _current_files(self) -> DataFrame:
        """Return the files table with ``new_batch_id``, the batch assigned by a restart, if any."""
        assignments = read_parquet(self._assignments, "file_id long, new_batch_id long")
        return self._files.join(assignments, "file_id", "left")

    def _last_batches(self) -> list[Row]:
        """Collect each topic's last checkpointed ``batch_id``, its journal entry and commit, and the latest id overall.

        Journal entries and commits after that batch in the old checkpoint refer to no files and are ignored.
        """
        last_batches = (
            self._current_files()
            .groupBy("topic")
            .agg(
                F.max("batch_id").alias("batch_id"),
                F.max(F.coalesce("batch_id", "new_batch_id")).alias("last_id"),
                F.count_if(F.coalesce("batch_id", "new_batch_id").isNull()).alias(
                    "unread_files"
                ),
            )
            .join(self._topics, "topic", "left_semi")
        )
        joined = last_batches.join(self._old_journal, BATCH_KEYS, "left").join(
            self._old_commits, BATCH_KEYS, "left"
        )
        return with_base_offsets(joined).collect()

    def _assign_unread_files(self, batches: Mapping[str, int]) -> None:
        if batches:
            unread_files = self._current_files().where(
                F.coalesce("batch_id", "new_batch_id").isNull()
            )
            next_ids = create_local_dataframe(
                self._spark, batches.items(), "topic string, next_id long"
            )
            assignments = unread_files.join(next_ids, "topic").select(
                "file_id", F.col("next_id").alias("new_batch_id")
            )
            write_if_absent(assignments, self._assignments, uuid4().hex)

    def _deliver(
        self, batches: Mapping[str, int], saved_offsets: Mapping[str, Offsets]
    ) -> RestartResult:
        """Send and commit one batch per topic, using ``saved_offsets`` or falling back to the restart journal."""
        if not batches:
            return RestartResult(0, {})
        base_offsets = {
            topic: saved_offsets.get(topic)
            or self.journal(topic).bases_for(
                batch_id, self._store.topic(topic).end_offsets
            )
            for topic, batch_id in batches.items()
        }
        batch_files = (
            self._current_files()
            .select(
                "file_id",
                "topic",
                F.coalesce("batch_id", "new_batch_id").alias("batch_id"),
            )
            .join(
                create_local_dataframe(self._spark, batches.items(), _BATCH_SCHEMA),
                BATCH_KEYS,
                "left_semi",
            )
        )
        result = RestartResult(
            *write_topics(
                self._rows.join(batch_files, "file_id"), self._store, base_offsets
            )
        )
        for topic in batches.keys() - result.refused.keys():
            self._commit_file(topic, batches[topic]).write_text("")
        return result
