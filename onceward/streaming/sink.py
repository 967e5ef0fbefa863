"""Exactly-once streaming sink.

Spark replays an uncommitted micro-batch with the same ID and rows. The journal supplies the same
base offsets, so the replay builds the same plan and sends only the records missing from the topic.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from threading import Lock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from onceward.errors import OncewardError
from onceward.plans.delivery import Encoding
from onceward.runtime.paths import Location
from onceward.runtime.sizing import small_splits
from onceward.streaming.journal import OffsetJournal
from onceward.topics.base import Topic
from onceward.topics.quarantine import Quarantine
from onceward.topics.writer import DeliveryResult, write_batch

log = logging.getLogger(__name__)

# PySpark initializes its callback server on the first foreachBatch call, which is not thread-safe.
_callback_setup_lock = Lock()


class BatchSink(ABC):
    """A ``foreachBatch`` function bound to one checkpoint directory, where its journals are stored."""

    def __init__(self, checkpoint_dir: Location):
        self._checkpoint_dir = checkpoint_dir
        self._failure: OncewardError | None = None

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        try:
            self._deliver(batch_df, batch_id)
        except OncewardError as exc:
            self._failure = exc
            raise

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return an unstarted stream writer that uses this sink's checkpoint."""
        return create_batch_writer(stream_df, self._checkpoint_dir, self)

    def drain(
        self,
        df: DataFrame,
        output_mode: str = "append",
        one_batch: bool = False,
        arrivals: Iterable | None = None,
    ) -> None:
        """Stream ``df`` into this sink with the module-level ``drain``, re-raising any ``OncewardError`` unwrapped."""
        self._failure = None
        try:
            drain(self.writer(df).outputMode(output_mode), one_batch, arrivals)
        except StreamingQueryException:
            if self._failure is None:
                raise
            raise self._failure from None

    @abstractmethod
    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deliver a micro-batch that an earlier attempt may have partially or fully delivered."""


class ExactlyOnceSink(BatchSink):
    """A ``foreachBatch`` function that delivers every row of a stream to ``topic`` exactly once.

    See ``write_batch`` for ``quarantine`` and ``verify_replays``. ``on_batch`` is called with the batch ID
    and the per-partition delivery results before Spark commits the batch.
    """

    def __init__(
        self,
        topic: Topic,
        journal: OffsetJournal,
        encoding: Encoding | str,
        *,
        quarantine: Quarantine | None = None,
        verify_replays: bool = False,
        on_batch: Callable[[int, list[DeliveryResult]], None] | None = None,
    ):
        super().__init__(journal.checkpoint_dir)
        self._topic = topic
        self._journal = journal
        self._encoding = encoding
        self._quarantine = quarantine
        self._verify_replays = verify_replays
        self._on_batch = on_batch
        self._claimed_by: str | None = None

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = get_running_query_id(batch_df)
        log.info("%s, batch %d: run by query %s", self._topic.name, batch_id, query_id)
        if query_id != self._claimed_by:
            self._journal.claim(query_id, batch_id)
            self._claimed_by = query_id
        end_offsets = self._topic.end_offsets()
        base_offsets = self._journal.bases_for(batch_id, lambda: end_offsets)
        # A replay uses the partition count of its first attempt, even if partitions have been added since.
        results = write_batch(
            batch_df,
            self._topic,
            self._encoding,
            base_offsets,
            batch_id,
            width=len(base_offsets),
            quarantine=self._quarantine,
            verify_replays=self._verify_replays,
            ends=end_offsets,
        )
        if self._on_batch is not None:
            self._on_batch(batch_id, results)


def exactly_once(
    stream_df: DataFrame,
    topic: Topic,
    checkpoint_dir: Location,
    encoding: Encoding | str,
    **options,
) -> DataStreamWriter:
    """Attach an ``ExactlyOnceSink`` with the given ``options`` to a streaming DataFrame.

    The caller sets the trigger and output mode on the returned writer and starts it.
    """
    journal = OffsetJournal(stream_df.sparkSession, checkpoint_dir, topic.name)
    return ExactlyOnceSink(topic, journal, encoding, **options).writer(stream_df)


def get_running_query_id(batch_df: DataFrame) -> str:
    """Return the ID of the query delivering ``batch_df``, which is stable for the lifetime of the checkpoint."""
    return batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def create_batch_writer(
    stream_df: DataFrame,
    checkpoint_dir: Location,
    batch_handler: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Create an unstarted stream writer that passes each micro-batch and its ID to ``batch_handler``."""
    with _callback_setup_lock:
        return stream_df.writeStream.option(
            "checkpointLocation", str(checkpoint_dir)
        ).foreachBatch(batch_handler)


def drain(
    writer: DataStreamWriter, one_batch: bool = False, arrivals: Iterable | None = None
) -> None:
    """Process all available input, in as many micro-batches as the source requires, then stop the query.

    With ``one_batch``, stop after the first batch, which is the uncommitted one if the checkpoint has any.
    Each iteration of ``arrivals`` adds more input; it is advanced only after all earlier input is committed.
    """
    if arrivals is None:
        writer = (
            writer.trigger(once=True)
            if one_batch
            else writer.trigger(availableNow=True)
        )
    # Set the split size here, because a micro-batch is already split when it reaches the sink.
    with small_splits(writer._spark):
        query = writer.start()
        try:
            if arrivals is None:
                query.awaitTermination()
            else:
                query.processAllAvailable()
                for _ in arrivals:
                    query.processAllAvailable()
        finally:
            query.stop()
