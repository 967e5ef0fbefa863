"""Fault injection helpers that make a delivery fail at a chosen point."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from onceward.errors import OncewardError
from onceward.functions.routing import Offsets
from onceward.plans.delivery import DeliveryPlan
from onceward.runtime.paths import SharedPath
from onceward.streaming.fanout import FanOutSink
from onceward.streaming.journal import OffsetJournal
from onceward.streaming.sink import BatchSink
from onceward.topics.base import AppendResult, Topic
from onceward.topics.capture import CaptureClient
from onceward.topics.client import Message


class InjectedCrash(OncewardError):
    """A simulated crash raised by a recovery drill."""


class CrashingTopic(Topic):
    """Topic wrapper that crashes in batch ``batch_id`` after appending the records matching ``gets_through``."""

    def __init__(self, topic: Topic, batch_id: int, gets_through: Column):
        self.name = topic.name
        self.one_writer_per_partition = topic.one_writer_per_partition
        self.checks_last_record = topic.checks_last_record
        self._topic = topic
        self._batch_id = batch_id
        self._gets_through = gets_through

    def end_offsets(self) -> dict[int, int]:
        return self._topic.end_offsets()

    def append(self, plan: DeliveryPlan) -> dict[int, AppendResult]:
        if plan.batch_id != self._batch_id:
            return self._topic.append(plan)
        self._topic.append(plan.where(self._gets_through))
        raise InjectedCrash(f"while sending batch {plan.batch_id}")

    def read(self) -> DataFrame:
        return self._topic.read()


class CrashingJournal(OffsetJournal):
    """Offset journal that crashes halfway through writing the entry for batch ``batch_id``."""

    def __init__(self, journal: OffsetJournal, batch_id: int):
        super().__init__(
            journal.checkpoint_dir.spark, journal.checkpoint_dir, journal.topic
        )
        self._batch_id = batch_id

    def _write_draft(self, temp_path: SharedPath, name: str, text: str) -> None:
        if name == str(self._batch_id):
            temp_path.write_text(text[: len(text) // 2])
            raise InjectedCrash(f"while saving the entry of batch {name}")
        temp_path.write_text(text)


class CrashingFanOut(FanOutSink):
    """Fan-out sink that crashes in batch ``batch_id`` after writing to half of the topics it has rows for."""

    def __init__(self, batch_id: int, *args, **options):
        super().__init__(*args, **options)
        self._batch_id = batch_id

    def _serve(self, topic_dfs: dict[int, DataFrame], batch_id: int) -> None:
        if batch_id != self._batch_id:
            return super()._serve(topic_dfs, batch_id)
        super()._serve(
            {
                topic_index: topic_dfs[topic_index]
                for topic_index in sorted(topic_dfs)[1::2]
            },
            batch_id,
        )
        raise InjectedCrash(f"between the topics of batch {batch_id}")


class DisconnectingClient(CaptureClient):
    """Client that disconnects on the first attempt once a partition reaches its offset in ``disconnect_offsets``."""

    def __init__(
        self,
        disconnect_offsets: Offsets,
        folder: str,
        partition_count: int,
        settings: Mapping[str, str],
    ):
        super().__init__(folder, partition_count, settings)
        self._fatal = (
            disconnect_offsets if self.client_id.endswith("-attempt-1") else {}
        )
        self._room: dict[int, int] = {}

    def send(
        self, topic: str, partition_no: int, messages: Sequence[Message]
    ) -> list[int]:
        if partition_no not in self._fatal:
            return super().send(topic, partition_no, messages)
        if partition_no not in self._room:
            self._room[partition_no] = self._fatal[partition_no] - self.end_offset(
                topic, partition_no
            )
        offsets = super().send(
            topic, partition_no, messages[: max(self._room[partition_no], 0)]
        )
        self._room[partition_no] -= len(offsets)
        if len(offsets) < len(messages):
            raise ConnectionError(f"lost the connection to {topic}[{partition_no}]")
        return offsets


def run_until_crash(
    sink: BatchSink,
    stream: DataFrame,
    output_mode: str = "append",
    arrivals: Iterable | None = None,
) -> bool:
    """Run the stream. Return True if an injected crash stopped it, or False if it completed."""
    try:
        sink.drain(stream, output_mode, arrivals=arrivals)
    except InjectedCrash:
        return True
    return False
