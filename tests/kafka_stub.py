"""A Kafka client stub with two partitions that records produced messages in one line-delimited file per partition."""

from __future__ import annotations

import sys
from collections import namedtuple
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace as Stub
from unittest.mock import Mock, patch

from pyspark import cloudpickle

from onceward.topics.kafka import KafkaClient

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TopicPartition = namedtuple("TopicPartition", "topic partition offset", defaults=[None])


class RecordingKafkaStub:
    def __init__(self, folder: Path):
        self.folder = folder
        folder.mkdir(exist_ok=True)

    def values(self, partition: int) -> list[bytes]:
        file = self.folder / str(partition)
        return file.read_bytes().splitlines() if file.exists() else []

    def records(self) -> list[tuple]:
        return [
            (partition, offset, value.decode())
            for partition in (0, 1)
            for offset, value in enumerate(self.values(partition))
        ]

    @contextmanager
    def refusing(self, partition: int, offset: int):
        (marker_file := self.folder / f"refuse-{partition}-{offset}").touch()
        yield
        marker_file.unlink()

    def produce(self, topic, value, key, partition, on_delivery):
        offset = len(self.values(partition))
        if (self.folder / f"refuse-{partition}-{offset}").exists():
            raise RuntimeError("the test refuses this message")
        with (self.folder / str(partition)).open("ab") as file:
            file.write(value + b"\n")
        on_delivery(None, _message(offset, value))


def connect(settings) -> KafkaClient:
    """Create a KafkaClient backed by the stub, using ``bootstrap.servers`` as the recording directory."""
    recorder = RecordingKafkaStub(Path(settings["bootstrap.servers"]))
    mock_kafka = Mock(
        TopicPartition=TopicPartition,
        KafkaException=type("KafkaException", (Exception,), {}),
    )
    admin = mock_kafka.admin.AdminClient.return_value
    consumer = mock_kafka.Consumer.return_value

    def get_end_offset(tp: TopicPartition) -> int:
        return len(recorder.values(tp.partition))

    def assign(partitions: list[TopicPartition]) -> None:
        records = list(enumerate(recorder.values(partitions[0].partition)))
        consumer.poll.side_effect = [
            _message(*record) for record in records[partitions[0].offset :]
        ]

    admin.list_topics.return_value.topics = {
        "orders": Stub(error=None, partitions={0: None, 1: None})
    }
    admin.list_offsets = lambda partitions, **_: {
        tp: Mock(**{"result.return_value.offset": get_end_offset(tp)})
        for tp in partitions
    }
    consumer.get_watermark_offsets, consumer.assign = (
        lambda tp, **_: (0, get_end_offset(tp)),
        assign,
    )
    mock_kafka.Producer.return_value.produce = recorder.produce
    with patch.dict(
        sys.modules,
        {"confluent_kafka": mock_kafka, "confluent_kafka.admin": mock_kafka.admin},
    ):
        return KafkaClient(settings)


def _message(offset: int, value: bytes) -> Stub:
    return Stub(
        offset=lambda: offset, key=lambda: None, value=lambda: value, error=lambda: None
    )
