"""Apache Kafka delivery target.

Writing requires the ``confluent-kafka`` package on every node; reading requires Spark's Kafka
connector. The connector's built-in sink is unsuitable because it does not report offsets and a
retried task sends duplicates.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property, partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from onceward.errors import ConfigError, UnknownTopic
from onceward.functions.routing import Offsets
from onceward.topics.broker import BrokerTopic
from onceward.topics.client import ORDERED_DELIVERY_SETTINGS, ClientFactory, Message

_TIMEOUT_SECONDS = 600
# If a message fails permanently, the messages queued behind it must not take its offset.
_GAPLESS_SETTINGS = {"enable.gapless.guarantee": "true"}
_PRODUCER_ONLY_KEYS = {*ORDERED_DELIVERY_SETTINGS, *_GAPLESS_SETTINGS, "retries"}


class KafkaClient:
    """A ``Client`` on top of ``confluent-kafka``. Producer and consumer are opened when first needed."""

    def __init__(self, settings: Mapping[str, str]):
        try:
            import confluent_kafka.admin
        except ImportError as exc:
            raise ConfigError(
                "writing to Kafka needs the confluent-kafka package"
            ) from exc
        self._kafka = confluent_kafka
        self._settings = dict(settings)
        self._read_up_to: tuple[str, int, int] | None = None
        self._shared = {
            key: value
            for key, value in settings.items()
            if key not in _PRODUCER_ONLY_KEYS
        }

    @cached_property
    def _consumer(self):
        """A consumer with manual partition assignment that never joins its group or commits offsets."""
        overrides = {
            "isolation.level": "read_uncommitted",
            "enable.auto.commit": "false",
            "auto.offset.reset": "error",
        }
        return self._kafka.Consumer(
            {"group.id": "onceward", **self._shared, **overrides}
        )

    @cached_property
    def _producer(self):
        return self._kafka.Producer(self._settings)

    def end_offsets(self, topic: str) -> dict[int, int]:
        admin = self._kafka.admin.AdminClient(self._shared)
        with self._retriable_as_connection_error():
            metadata = admin.list_topics(topic, timeout=_TIMEOUT_SECONDS).topics[topic]
            if metadata.error is not None:
                raise UnknownTopic(f"cannot use topic {topic!r}: {metadata.error}")
            latest = self._kafka.admin.OffsetSpec.latest()
            offset_specs = {
                self._kafka.TopicPartition(topic, p): latest
                for p in sorted(metadata.partitions)
            }
            futures = admin.list_offsets(offset_specs, request_timeout=_TIMEOUT_SECONDS)
            return {
                tp.partition: future.result().offset for tp, future in futures.items()
            }

    def end_offset(self, topic: str, partition_no: int) -> int:
        partition = self._kafka.TopicPartition(topic, partition_no)
        with self._retriable_as_connection_error():
            watermarks = self._consumer.get_watermark_offsets(
                partition, timeout=_TIMEOUT_SECONDS, cached=False
            )
        if watermarks is None:
            raise ConnectionError(f"no end offset for {topic}[{partition_no}] in time")
        return watermarks[1]

    def fetch(
        self, topic: str, partition_no: int, start: int, end: int
    ) -> dict[int, Message]:
        messages = {}
        with self._retriable_as_connection_error():
            if self._read_up_to != (topic, partition_no, start):
                self._consumer.assign(
                    [self._kafka.TopicPartition(topic, partition_no, start)]
                )
            while start < end:
                message = self._consumer.poll(_TIMEOUT_SECONDS)
                if message is None:
                    raise ConnectionError(
                        f"no record at {topic}[{partition_no}], offset {start}, in time"
                    )
                if message.error() is not None:
                    raise self._kafka.KafkaException(message.error())
                messages[message.offset()], start = (
                    message.key(),
                    message.value(),
                ), message.offset() + 1
        self._read_up_to = (topic, partition_no, start)
        return messages

    def send(
        self, topic: str, partition_no: int, messages: Sequence[Message]
    ) -> list[int]:
        delivery_reports: list = [None] * len(messages)

        def record_delivery(index: int, error, message) -> None:
            delivery_reports[index] = (error, message)

        with self._retriable_as_connection_error():
            for index, (key, value) in enumerate(messages):
                self._producer.produce(
                    topic,
                    value=value,
                    key=key,
                    partition=partition_no,
                    on_delivery=partial(record_delivery, index),
                )
            self._producer.flush()
            for error, _ in delivery_reports:
                if error is not None:
                    raise self._kafka.KafkaException(error)
        return [message.offset() for _, message in delivery_reports]

    def flush(self) -> None:
        if "_producer" in vars(self):
            self._producer.flush()

    def close(self) -> None:
        vars(self).pop("_producer", None)
        if "_consumer" in vars(self):
            vars(self).pop("_consumer").close()

    @contextmanager
    def _retriable_as_connection_error(self) -> Iterator[None]:
        try:
            yield
        except self._kafka.KafkaException as exc:
            error = exc.args[0]
            error_codes = self._kafka.KafkaError
            if error.retriable() or error.code() in (
                error_codes._TRANSPORT,
                error_codes._ALL_BROKERS_DOWN,
            ):
                raise ConnectionError(str(error)) from exc
            raise


class KafkaTopic(BrokerTopic):
    """An existing Kafka topic.

    ``options`` configures the producer client and ``reader_options`` configures Spark's connector; the two
    use different keys for their security settings. Pass ``connect`` to use another client library.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        bootstrap_servers: str,
        options: Mapping[str, str] | None = None,
        reader_options: Mapping[str, str] | None = None,
        connect: ClientFactory = KafkaClient,
        **broker_kwargs,
    ):
        settings = {
            "bootstrap.servers": bootstrap_servers,
            **_GAPLESS_SETTINGS,
            **(options or {}),
        }
        super().__init__(spark, name, connect, settings, **broker_kwargs)
        self._reader_options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(reader_options or {}),
        }

    def read(self) -> DataFrame:
        return self._load(
            self.spark.read, subscribe=self.name, startingOffsets="earliest"
        )

    def read_between(self, start_offsets: Offsets, end_offsets: Offsets) -> DataFrame:
        """Read an offset range using source options, because the connector does not support filter pushdown."""
        return self._load(
            self.spark.read,
            assign=json.dumps({self.name: list(start_offsets)}),
            startingOffsets=json.dumps({self.name: dict(start_offsets)}),
            endingOffsets=json.dumps(
                {self.name: {p: end_offsets[p] for p in start_offsets}}
            ),
        )

    def read_stream(self, **options: str) -> DataFrame:
        """Read the topic as a stream, starting from the earliest offsets by default."""
        options = {"subscribe": self.name, "startingOffsets": "earliest", **options}
        return self._load(self.spark.readStream, **options)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, **options: str
    ) -> DataFrame:
        return from_connector(
            reader.load(format="kafka", **{**self._reader_options, **options})
        )


def from_connector(df: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to those that the audits and consumers expect."""
    return df.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("log_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("sent_at"),
    )
