"""Tests for the Kafka adapter using a mocked client package. No broker is involved."""

from __future__ import annotations

import sys
from datetime import UTC, datetime
from functools import partial
from itertools import count
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from onceward import ConfigError, JobConfig, KafkaTopic, UnknownTopic, run_job
from onceward.jobs.ingest import open_topic
from onceward.runtime.session import create_local_dataframe
from onceward.topics.client import build_client_settings
from onceward.topics.kafka import KafkaClient
from onceward.topics.records import RECORD_COLUMNS
from tests import kafka_stub
from tests.small_rows import expected_records, job_settings, make_labelled_rows, land


@pytest.fixture
def kafka(monkeypatch):
    """Mock ``confluent_kafka`` with an ``orders`` topic whose two partitions have end offset 40."""
    mock_kafka = Mock(
        KafkaException=type("KafkaException", (Exception,), {}), failure=None
    )
    offsets = count(40)
    consumer = mock_kafka.Consumer.return_value
    admin = mock_kafka.admin.AdminClient.return_value
    mock_kafka.TopicPartition = kafka_stub.TopicPartition
    admin.list_offsets.side_effect = lambda partitions, **_: dict.fromkeys(
        partitions, Mock(result=lambda: Mock(offset=40))
    )
    admin.list_topics.return_value.topics = {
        "orders": Mock(error=None, partitions={0: None, 1: None}),
        "other": Mock(error="unknown topic"),
    }
    consumer.get_watermark_offsets.return_value = (3, 40)
    mock_kafka.Producer.return_value.produce.side_effect = (
        lambda topic, on_delivery, **message: on_delivery(
            mock_kafka.failure, Mock(offset=Mock(return_value=next(offsets)))
        )
    )
    monkeypatch.setitem(sys.modules, "confluent_kafka", mock_kafka)
    monkeypatch.setitem(sys.modules, "confluent_kafka.admin", mock_kafka.admin)
    return mock_kafka


def test_send_produces_to_given_partition_and_returns_offsets(kafka):
    assert KafkaClient(build_client_settings()).send(
        "orders", 1, [(None, b"a"), (None, b"b")]
    ) == [40, 41]
    calls = kafka.Producer.return_value.produce.call_args_list
    assert [
        (*call.args, call.kwargs["partition"], call.kwargs["value"]) for call in calls
    ] == [
        ("orders", 1, b"a"),
        ("orders", 1, b"b"),
    ]
    kafka.Producer.assert_called_once_with(build_client_settings())


@pytest.mark.parametrize("retriable", [True, False])
def test_only_retriable_failures_raise_connection_error(kafka, retriable):
    kafka.failure = Mock(retriable=Mock(return_value=retriable))
    with pytest.raises(ConnectionError if retriable else kafka.KafkaException):
        KafkaClient(build_client_settings()).send("orders", 0, [(None, b"a")])


def test_configured_job_fetches_end_offsets_in_one_request_without_producer(
    spark, kafka, tmp_path
):
    target_settings = {"topic-store": None, "bootstrap-servers": "broker:9092"}
    settings = (
        job_settings(tmp_path)
        | target_settings
        | {"client-options": {"security": {"protocol": "SSL"}}}
    )
    topic = open_topic(spark, JobConfig.from_mapping({"stream-uploading": settings}))

    assert topic.end_offsets() == {0: 40, 1: 40}
    (admin_settings,) = kafka.admin.AdminClient.call_args.args
    assert (
        admin_settings["bootstrap.servers"],
        admin_settings["security.protocol"],
    ) == ("broker:9092", "SSL")
    assert not admin_settings.keys() & {
        "acks",
        "retries",
        "enable.idempotence",
        "enable.gapless.guarantee",
    }
    kafka.admin.AdminClient.return_value.list_offsets.assert_called_once()
    kafka.Consumer.assert_not_called()
    kafka.Producer.assert_not_called()


def test_consumer_is_closed_if_it_was_opened(kafka):
    client = KafkaClient(build_client_settings())
    assert client.end_offset("orders", 0) == 40
    client.close()
    kafka.Consumer.return_value.close.assert_called_once()


def test_configured_job_end_to_end(spark, tmp_path):
    stub = kafka_stub.RecordingKafkaStub(tmp_path / "recorded")
    source_dir = tmp_path / "source"
    settings = job_settings(tmp_path, options={"maxFilesPerTrigger": 2})
    config = {
        "stream-uploading": settings
        | {"topic-store": None, "bootstrap-servers": str(stub.folder)}
    }
    run = partial(run_job, spark, config, connect=kafka_stub.connect)
    batches = [
        make_labelled_rows(range(11)),
        *(make_labelled_rows(range(start, start + 10)) for start in (11, 21, 31)),
    ]

    for batch_id in (0, 1):
        land(source_dir, batches[batch_id])
        assert run() == {batch_id: len(batches[batch_id])}
    assert stub.records() == expected_records(*batches[:2], width=2)

    land(source_dir, batches[2])
    with stub.refusing(0, 14), pytest.raises(StreamingQueryException):
        run()
    assert [len(stub.values(partition)) for partition in (0, 1)] == [14, 10]
    assert run() == {2: 7}

    land(source_dir, batches[3])
    assert run() == {3: 10}
    for commit_file in (tmp_path / "checkpoint" / "commits").glob("*3*"):
        commit_file.unlink()
    assert run() == {3: 0}
    assert stub.records() == expected_records(*batches, width=2)

    for row in make_labelled_rows(range(41, 51)):
        land(source_dir, [row])
    assert run() == dict.fromkeys(range(4, 9), 2)
    assert run() == {}
    expected_without_offsets = sorted(
        record[::2]
        for record in expected_records(make_labelled_rows(range(51)), width=2)
    )
    assert sorted(record[::2] for record in stub.records()) == expected_without_offsets


def test_rejects_unknown_topic(spark, kafka):
    with pytest.raises(UnknownTopic):
        KafkaTopic(spark, "other", "broker:9092").end_offsets()


def test_missing_dependency_error_names_package(spark, monkeypatch):
    monkeypatch.setitem(sys.modules, "confluent_kafka", None)
    with pytest.raises(ConfigError, match="confluent-kafka"):
        KafkaTopic(spark, "orders", "broker:9092").end_offsets()


def test_read_between_passes_only_requested_offsets_to_connector(spark, monkeypatch):
    record = (None, b"a", "orders", 1, 7, datetime(2025, 3, 3, tzinfo=UTC))
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    mock_load = Mock(return_value=create_local_dataframe(spark, [record], schema))
    monkeypatch.setattr(DataFrameReader, "load", mock_load)

    records_df = KafkaTopic(spark, "orders", "broker:9092").read_between(
        {1: 7}, {0: 3, 1: 8}
    )
    assert records_df.columns == RECORD_COLUMNS
    assert mock_load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "assign": '{"orders": [1]}',
        "startingOffsets": '{"orders": {"1": 7}}',
        "endingOffsets": '{"orders": {"1": 8}}',
    }
