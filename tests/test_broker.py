"""Tests for sending through a broker client: ordering, acknowledgements, retries and cleanup."""

from __future__ import annotations

import logging
import re
import sys
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext, cloudpickle

from onceward import CapturedTopic, ConfigError, OffsetMismatch, write_batch
from onceward.runtime.session import session_settings
from onceward.topics.capture import CaptureClient
from onceward.topics.client import build_client_settings
from onceward.topics.runs import read_runs
from onceward.topics.sender import Sender
from tests.comparing import physical_plan, to_tuples
from tests.small_rows import (
    EDGE_CASE_ROWS,
    expected_records,
    make_df,
    held,
    make_labelled_rows,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOREIGN_PAYLOAD = b"from another writer"


class InMemoryClient:
    """Fake client with one list-backed partition. ``before_send`` can inject concurrent writes or broker errors."""

    def __init__(self, values=(), before_send=lambda client: None):
        self.values, self.calls = list(values), []
        self._before_send = before_send

    def connect(self, settings):
        self.calls.append("connect")
        return self

    def end_offset(self, topic, partition_no):
        return len(self.values)

    def fetch(self, topic, partition_no, start, end):
        return {offset: (None, self.values[offset]) for offset in range(start, end)}

    def send(self, topic, partition_no, messages):
        self.calls.append(len(messages))
        self._before_send(self)
        self.values.extend(value for _, value in messages)
        return list(range(len(self.values) - len(messages), len(self.values)))

    def flush(self):
        self.calls.append("flush")

    def close(self):
        self.calls.append("close")


def values(count: int) -> list[bytes]:
    return [b"%d" % offset for offset in range(count)]


def send(client: InMemoryClient, count: int, first: int = 0) -> list[dict]:
    """Send offsets ``first`` to ``count - 1`` using Arrow batches that do not align with the send groups."""
    records = [
        {
            "partition_no": 0,
            "send_rank": offset,
            "log_offset": offset,
            "msg_key": None,
            "msg_value": value,
        }
        for offset, value in enumerate(values(count))
    ]
    batches = (
        pa.Table.from_pylist(records[first:]).to_batches(max_chunksize=64)
        if records
        else []
    )
    sender = Sender(
        "orders", client.connect, build_client_settings(), attempts=3, group_size=100
    )
    return [receipt for batch in sender(batches) for receipt in batch.to_pylist()]


@pytest.mark.parametrize(
    "count, groups", [(99, [99]), (100, [100]), (101, [100, 1]), (250, [100, 100, 50])]
)
def test_sends_messages_in_ordered_groups(count, groups):
    client = InMemoryClient()
    assert [receipt["records"] for receipt in send(client, count)] == groups
    assert client.values == values(count)
    assert client.calls == ["connect", *groups, "flush", "close"]


def test_empty_task_does_not_connect():
    client = InMemoryClient()
    assert send(client, 0) == []
    assert client.calls == []


def test_sender_skips_delivered_records_and_logs_offsets(caplog):
    caplog.set_level(logging.INFO)
    client = InMemoryClient(values(130))
    assert [receipt["skipped"] for receipt in send(client, 250)] == [100, 30, 0]
    assert client.values == values(250)
    assert (
        "orders[0], connection 1: base offset 0, current offset 130" in caplog.messages
    )


@pytest.mark.parametrize("own, foreign", [(0, 3), (0, 500), (130, 1), (250, 1)])
def test_foreign_records_are_not_counted_as_delivered(own, foreign):
    existing_values = values(own) + [FOREIGN_PAYLOAD] * foreign
    client = InMemoryClient(existing_values)
    *_, receipt = send(client, 250)
    assert (receipt["planned_offset"], receipt["actual_offset"]) == (own, own + foreign)
    assert client.values == existing_values


def test_sender_stops_on_concurrent_write_during_reconnect():
    def inject_foreign_record_and_fail(client):
        if len(client.values) == 100:
            client.values += [*values(140)[100:], FOREIGN_PAYLOAD]
            raise ConnectionError

    client = InMemoryClient(before_send=inject_foreign_record_and_fail)
    *_, receipt = send(client, 300)
    assert (receipt["planned_offset"], receipt["actual_offset"]) == (140, 141)
    assert len(client.values) == 141


def test_sends_nothing_when_end_offset_is_below_planned_offset():
    client = InMemoryClient(values(3))
    (receipt,) = send(client, 250, first=5)
    assert (receipt["planned_offset"], receipt["actual_offset"]) == (5, 3)
    assert client.values == values(3)


def test_sender_stops_on_acknowledged_offset_mismatch():
    def inject_foreign_record(client):
        if len(client.values) == 100:
            client.values.append(FOREIGN_PAYLOAD)

    client = InMemoryClient(before_send=inject_foreign_record)
    *_, receipt = send(client, 350)
    assert (receipt["planned_offset"], receipt["actual_offset"]) == (100, 101)
    assert client.calls == ["connect", 100, 100, "flush", "close"]


def test_delivered_but_unacknowledged_messages_are_not_resent():
    def fail_after_partial_write(client):
        if len(client.values) == 100:
            client.values.extend(values(140)[100:])
            raise ConnectionError

    client = InMemoryClient(before_send=fail_after_partial_write)
    send(client, 200)
    assert client.values == values(200)
    assert client.calls == [
        "connect",
        100,
        100,
        "flush",
        "close",
        "connect",
        60,
        "flush",
        "close",
    ]


@pytest.mark.parametrize("failure, attempts", [(ConnectionError, 3), (ValueError, 1)])
def test_client_is_flushed_and_closed_after_a_failure(failure, attempts):
    def fail(client):
        raise failure

    client = InMemoryClient(before_send=fail)
    with pytest.raises(failure):
        send(client, 5)
    assert client.calls == ["connect", 5, "flush", "close"] * attempts


def test_client_settings_reject_ordering_overrides_and_accept_others():
    settings = build_client_settings({"compression.type": "zstd", "acks": "ALL"})
    assert settings["compression.type"] == "zstd"
    assert (settings["enable.idempotence"], settings["retries"]) == ("true", "5")
    with pytest.raises(ConfigError, match="max.in.flight"):
        build_client_settings({"max.in.flight.requests.per.connection": "5"})


class FailFirstAttemptClient(CaptureClient):
    """Fails the first attempt of every task after its second group has arrived."""

    sends = 0

    def send(self, topic, partition_no, messages):
        offsets = super().send(topic, partition_no, messages)
        self.sends += 1
        if self.sends == 2 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is gone")
        return offsets


def test_task_retry_does_not_send_duplicates(spark, any_size, tmp_path):
    topic = CapturedTopic(
        spark,
        "orders",
        tmp_path / "topic",
        2,
        FailFirstAttemptClient,
        group_size=4,
        receipts_dir=tmp_path / "receipts",
    )
    report = write_batch(make_df(spark, EDGE_CASE_ROWS), topic, "id", {0: 0, 1: 0})

    assert held(topic) == expected_records(EDGE_CASE_ROWS, width=2)
    ((records, skipped),) = to_tuples(
        topic.receipts().groupBy().sum("records", "skipped")
    )
    assert records == len(EDGE_CASE_ROWS)
    assert [partition.skipped for partition in report] in ([8, 0], [8, 8])
    assert (
        sum(partition.skipped for partition in report),
        sum(partition.sent for partition in report),
    ) == (skipped, records - skipped)


class ConcurrentWriteClient(CaptureClient):
    """Injects ``count`` records from another producer when a task reaches ``trigger_offset``."""

    def __init__(self, trigger_offset, count, *args):
        super().__init__(*args)
        self._at, self._count = trigger_offset, count
        self._intrude()

    def send(self, topic, partition_no, messages):
        offsets = super().send(topic, partition_no, messages)
        self._intrude()
        return offsets

    def _intrude(self):
        if TaskContext.get() and self.end_offset("orders", 0) == self._at:
            super().send("orders", 0, [(None, FOREIGN_PAYLOAD)] * self._count)
            self.flush()


@pytest.mark.parametrize("at, count", [(0, 3), (0, 500), (100, 1)])
def test_write_batch_fails_on_concurrent_write(spark, any_size, tmp_path, at, count):
    topic = CapturedTopic(
        spark, "orders", tmp_path, 1, partial(ConcurrentWriteClient, at, count)
    )
    with pytest.raises(OffsetMismatch) as exc_info:
        write_batch(make_df(spark, make_labelled_rows(range(300))), topic, "id", {0: 0})
    assert exc_info.value.mismatches == [("orders", 0, at, at + count)]


@pytest.mark.parametrize("foreign", [1, 20])
def test_replay_detects_foreign_records_written_between_runs(
    spark, any_size, tmp_path, foreign
):
    topic = CapturedTopic(spark, "orders", tmp_path, 1)
    write_batch(
        make_df(spark, make_labelled_rows([*range(10), *range(100, 100 + foreign)])),
        topic,
        "id",
        {0: 0},
    )
    with pytest.raises(OffsetMismatch):
        write_batch(make_df(spark, make_labelled_rows(range(30))), topic, "id", {0: 0})
    assert topic.end_offsets() == {0: 10 + foreign}


def test_replay_skips_complete_partition_when_last_record_check_is_disabled(
    spark, tmp_path
):
    client_factory = partial(ConnectionCountingClient, tmp_path / "connections")
    topic = CapturedTopic(
        spark, "orders", tmp_path / "topic", 1, client_factory, check_last_record=False
    )
    reports = [
        write_batch(make_df(spark, make_labelled_rows(range(5))), topic, "id", {0: 0})
        for _ in range(2)
    ]
    assert reports == [[(0, 0, 0, 5)], [(0, 0, 5, 0)]]
    assert (tmp_path / "connections").read_text().count("attempt") == 1


class ConnectionCountingClient(CaptureClient):
    """Appends the client id of each connection to the file at ``log_path``."""

    def __init__(self, log_path, *args):
        super().__init__(*args)
        with log_path.open("a") as log_file:
            log_file.write(f"{self.client_id}\n")


def test_large_batch_is_shuffled_once_and_sent_on_one_connection_per_partition(
    spark, large, tmp_path, monkeypatch
):
    plans, df_class = [], type(spark.range(1))
    original_write = df_class.write.fget
    original_map_in_arrow = df_class.mapInArrow

    def capture_plan(method):
        return lambda df, *args: (plans.append(physical_plan(df)), method(df, *args))[1]

    monkeypatch.setattr(df_class, "write", property(capture_plan(original_write)))
    monkeypatch.setattr(df_class, "mapInArrow", capture_plan(original_map_in_arrow))
    topic = CapturedTopic(
        spark,
        "orders",
        tmp_path / "topic",
        2,
        partial(ConnectionCountingClient, tmp_path / "connections"),
    )
    write_batch(
        make_df(spark, make_labelled_rows(range(3000))), topic, "id", {0: 0, 1: 0}
    )

    sort_plan, listing_plan = plans
    assert re.findall(r"\b(Sort|Exchange)", sort_plan) == ["Sort", "Exchange"]
    assert "msg_value" not in listing_plan
    client_ids = sorted((tmp_path / "connections").read_text().split())
    assert client_ids == ["onceward", "onceward-0-attempt-1", "onceward-1-attempt-1"]
    assert held(topic) == expected_records(make_labelled_rows(range(3000)), width=2)


def test_run_is_read_across_row_groups(tmp_path):
    pq.write_table(
        pa.table({"n": range(20_000)}), tmp_path / "file", row_group_size=6000
    )
    runs = [
        {"file_name": "file", "first_row": first_row, "rows": num_rows}
        for first_row, num_rows in ((5000, 13_001), (0, 2))
    ]
    result = pa.Table.from_batches(
        read_runs(tmp_path.as_uri(), [pa.RecordBatch.from_pylist(runs)])
    )
    assert result["n"].to_pylist() == [*range(5000, 18_001), 0, 1]


class ShiftedOffsetClient(CaptureClient):
    """Adds ``shift`` to every acknowledged offset."""

    def __init__(self, shift, *args):
        super().__init__(*args)
        self._shift = shift

    def send(self, topic, partition_no, messages):
        return [
            offset + self._shift
            for offset in super().send(topic, partition_no, messages)
        ]


def test_mismatch_fails_the_write_without_a_task_retry(spark, any_size, tmp_path):
    topic = CapturedTopic(
        spark, "orders", tmp_path, 1, partial(ShiftedOffsetClient, 2), group_size=4
    )
    with pytest.raises(OffsetMismatch, match=r"orders\[0\]: planned offset 0, got 2"):
        write_batch(make_df(spark, EDGE_CASE_ROWS), topic, "id", {0: 0})
    assert topic.end_offsets() == {0: 4}


def test_partitions_without_rows_are_untouched(spark, tmp_path):
    topic = CapturedTopic(spark, "orders", tmp_path / "a b%", 4)
    write_batch(
        make_df(spark, make_labelled_rows([1])), topic, "id", topic.end_offsets()
    )
    assert topic.end_offsets() == {0: 0, 1: 1, 2: 0, 3: 0}
    assert [path.name for path in (tmp_path / "a b%").iterdir()] == ["1"]


def test_rejects_speculative_execution(spark, tmp_path):
    topic = CapturedTopic(spark, "orders", tmp_path, 1)
    with (
        session_settings(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ),
        session_settings(spark, {"spark.speculation": "true"}),
        pytest.raises(ConfigError, match="speculation"),
    ):
        write_batch(make_df(spark, make_labelled_rows([1])), topic, "id", {0: 0})
    assert topic.end_offsets() == {0: 0}
