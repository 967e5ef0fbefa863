"""Executor-side logic for delivering messages to a broker.

The broker assigns offsets in arrival order, so each partition has one sender at a time. A sender buffers
one group of messages and persists no state: a new connection or a retried task fetches the partition's
end offset from the broker and resumes from there. The end offset does not identify who wrote the
preceding records, so every message is read back and compared before it is skipped.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, suppress
from dataclasses import dataclass
from itertools import groupby, islice, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from onceward.topics.client import Client, ClientFactory, Message
from onceward.topics.send_log import SendAttempt, SendLog

log = logging.getLogger(__name__)

SENT_COLUMNS = ("partition_no", "send_rank", "log_offset", "msg_key", "msg_value")

RECEIPT_ARROW_SCHEMA = pa.schema(
    [
        ("partition_no", pa.int32()),
        ("group_no", pa.int64()),
        ("first_offset", pa.int64()),
        ("last_offset", pa.int64()),
        ("records", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("skipped", pa.int64()),
        ("planned_offset", pa.int64()),
        ("actual_offset", pa.int64()),
    ]
)

_RECEIPTS_PER_BATCH = 1000


class _SendGroup(NamedTuple):
    """Consecutive messages of one partition, whose acknowledgements are awaited together."""

    partition_no: int
    group_no: int
    base_offset: int
    first_offset: int
    messages: list[Message]


@dataclass(frozen=True)
class Sender:
    """Sends planned records, sorted by partition and offset, and yields one receipt per group.

    Delivery to a partition stops on an unexpected acknowledged offset, an existing record that differs from the
    plan, or a record past the last planned offset. Mismatches are reported in a receipt as ``planned_offset``
    and ``actual_offset``, because raising would only make Spark retry the task.
    """

    topic: str
    connect: ClientFactory
    settings: Mapping[str, str]
    attempts: int
    group_size: int
    send_log: SendLog = SendLog()
    batch_id: int = 0

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        receipts = self._send_partitions(_iter_send_groups(batches, self.group_size))
        while chunk := list(islice(receipts, _RECEIPTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, RECEIPT_ARROW_SCHEMA)

    def _send_partitions(self, all_groups: Iterator[_SendGroup]) -> Iterator[dict]:
        for partition_no, groups in groupby(all_groups, attrgetter("partition_no")):
            with closing(_PartitionConnection(self, partition_no)) as connection:
                yield from connection.deliver(groups)


class _PartitionConnection:
    """A connection to one partition that opens lazily and reconnects after a failure."""

    def __init__(self, sender: Sender, partition_no: int):
        self._sender = sender
        self._partition_no = partition_no
        self._client: Client | None = None
        self._attempt: SendAttempt | None = None
        self._attempt_no = 0
        self._end = 0

    def deliver(self, groups: Iterator[_SendGroup]) -> Iterator[dict]:
        """Send each group and yield its receipt, stopping after the first mismatch."""
        for group in groups:
            yield (receipt := self._send_with_retries(group))
            if "actual_offset" in receipt:
                return
        if self._end > (planned_end := receipt["last_offset"] + 1):
            yield _build_mismatch_receipt(group, planned_end, self._end)
        else:
            self.close(finished=True)

    def _send_with_retries(self, group: _SendGroup) -> dict:
        for _ in range(self._sender.attempts - 1):
            try:
                return self._send_rest(group)
            except ConnectionError:
                with suppress(ConnectionError):
                    self.close()
        return self._send_rest(group)

    def close(self, finished: bool = False) -> None:
        client, self._client = self._client, None
        attempt, self._attempt = self._attempt, None
        flushed = False
        try:
            if client is not None:
                with closing(client):
                    client.flush()
            flushed = True
        finally:
            if attempt is not None:
                self._sender.send_log.ended(
                    attempt, "ok" if finished and flushed else "failed"
                )

    def _open(self, base_offset: int) -> None:
        self._attempt_no += 1
        sender = self._sender
        client_id = self._sender.settings["client.id"]
        attempt_client_id = (
            f"{client_id}-{self._partition_no}-attempt-{self._attempt_no}"
        )
        self._client = sender.connect(
            {**sender.settings, "client.id": attempt_client_id}
        )
        self._end = self._client.end_offset(sender.topic, self._partition_no)
        log_prefix = (
            f"{sender.topic}[{self._partition_no}], connection {self._attempt_no}"
        )
        log.info(
            "%s: base offset %d, current offset %d", log_prefix, base_offset, self._end
        )
        self._attempt = SendAttempt(
            sender.topic,
            sender.batch_id,
            self._partition_no,
            client_id,
            base_offset,
            self._end,
        )
        sender.send_log.started(self._attempt)

    def _send_rest(self, group: _SendGroup) -> dict:
        if self._client is None:
            self._open(group.base_offset)
        start = group.first_offset
        end = group.first_offset + len(group.messages)
        if self._end < start:
            return _build_mismatch_receipt(group, start, self._end)

        skipped = group.messages[: self._end - start]
        pending = group.messages[self._end - start :]
        if skipped:
            existing = self._client.fetch(
                self._sender.topic, self._partition_no, start, start + len(skipped)
            )
            for planned_offset, message in enumerate(skipped, start):
                if existing.get(planned_offset) != message:
                    return _build_mismatch_receipt(group, planned_offset, self._end)
        if pending:
            acked_offsets = self._client.send(
                self._sender.topic, self._partition_no, pending
            )
            self._attempt.sent_records += len(pending)
            self._attempt.sent_bytes += _payload_bytes(pending)
            for planned_offset, actual_offset in zip(
                range(self._end, end), acked_offsets, strict=True
            ):
                if actual_offset != planned_offset:
                    return _build_mismatch_receipt(group, planned_offset, actual_offset)
            self._end = end
        return {
            "partition_no": group.partition_no,
            "group_no": group.group_no,
            "first_offset": start,
            "last_offset": end - 1,
            "records": len(group.messages),
            "payload_bytes": _payload_bytes(group.messages),
            "skipped": len(skipped),
        }


def _payload_bytes(messages: list[Message]) -> int:
    return sum(len(value) for _, value in messages if value)


def _build_mismatch_receipt(
    group: _SendGroup, planned_offset: int, actual_offset: int
) -> dict:
    offsets = {"planned_offset": planned_offset, "actual_offset": actual_offset}
    return {"partition_no": group.partition_no, "group_no": group.group_no, **offsets}


def _iter_send_groups(
    batches: Iterable[pa.RecordBatch], group_size: int
) -> Iterator[_SendGroup]:
    """Yield complete send groups, merging those that span Arrow batch boundaries."""
    parts = (part for batch in batches for part in _parts(batch, group_size))
    for _, (group, *remaining_parts) in groupby(
        parts, attrgetter("partition_no", "group_no")
    ):
        for part in remaining_parts:
            group.messages.extend(part.messages)
        yield group


def _parts(batch: pa.RecordBatch, group_size: int) -> Iterator[_SendGroup]:
    partitions, ranks, offsets, keys, values = (
        batch[name].to_numpy(zero_copy_only=False) for name in SENT_COLUMNS
    )
    groups = ranks // group_size
    starts = np.flatnonzero(
        np.diff(partitions, prepend=-1) | np.diff(groups, prepend=-1)
    )
    for start, end in pairwise([*starts, batch.num_rows]):
        offset = int(offsets[start])
        messages = list(zip(keys[start:end], values[start:end], strict=True))
        yield _SendGroup(
            int(partitions[start]),
            int(groups[start]),
            offset - int(ranks[start]),
            offset,
            messages,
        )
