"""A dry run of the broker write path that captures outgoing messages in Parquet files.

Each file name ends with the file's exclusive end offset, which is all that a later
sender needs in order to resume.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from onceward.runtime.parquet import read_parquet
from onceward.runtime.paths import Location, SharedPath
from onceward.topics.broker import BrokerTopic
from onceward.topics.client import Message
from onceward.topics.records import RECORD_SCHEMA

_FILE_BYTES = 16 << 20
_FILE_OPTIONS = {
    "use_dictionary": ["topic", "writer"],
    "write_statistics": ["partition_no", "log_offset"],
}


class CaptureClient:
    """A ``Client`` that simulates a single-topic broker using a folder shared by the executors."""

    def __init__(self, folder: str, partition_count: int, settings: Mapping[str, str]):
        self.client_id = settings["client.id"]
        self._files, self._folder = FileSystem.from_uri(folder)
        self._partition_count = partition_count
        self._saved_ends: dict[tuple[str, int], int] = {}
        self._unsaved: dict[tuple[str, int], list[Message]] = defaultdict(list)
        self._unsaved_bytes = 0

    @classmethod
    def at_bootstrap_servers(
        cls, partition_count: int, settings: Mapping[str, str]
    ) -> CaptureClient:
        """Create a client for a job that configures the capture folder as its ``bootstrap.servers``."""
        return cls(settings["bootstrap.servers"], partition_count, settings)

    def end_offsets(self, topic: str) -> dict[int, int]:
        return {
            partition_no: self.end_offset(topic, partition_no)
            for partition_no in range(self._partition_count)
        }

    def end_offset(self, topic: str, partition_no: int) -> int:
        selector = FileSelector(f"{self._folder}/{partition_no}", allow_not_found=True)
        file_names = (file.base_name for file in self._files.get_file_info(selector))
        end_offsets = (
            int(name[6:].removesuffix(".parquet"))
            for name in file_names
            if name.startswith("until-")
        )
        saved_end_offset = self._saved_ends[topic, partition_no] = max(
            end_offsets, default=0
        )
        return saved_end_offset + len(self._unsaved[topic, partition_no])

    def fetch(
        self, topic: str, partition_no: int, start: int, end: int
    ) -> dict[int, Message]:
        offset_filters = [("log_offset", ">=", start), ("log_offset", "<", end)]
        table = pq.read_table(
            f"{self._folder}/{partition_no}",
            filesystem=self._files,
            filters=offset_filters,
        )
        return {
            row["log_offset"]: (row["msg_key"], row["msg_value"])
            for row in table.to_pylist()
        }

    def send(
        self, topic: str, partition_no: int, messages: Sequence[Message]
    ) -> list[int]:
        if (topic, partition_no) not in self._saved_ends:
            self.end_offset(topic, partition_no)
        buffer = self._unsaved[topic, partition_no]
        base_offset = self._saved_ends[topic, partition_no] + len(buffer)
        buffer.extend(messages)
        self._unsaved_bytes += sum(len(value or b"") for _, value in messages)
        if self._unsaved_bytes >= _FILE_BYTES:
            self.flush()
        return list(range(base_offset, base_offset + len(messages)))

    def flush(self) -> None:
        for (topic, partition_no), messages in self._unsaved.items():
            if messages:
                self._save(topic, partition_no, messages)
                messages.clear()
        self._unsaved_bytes = 0

    def close(self) -> None:
        self._unsaved.clear()

    def _save(self, topic: str, partition_no: int, messages: list[Message]) -> None:
        base_offset = self._saved_ends[topic, partition_no]
        count = len(messages)
        columns = {
            "topic": pa.repeat(topic, count),
            "partition_no": pa.repeat(pa.scalar(partition_no, pa.int32()), count),
            "log_offset": np.arange(base_offset, base_offset + count, dtype=np.int64),
            "msg_key": pa.array([key for key, _ in messages], pa.binary()),
            "msg_value": pa.array([value for _, value in messages], pa.binary()),
            "sent_at": pa.repeat(
                pa.scalar(datetime.now(UTC), pa.timestamp("us", "UTC")), count
            ),
            "writer": pa.repeat(self.client_id, count),
        }
        partition_dir = f"{self._folder}/{partition_no}"
        tmp_path = f"{partition_dir}/_draft-{uuid4().hex}"
        self._files.create_dir(partition_dir)
        pq.write_table(
            pa.table(columns), tmp_path, filesystem=self._files, **_FILE_OPTIONS
        )
        self._files.move(
            tmp_path, f"{partition_dir}/until-{base_offset + count}.parquet"
        )
        self._saved_ends[topic, partition_no] = base_offset + count


class CapturedTopic(BrokerTopic):
    """A topic that uses the broker write path, with ``client`` storing the records in ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: Location,
        partition_count: int,
        client=CaptureClient,
        **broker_kwargs,
    ):
        self._folder = SharedPath(spark, folder).make_folder()
        super().__init__(
            spark,
            name,
            partial(client, self._folder.uri(), partition_count),
            **broker_kwargs,
        )

    def read(self) -> DataFrame:
        """Read the captured records, with the sending client's ID in the ``writer`` column."""
        return read_parquet(self._folder, f"{RECORD_SCHEMA}, writer string")
