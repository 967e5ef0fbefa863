"""Topics stored as Parquet tables in a shared folder.

Each topic has one versioned subfolder per append, containing the data files and the resulting end
offsets. A version is committed with a single rename, so appends are atomic, end offsets are available
without a scan, and only one of two concurrent writers succeeds.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, replace
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from onceward.errors import (
    ConfigError,
    Mismatch,
    OffsetMismatch,
    OncewardError,
    UnknownTopic,
)
from onceward.functions.routing import Offsets, in_offset_range
from onceward.plans.delivery import DeliveryPlan
from onceward.runtime.parquet import read_parquet, write_parquet
from onceward.runtime.paths import Location, SharedPath
from onceward.topics.base import AppendResult, Topic
from onceward.topics.records import RECORD_SCHEMA, get_stored_offset_ranges

# In addition to the broker's fields, each record stores its batch id, routing id as a string, writer and,
# if it was copied from another topic, its source partition and offset.
STORED_SCHEMA = (
    f"{RECORD_SCHEMA}, batch_id bigint, routing_id string, writer string, "
    "source_partition int, source_offset bigint"
)

_STATE_FILE = "_state.json"
# Offsets are reduced by these moduli to keep their sum and sum of squares from overflowing a bigint.
_SUM_MODULUS, _SQUARE_MODULUS = 1 << 22, 2039


@dataclass(frozen=True)
class TopicState:
    """Topic metadata as of ``version``. ``ends`` holds end offsets for non-empty partitions only."""

    version: int
    partition_count: int
    ends: Offsets

    @property
    def end_offsets(self) -> dict[int, int]:
        return {
            partition_no: self.ends.get(partition_no, 0)
            for partition_no in range(self.partition_count)
        }


class TopicStore:
    """A folder of Parquet-backed topics. ``earlier`` holds pre-existing records stored elsewhere."""

    def __init__(
        self, spark: SparkSession, root: Location, earlier: DataFrame | None = None
    ):
        self.spark = spark
        self.root = SharedPath(spark, root)
        self._earlier = earlier

    @classmethod
    def copy_of(
        cls, topics: DataFrame, records: DataFrame, root: Location
    ) -> TopicStore:
        """Create a writable shallow copy of existing topics, given as ``topic, partition_count`` and their records.

        Topics are append-only, so the copy references the existing records instead of rewriting them.
        """
        store = cls(topics.sparkSession, root, earlier=records)
        end_offsets: dict[str, dict[int, int]] = defaultdict(dict)
        for row in (
            get_stored_offset_ranges(records)
            .join(topics, "topic", "left_semi")
            .collect()
        ):
            end_offsets[row.topic][row.partition_no] = row.end_offset
        for row in topics.collect():
            store.create(row.topic, row.partition_count, end_offsets[row.topic])
        return store

    def create(
        self, name: str, partition_count: int, starts: Offsets | None = None
    ) -> StoredTopic:
        """Create a topic with the start offsets in ``starts``, which default to 0."""
        if partition_count < 1:
            raise ConfigError("a topic needs at least one partition")
        self._change(name, TopicState(0, partition_count, starts or {}))
        return self.topic(name)

    def grow(self, name: str, partition_count: int) -> None:
        """Add empty partitions without moving records. Later batches route some ids to different partitions."""
        state = self.state(name)
        if partition_count < state.partition_count:
            raise ConfigError("a topic cannot lose partitions")
        self._change(name, TopicState(state.version + 1, partition_count, state.ends))

    def topic(self, name: str, writer: str | None = None) -> StoredTopic:
        """Return a topic handle that tags appended records with ``writer``."""
        return StoredTopic(self, name, writer)

    def folder(self, name: str) -> SharedPath:
        return self.root / f"topic-{quote(name, safe='')}"

    def names(self) -> list[str]:
        return [
            unquote(folder.removeprefix("topic-"))
            for folder in self.root.make_folder().names()
        ]

    def has(self, name: str, version: int = 0) -> bool:
        return self._version_folder(name, version).exists()

    def state(self, name: str) -> TopicState:
        """Return the latest state, using binary search to avoid listing the full version history."""
        if not self.has(name):
            raise UnknownTopic(f"there is no topic {name!r} in {self.root}")
        upper_bound = 1
        while self.has(name, upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2,
                key=lambda v: not self.has(name, v),
            )
            - 1
        )
        return self._state_at(name, version)

    def first_version_beyond(self, name: str, offsets: Offsets) -> int:
        """Return the first version with a record at or above its partition's offset, or else the latest version."""

        def exceeds_offsets(version: int) -> bool:
            end_offsets = self._state_at(name, version).ends
            return any(
                end_offsets.get(partition_no, 0) > offset
                for partition_no, offset in offsets.items()
            )

        return bisect_left(range(self.state(name).version), True, key=exceeds_offsets)

    def appended(self, name: str | None = None, start_version: int = 0) -> DataFrame:
        """Read the records written to this store, for all topics or for one topic from ``start_version`` onward."""
        if not start_version:
            return read_parquet(
                self.root.make_folder() if name is None else self.folder(name),
                STORED_SCHEMA,
            )
        folders = (
            self._version_folder(name, v)
            for v in range(start_version, self.state(name).version + 1)
        )
        return self.spark.read.schema(STORED_SCHEMA).parquet(*map(str, folders))

    def read(self, name: str | None = None, start_version: int = 0) -> DataFrame:
        """Return the union of ``appended`` and any pre-existing records."""
        if self._earlier is None:
            return self.appended(name, start_version)
        earlier = (
            self._earlier
            if name is None
            else self._earlier.where(F.col("topic") == name)
        )
        return self.appended(name, start_version).unionByName(
            earlier, allowMissingColumns=True
        )

    def append(
        self,
        records: DataFrame,
        topic_name: str | None = None,
        writer: str | None = None,
    ) -> dict[str, dict[int, int]]:
        """Append planned records to multiple topics, or only ``topic_name``, and return the end offsets that changed.

        Files are staged, read back, and committed only if their offsets continue each partition without gaps or
        duplicates. Spark discards the output of failed tasks, so multiple tasks can write to the same partition.
        """
        stored = _to_stored_schema(
            records, writer or self.spark.sparkContext.applicationId
        )
        # Topic names can contain any character, so their staging folders are named by hash.
        topic_hash = F.xxhash64("topic").alias("slot")
        with self.root.draft() as staging_dir:
            data_dir = staging_dir / "records"
            if topic_name is None:
                write_parquet(
                    stored.select("*", topic_hash), data_dir, partition_by=["slot"]
                )
            else:
                write_parquet(stored, data_dir)
            staged: dict[str, list[Row]] = defaultdict(list)
            for row in (
                get_stored_offset_ranges(
                    read_parquet(data_dir, STORED_SCHEMA), _offset_checksums()
                )
                .select("*", topic_hash)
                .collect()
            ):
                staged[row.topic].append(row)

            states = {name: self.state(name) for name in staged}
            new_ends = {
                name: _validate_end_offsets(name, ranges, states[name])
                for name, ranges in staged.items()
            }
            for name, state in states.items():
                new_state = replace(
                    state,
                    version=state.version + 1,
                    ends={**state.ends, **new_ends[name]},
                )
                if not self._publish(
                    name,
                    new_state,
                    (
                        data_dir / f"slot={staged[name][0].slot}"
                        if topic_name is None
                        else data_dir
                    ),
                ):
                    _validate_end_offsets(name, staged[name], self.state(name))
                    raise OncewardError(
                        f"another writer changed {name!r} during the append"
                    )
            return new_ends

    def _state_at(self, name: str, version: int) -> TopicState:
        metadata = json.loads(
            (self._version_folder(name, version) / _STATE_FILE).read_text()
        )
        return TopicState(version, metadata["partition_count"], dict(metadata["ends"]))

    def _change(self, name: str, state: TopicState) -> None:
        with self.root.draft() as staging_dir:
            if not self._publish(name, state, staging_dir):
                raise OncewardError(
                    f"topic {name!r} was created or changed by someone else"
                )

    def _publish(self, name: str, state: TopicState, folder: SharedPath) -> bool:
        metadata = {
            "partition_count": state.partition_count,
            "ends": sorted(state.ends.items()),
        }
        (folder / _STATE_FILE).write_text(json.dumps(metadata))
        self.folder(name).make_folder()
        return folder.publish_as(self._version_folder(name, state.version))

    def _version_folder(self, name: str, version: int) -> SharedPath:
        return self.folder(name) / f"append-{version:09d}"


class StoredTopic(Topic):
    """A topic backed by a ``TopicStore``."""

    def __init__(self, store: TopicStore, name: str, writer: str | None = None):
        self.store = store
        self.name = name
        self._writer = writer

    def end_offsets(self) -> dict[int, int]:
        return self.store.state(self.name).end_offsets

    def append(self, plan: DeliveryPlan) -> dict[int, AppendResult]:
        new_ends = self.store.append(plan.records, self.name, self._writer)
        return {
            partition_no: AppendResult(end)
            for partition_no, end in new_ends.get(self.name, {}).items()
        }

    def read(self) -> DataFrame:
        return self.store.read(self.name)

    def read_between(self, starts: Offsets, ends: Offsets) -> DataFrame:
        """Read the given offset ranges, skipping versions whose records all precede ``starts``."""
        records = self.store.read(
            self.name, self.store.first_version_beyond(self.name, starts)
        )
        return records.where(
            (F.col("log_offset") >= min(starts.values(), default=0))
            & in_offset_range(starts, ends)
        )

    def read_stream(self, **options: str) -> DataFrame:
        """Stream the records appended to this topic, starting from the earliest."""
        reader = self.store.spark.readStream.schema(STORED_SCHEMA).options(**options)
        return reader.parquet(
            str(self.store.folder(self.name)), recursiveFileLookup=True
        )


def _to_stored_schema(records: DataFrame, writer: str) -> DataFrame:
    return records.select(
        "topic",
        "partition_no",
        "log_offset",
        "msg_key",
        "msg_value",
        F.expr("date_trunc('millisecond', current_timestamp()) AS sent_at"),
        "batch_id",
        F.expr("CAST(id AS string) AS routing_id"),
        F.lit(writer).alias("writer"),
        *(
            name
            for name in ("source_partition", "source_offset")
            if name in records.columns
        ),
    )


def _offset_checksums() -> Column:
    """Compute checksums that detect a duplicate offset masking a gap, which min, max and count alone would miss."""
    sum_residue, square_residue = (
        F.pmod("log_offset", F.lit(modulus))
        for modulus in (_SUM_MODULUS, _SQUARE_MODULUS)
    )
    return F.array(F.sum(sum_residue), F.sum(square_residue * square_residue)).alias(
        "sums"
    )


def _expected_offset_checksums(start: int, end: int) -> list[int]:
    """Return the expected ``_offset_checksums`` for the contiguous range ``[start, end)``."""

    def range_sum(mod: int, prefix_sum: Callable[[int], int]) -> int:
        return (
            (end // mod - start // mod) * prefix_sum(mod)
            + prefix_sum(end % mod)
            - prefix_sum(start % mod)
        )

    return [
        range_sum(_SUM_MODULUS, lambda n: n * (n - 1) // 2),
        range_sum(_SQUARE_MODULUS, lambda n: n * (n - 1) * (2 * n - 1) // 6),
    ]


def _validate_end_offsets(
    name: str, ranges: list[Row], state: TopicState
) -> dict[int, int]:
    """Check that ``ranges`` extend their partitions contiguously and return the new end offsets.

    Raises ``OffsetMismatch`` for an unexpected start or end offset, or ``OncewardError`` for a checksum mismatch.
    """
    mismatches = []
    for row in ranges:
        current_end = state.ends.get(row.partition_no, 0)
        if row.start_offset != current_end:
            mismatches.append(
                Mismatch(name, row.partition_no, row.start_offset, current_end)
            )
        elif row.end_offset != current_end + row.records:
            mismatches.append(
                Mismatch(
                    name,
                    row.partition_no,
                    row.end_offset - 1,
                    current_end + row.records - 1,
                )
            )
        elif row.sums != _expected_offset_checksums(current_end, row.end_offset):
            raise OncewardError(
                f"{name}[{row.partition_no}]: the batch repeats some offsets and leaves others out"
            )
    if mismatches:
        raise OffsetMismatch(mismatches)
    return {row.partition_no: row.end_offset for row in ranges}
