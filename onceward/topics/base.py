"""Base interface for delivery targets."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import NamedTuple

from pyspark.sql import DataFrame

from onceward.functions.routing import Offsets, in_offset_range
from onceward.plans.delivery import DeliveryPlan
from onceward.topics.records import RECORD_COLUMNS


class AppendResult(NamedTuple):
    """A partition's new end offset and the number of planned records skipped because they already existed."""

    end_offset: int
    skipped: int = 0


class Topic(ABC):
    """A set of append-only partitions, numbered from 0, whose records have consecutive offsets.

    If ``checks_last_record`` is set, a replay's plan must start with the last record presumed delivered to each
    partition. The topic compares that record with the stored one and does not write it again.
    """

    name: str
    one_writer_per_partition = False
    checks_last_record = False

    @abstractmethod
    def end_offsets(self) -> dict[int, int]:
        """Return the next offset of every partition, including empty ones."""

    @abstractmethod
    def append(self, plan: DeliveryPlan) -> dict[int, AppendResult]:
        """Write the plan's records and return a result for each partition that had any.

        Raises ``OffsetMismatch`` if a record is not assigned its planned offset.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all records from the earliest offsets, with at least the columns of ``RECORD_SCHEMA``."""

    def records(self) -> DataFrame:
        """Read all records, selecting only the columns common to all topic types."""
        return self.read().select(*RECORD_COLUMNS)

    def read_between(self, start_offsets: Offsets, end_offsets: Offsets) -> DataFrame:
        """Read the partitions in ``start_offsets`` from those offsets (inclusive) to ``end_offsets`` (exclusive)."""
        return self.read().where(in_offset_range(start_offsets, end_offsets))
