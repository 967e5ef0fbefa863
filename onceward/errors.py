"""Exception types raised by onceward."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class OncewardError(Exception):
    """Base class for all onceward errors."""


class ConfigError(OncewardError):
    """A job or session setting is missing, unknown or unsafe."""


class EmptySource(OncewardError):
    """The source has no files yet, so its schema cannot be inferred."""


class UnknownTopic(OncewardError):
    """The target topic does not exist. Deliveries never create topics."""


class JournalError(OncewardError):
    """The offset journal is corrupt or belongs to another checkpoint."""


class UnsafeResume(OncewardError):
    """A partition's end offset is outside the batch's offset range, so the unsent records cannot be determined."""


class Mismatch(NamedTuple):
    """The first record in a partition that was, or would have been, written at an unexpected offset."""

    topic: str
    partition_no: int
    planned_offset: int
    actual_offset: int


class OffsetMismatch(OncewardError):
    """Records were not assigned their planned offsets, which indicates a concurrent writer."""

    def __init__(self, mismatches: Iterable[Mismatch]):
        self.mismatches = sorted(mismatches)
        super().__init__(
            "; ".join(
                f"{topic}[{partition_no}]: planned offset {planned}, got {actual}"
                for topic, partition_no, planned, actual in self.mismatches
            )
        )


class CheckFailed(OncewardError):
    """A job's validation of its own results failed."""


def ensure(condition: bool, message: str) -> None:
    if not condition:
        raise CheckFailed(message)
