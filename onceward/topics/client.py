"""Minimal client interface that tasks use to communicate with a broker."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Protocol

from onceward.errors import ConfigError

Message = tuple[bytes | None, bytes | None]

# Kafka producer settings required to prevent reordered, duplicated or lost messages.
ORDERED_DELIVERY_SETTINGS = {
    "enable.idempotence": "true",
    "acks": "all",
    "max.in.flight.requests.per.connection": "1",
}

DEFAULT_SETTINGS = {"retries": "5", "client.id": "onceward"}


class Client(Protocol):
    """A single broker connection. Failures that can be retried by reconnecting raise ``ConnectionError``."""

    def end_offsets(self, topic: str) -> dict[int, int]:
        """Fetch the next offset of every partition at once. Raises ``UnknownTopic`` if the topic does not exist."""

    def end_offset(self, topic: str, partition_no: int) -> int:
        """Fetch the partition's next offset, bypassing any cache."""

    def fetch(
        self, topic: str, partition_no: int, start: int, end: int
    ) -> dict[int, Message]:
        """Fetch the partition's messages from ``start`` (inclusive) to ``end`` (exclusive), keyed by offset."""

    def send(
        self, topic: str, partition_no: int, messages: Sequence[Message]
    ) -> list[int]:
        """Send ``(key, value)`` pairs in order, wait for acknowledgements, and return the assigned offsets."""

    def flush(self) -> None:
        """Block until no message passed to ``send`` is still in flight."""

    def close(self) -> None:
        """Release the connection."""


# Creates a client with the given settings. It is sent to the executors, so it must be picklable.
ClientFactory = Callable[[Mapping[str, str]], Client]


def build_client_settings(options: Mapping[str, str] | None = None) -> dict[str, str]:
    """Merge ``options``, such as TLS or compression, with the defaults and enforce the ordered delivery settings."""
    settings = {**DEFAULT_SETTINGS, **ORDERED_DELIVERY_SETTINGS, **(options or {})}
    for key, required in ORDERED_DELIVERY_SETTINGS.items():
        if str(settings[key]).lower() != required:
            raise ConfigError(f"exactly-once delivery needs {key}={required}")
    return settings
