"""Configuration for an ingestion job."""

from __future__ import annotations

import json
import logging
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from onceward.errors import ConfigError
from onceward.plans.delivery import Encoding
from onceward.sources.readers import Source

log = logging.getLogger(__name__)

SECTION = "stream-uploading"


@dataclass(frozen=True)
class JobConfig:
    """Source, topic and checkpoint settings. The topic is on ``bootstrap_servers`` or in ``topic_store``."""

    source: Source
    encoding: Encoding
    target_topic: str
    checkpoint_dir: str
    bootstrap_servers: str | None = None
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    reader_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    topic_store: str | None = None
    quarantine_dir: str | None = None
    max_message_bytes: int | None = None
    verify_replays: bool = False
    check_last_record: bool = True
    send_log_dir: str | None = None

    def __post_init__(self) -> None:
        if (self.bootstrap_servers is None) == (self.topic_store is None):
            raise ConfigError("give exactly one of bootstrap-servers and topic-store")
        if self.max_message_bytes is not None and self.quarantine_dir is None:
            raise ConfigError(
                "max-message-bytes needs a quarantine-dir for the rows that exceed it"
            )
        if self.send_log_dir is not None and self.bootstrap_servers is None:
            raise ConfigError(
                "send-log-dir needs bootstrap-servers: a stored topic has no senders"
            )

    @classmethod
    def from_mapping(cls, raw_config: Mapping[str, Any]) -> JobConfig:
        """Read the ``stream-uploading`` section. One error names all that is missing or mistyped."""
        errors: list[str] = []
        job = _Section(raw_config, "", errors).section(SECTION)
        source = job.section("source-config")
        settings = {
            "source": Source(
                format=source.required("format", str),
                infer_schema=source.required("explicit-infer-schema", bool),
                options=_flatten_options(source.required("options", Mapping)),
                schema=source.optional("schema", str),
                columns=_flatten_options(source.optional("columns", Mapping)),
            ),
            "encoding": Encoding(
                id_column=job.required("id-column", str),
                json_options=_flatten_options(job.optional("json-options", Mapping)),
                send_id=job.optional("send-id", bool, default=True),
            ),
            "target_topic": job.required("target-topic", str),
            "checkpoint_dir": job.required("checkpoint-dir", str),
            "bootstrap_servers": job.optional("bootstrap-servers", str),
            "client_options": _flatten_options(job.optional("client-options", Mapping)),
            "reader_options": _flatten_options(job.optional("reader-options", Mapping)),
            "topic_store": job.optional("topic-store", str),
            "quarantine_dir": job.optional("quarantine-dir", str),
            "max_message_bytes": job.optional("max-message-bytes", int),
            "verify_replays": job.optional("verify-replays", bool, default=False),
            "check_last_record": job.optional("check-last-record", bool, default=True),
            "send_log_dir": job.optional("send-log-dir", str),
        }
        if errors:
            raise ConfigError("; ".join(errors))
        for key in job.unread() + source.unread():
            log.warning("ignoring unknown setting %s", key)
        return cls(**settings)

    @classmethod
    def from_file(cls, path: str | Path) -> JobConfig:
        """Load a config file as TOML if its extension is ``.toml``, otherwise as JSON."""
        path = Path(path)
        parse = tomllib.loads if path.suffix == ".toml" else json.loads
        try:
            raw_config = parse(path.read_text(encoding="utf-8"))
        except (OSError, ValueError) as error:
            raise ConfigError(f"cannot read {path}: {error}") from error
        return cls.from_mapping(raw_config)


class _Section:
    """Reads values from one config section and collects validation errors."""

    def __init__(self, values: Any, prefix: str, errors: list[str]):
        self._unread = dict(values) if isinstance(values, Mapping) else {}
        self._prefix = prefix
        self._problems = errors

    def section(self, key: str) -> _Section:
        values = self.required(key, Mapping)
        return _Section(
            values, f"{self._prefix}{key}.", [] if values is None else self._problems
        )

    def required(self, key: str, expected_type: type) -> Any:
        if self._unread.get(key) is None:
            self._problems.append(f"{self._prefix}{key} is missing")
        return self.optional(key, expected_type)

    def optional(self, key: str, expected_type: type, default: Any = None) -> Any:
        value = self._unread.pop(key, None)
        if value is not None and not isinstance(value, expected_type):
            self._problems.append(
                f"{self._prefix}{key} must be of type {expected_type.__name__}"
            )
            return default
        return default if value is None else value

    def unread(self) -> list[str]:
        return [self._prefix + key for key in self._unread]


def _flatten_options(
    options: Mapping[str, Any] | None, prefix: str = ""
) -> dict[str, str]:
    """Flatten nested options to dotted keys and string values, as Spark and Kafka expect."""
    flattened = {}
    for key, value in (options or {}).items():
        if isinstance(value, Mapping):
            flattened.update(_flatten_options(value, f"{prefix}{key}."))
        elif value is not None:
            flattened[f"{prefix}{key}"] = (
                str(value).lower() if isinstance(value, bool) else str(value)
            )
    return flattened
