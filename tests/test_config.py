"""Tests for parsing and validating job configurations."""

from __future__ import annotations

from pathlib import Path

import pytest

from onceward import ConfigError, JobConfig
from tests.small_rows import job_settings

EXAMPLE_CONFIG_PATHS = sorted(
    (Path(__file__).parent.parent / "examples").glob("*.toml")
)


def parse_config(settings: dict) -> JobConfig:
    return JobConfig.from_mapping({"stream-uploading": settings})


@pytest.mark.parametrize("path", EXAMPLE_CONFIG_PATHS, ids=lambda path: path.name)
def test_examples_use_only_known_settings(path, caplog):
    assert JobConfig.from_file(path).target_topic
    assert caplog.messages == []


def test_flattens_nested_options_to_dotted_keys_and_string_values(tmp_path):
    options = {
        "kafka": {"bootstrap": {"servers": "b:1"}},
        "maxFilesPerTrigger": 2,
        "header": True,
    }
    assert parse_config(job_settings(tmp_path, options=options)).source.options == {
        "path": str(tmp_path / "source"),
        "kafka.bootstrap.servers": "b:1",
        "maxFilesPerTrigger": "2",
        "header": "true",
    }


def test_reports_all_validation_errors_together(tmp_path):
    settings = job_settings(tmp_path) | {"id-column": None, "target-topic": 7}
    del settings["source-config"]["format"]
    with pytest.raises(
        ConfigError,
        match=r"format is missing.*id-column is missing.*target-topic must be",
    ):
        parse_config(settings)


@pytest.mark.parametrize(
    "change, complaint",
    [
        ({"bootstrap-servers": "b:1"}, "exactly one"),
        ({"topic-store": None}, "exactly one"),
        ({"max-message-bytes": 10}, "quarantine-dir"),
        ({"source-config": None}, "source-config is missing"),
        ({"checkpoint-dir": None}, "checkpoint-dir is missing"),
    ],
)
def test_rejects_missing_or_conflicting_settings(tmp_path, change, complaint):
    with pytest.raises(ConfigError, match=complaint):
        parse_config(job_settings(tmp_path) | change)


def test_warns_on_unknown_setting(tmp_path, caplog):
    parse_config(job_settings(tmp_path) | {"verify-replay": True})
    assert caplog.messages == [
        "ignoring unknown setting stream-uploading.verify-replay"
    ]


def test_repr_does_not_expose_option_values(tmp_path):
    # Dummy value, not a real password.
    secret = {"password": "made-up"}
    assert "made-up" not in repr(
        parse_config(
            job_settings(tmp_path, options=secret) | {"client-options": secret}
        )
    )


def test_rejects_malformed_or_missing_file(tmp_path):
    (tmp_path / "job.json").write_text("{")
    for name in ("job.json", "absent.toml"):
        with pytest.raises(ConfigError, match="cannot read"):
            JobConfig.from_file(tmp_path / name)
