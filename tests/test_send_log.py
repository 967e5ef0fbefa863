"""Tests for the send attempt log and per-batch job logging."""

from __future__ import annotations

import json
import logging
from functools import partial

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from onceward import CapturedTopic, read_send_log, run_job, write_batch
from onceward.cli import main
from onceward.drills.faults import DisconnectingClient
from onceward.drills.lifecycle import JobLifecycle
from onceward.errors import CheckFailed
from onceward.jobs.sandbox import PARTITIONS, TOPIC, sandbox
from onceward.sources.tables import Tables
from onceward.topics.send_log import SendAttempt, SendLog
from tests.comparing import to_tuples
from tests.small_rows import (
    expected_records,
    make_df,
    job_settings,
    make_labelled_rows,
    land,
)


def test_failed_task_is_recorded_in_send_log(spark, tmp_path):
    def make_topic(**options):
        return CapturedTopic(
            spark,
            "orders",
            tmp_path / "topic",
            1,
            send_log_dir=tmp_path / "a log%",
            **options,
        )

    # Two groups are acknowledged. The fifth message is also delivered, but never acknowledged.
    rows = make_labelled_rows(range(10))
    failing_topic = make_topic(
        client=partial(DisconnectingClient, {0: 5}), attempts=1, group_size=2
    )
    with pytest.raises(PythonException, match="lost the connection"):
        write_batch(make_df(spark, rows), failing_topic, "id", {0: 0}, 7)
    write_batch(make_df(spark, rows), make_topic(), "id", {0: 0}, 7)

    payload_size = len(expected_records(rows, width=1)[0][2])
    attempts_df = read_send_log(spark, tmp_path / "a log%").orderBy("started_at")
    assert to_tuples(
        attempts_df.select(
            "batch_id", "seen_offset", "sent_records", "sent_bytes", "outcome"
        )
    ) == [
        (7, 0, 4, 4 * payload_size, "failed"),
        (7, 5, 0, 0, "failed"),
        (7, 5, 5, 5 * payload_size, "ok"),
    ]


def test_unfinished_attempt_has_null_completion_fields(spark, tmp_path):
    SendLog(tmp_path.as_uri()).started(
        SendAttempt("orders", 0, 1, "client", base_offset=5, seen_offset=8)
    )
    attempts_df = read_send_log(spark, tmp_path)
    assert to_tuples(
        attempts_df.select("seen_offset", "ended_at", "sent_records", "outcome")
    ) == [(8, None, None, None)]


def test_log_write_failure_only_warns(tmp_path, caplog):
    SendLog((tmp_path / "missing").as_uri()).started(
        SendAttempt("orders", 0, 1, "client", 0, 0)
    )
    assert "could not log" in caplog.text


def test_attempt_audits_read_send_log_from_job_config(spark, tmp_path, capsys):
    land(tmp_path / "source", make_labelled_rows(range(10)))
    settings = job_settings(tmp_path) | {
        "topic-store": None,
        "bootstrap-servers": "broker:9092",
    }
    config_path = tmp_path / "job.json"
    config_path.write_text(json.dumps({"stream-uploading": settings}))
    assert main(["audit", "retry_report", str(config_path)]) == 1
    assert "send-log-dir" in capsys.readouterr().err

    job_config = {
        "stream-uploading": settings | {"send-log-dir": str(tmp_path / "log")}
    }
    config_path.write_text(json.dumps(job_config))
    run_job(
        spark,
        job_config,
        connect=partial(DisconnectingClient, {0: 4}, (tmp_path / "broker").as_uri(), 1),
    )
    assert (
        main(
            [
                "audit",
                "retry_report",
                str(config_path),
                "--output",
                str(tmp_path / "retries"),
            ]
        )
        == 0
    )
    assert to_tuples(spark.read.parquet(str(tmp_path / "retries"))) == [
        ("orders", 0, 0, 2, "ok", 4, 4)
    ]
    assert main(["audit", "attempt_overlaps", str(config_path), "--expect-none"]) == 0


def test_job_logs_attempts_and_lifecycle_check_detects_extra_record(
    spark, odd_dir, caplog
):
    caplog.set_level(logging.INFO, "onceward")
    with sandbox(spark) as env:
        job = JobLifecycle(
            env,
            Tables(spark, str(odd_dir))["source_rows"],
            F.pmod("file_id", F.lit(2)),
            split_lot=1,
        )
        job.run(lot=0, dies_after=F.lit(True))
        job.run(lot=1)
        attempts = [
            record.args[1:3]
            for record in caplog.records
            if record.name == "onceward.streaming.journal"
        ]
        assert attempts == [
            (0, "first attempt"),
            (0, "replay"),
            (1, "first attempt"),
            (2, "first attempt"),
        ]
        query_id = json.loads((env.checkpoint_dir / "metadata").read_text())["id"]
        assert f"{TOPIC}, batch 2: run by query {query_id}" in caplog.messages

        topic = CapturedTopic(spark, TOPIC, env.source_dir / "broker", PARTITIONS)
        write_batch(
            make_df(spark, make_labelled_rows([1])), topic, "id", topic.end_offsets()
        )
        with pytest.raises(CheckFailed, match="after run 3"):
            job.run()
