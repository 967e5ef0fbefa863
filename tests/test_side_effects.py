"""Tests for job side effects: quarantine, restart rejection, journaling, state eviction and result finalization."""

from __future__ import annotations

import json
import logging
from collections import Counter
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from onceward import drain
from onceward.audits.queries import journal_rebuild
from onceward.audits.queries_sql import JOURNAL_REBUILD
from onceward.jobs.queries import resume_stopped_jobs
from onceward.operators.queries import dedup_by_id
from onceward.runtime.paths import SharedPath
from onceward.runtime.session import create_local_dataframe
from onceward.sources.staging import MicroBatchFeed
from onceward.sources.tables import Tables
from onceward.streaming import queries as streaming
from onceward.streaming.consumers import OverdueRowMonitor
from onceward.streaming.dedup import deduplicate_within_watermark
from onceward.streaming.queries_sql import STREAM_OVERDUE_ROWS
from tests.by_hand import as_bigint, load, payload, whole_object
from tests.comparing import assert_same_table, run_sql, to_tuples


@pytest.mark.parametrize(
    "query, needed",
    [
        (dedup_by_id, "record_id"),
        (streaming.stream_dedup_within_watermark, "event_time"),
    ],
)
def test_dedup_quarantines_rows_with_null_required_column(
    spark, odd_dir, quarantined, query, needed
):
    query(spark, str(odd_dir))
    invalid_payloads = Counter(
        payload(row) for row in load(odd_dir, "source_rows") if row[needed] is None
    )
    assert invalid_payloads and Counter(map(payload, quarantined())) == invalid_payloads


def test_upsert_quarantines_invalid_records_with_partition_and_offset(
    spark, odd_dir, quarantined
):
    def to_comparison_key(record: dict) -> tuple:
        return (
            record["topic"],
            record["partition_no"],
            record["log_offset"],
            record["msg_value"],
        )

    streaming.latest_state_upsert(spark, str(odd_dir))
    records = load(odd_dir, "topic_records")
    invalid_records = [
        record
        for record in records
        if as_bigint((whole_object(record["msg_value"]) or {}).get("record_id")) is None
    ]
    assert invalid_records and Counter(
        map(to_comparison_key, quarantined())
    ) == Counter(map(to_comparison_key, invalid_records))


def test_restart_logs_rejections_and_journals_and_commits_new_batches(
    spark, given_dir, left_behind, caplog
):
    with caplog.at_level(logging.WARNING, "onceward.jobs.restart"):
        sent_df = resume_stopped_jobs(spark, str(given_dir))
    first_offsets = to_tuples(
        sent_df.groupBy("topic", "batch_id", "partition_no").min("log_offset")
    )

    rejections = dict(
        record.args
        for record in caplog.records
        if record.name == "onceward.jobs.restart"
    )
    assert all(
        any(fault in reason for reason in rejections.values())
        for fault in ("unreadable", "truncated", "overrun")
    )
    assert not rejections.keys() & {topic for topic, *_ in first_offsets}

    journaled_batches = {
        (entry["topic"], entry["batch_id"])
        for entry in load(given_dir, "offset_journal")
    }
    assert any(
        (topic, batch_id) not in journaled_batches
        for topic, batch_id, *_ in first_offsets
    )
    for topic, batch_id, partition, first_offset in first_offsets:
        entries = left_behind(f"restart-*/checkpoint/*-{topic}-offsets/{batch_id}")
        base_offsets = [
            json.loads(entry.read_text())[topic][str(partition)] for entry in entries
        ]
        assert base_offsets == (
            [] if (topic, batch_id) in journaled_batches else [first_offset]
        )
        assert left_behind(f"restart-*/checkpoint/commits-{topic}/{batch_id}")


def test_journal_rebuild_changes_only_rebuilt_entries(spark, given_dir, left_behind):
    def index_by_batch(entries: list[dict]) -> dict:
        return {
            (entry["topic"], entry["batch_id"]): (entry["body"], entry["written_at"])
            for entry in entries
        }

    journal_rebuild(spark, str(given_dir))
    (repaired_path,) = left_behind("repaired-*/offset_journal.parquet")
    old = index_by_batch(load(given_dir, "offset_journal"))
    new = index_by_batch(pq.read_table(repaired_path).to_pylist())
    rebuilt = {row[:2] for row in to_tuples(run_sql(given_dir, JOURNAL_REBUILD))}
    assert (
        rebuilt
        and {batch for batch in old | new if old.get(batch) != new.get(batch)}
        == rebuilt
    )


def test_dedup_evicts_state_older_than_watermark(spark, tmp_path):
    rows = [
        (day, number, datetime(2025, 3, day, tzinfo=UTC))
        for day in (1, 5, 9)
        for number in range(10)
    ]
    df = create_local_dataframe(spark, rows, "day int, number int, at timestamp")
    feed = MicroBatchFeed(
        df, F.col("day"), df.columns, SharedPath(spark, tmp_path / "feed")
    )
    writer = deduplicate_within_watermark(
        feed.stream(), "at", "24 hours"
    ).writeStream.format("noop")
    drain(
        writer.option("checkpointLocation", str(tmp_path / "checkpoint")),
        arrivals=feed.arrivals(),
    )
    assert (
        spark.read.format("statestore").load(str(tmp_path / "checkpoint")).count() == 10
    )


@pytest.mark.parametrize(
    "instalment",
    ["int(file_id IS NULL)", "int(file_id IS NOT NULL)", "pmod(hash(at), 3)"],
)
def test_overdue_rows_are_independent_of_arrival_order(
    spark, odd_dir, tmp_path, instalment
):
    tables = Tables(spark, str(odd_dir))
    source_df = (
        tables.messages()
        .join(tables["source_files"], "file_id")
        .withColumnRenamed("modified_at", "at")
    )
    sent_df = tables["topic_records"].withColumnRenamed("sent_at", "at")
    events_df = source_df.unionByName(sent_df, allowMissingColumns=True)
    feed = MicroBatchFeed(
        events_df,
        F.expr(instalment),
        ["topic", "file_id", "at", "msg_value"],
        SharedPath(spark, tmp_path / "feed"),
    )
    stream = feed.stream()
    monitor = OverdueRowMonitor(
        stream.where("file_id IS NOT NULL").withColumnRenamed("at", "modified_at"),
        stream.where("file_id IS NULL").withColumnRenamed("at", "sent_at"),
        tmp_path / "watch",
        timedelta(hours=1),
        timedelta(hours=6),
    )
    drain(monitor.writer(), arrivals=feed.arrivals())

    assert_same_table(monitor.read(), run_sql(odd_dir, STREAM_OVERDUE_ROWS))
    assert {file.split("/")[-2] for file in monitor.read().inputFiles()} == {
        f"after-{len(feed.instalments) - 1}"
    }
