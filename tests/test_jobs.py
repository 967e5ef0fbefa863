"""Tests for configured jobs, job history and the CLI."""

from __future__ import annotations

import json
import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from onceward import (
    ConfigError,
    JobConfig,
    UnknownTopic,
    read_history,
    recover_job,
    run_job,
    write_batch,
)
from onceward.catalog import AUDITS, QUERIES, run_audit
from onceward.cli import main
from onceward.drills.faults import CrashingTopic, InjectedCrash
from onceward.jobs.fleet import run_jobs
from onceward.runtime.session import session_settings
from tests.comparing import to_tuples
from tests.small_rows import (
    EDGE_CASE_ROWS,
    SCHEMA,
    expected_records,
    make_df,
    held,
    job_settings,
    make_labelled_rows,
    land,
)

# Informational audits that describe a job. All other audits return only violations.
DESCRIPTIVE_REPORTS = {
    "committed_read",
    "batch_checksum_audit",
    "record_lineage",
    "journal_health",
    "backlog_over_time",
    "approx_payload_sizes",
}


def parse_config(settings: dict) -> JobConfig:
    return JobConfig.from_mapping({"stream-uploading": settings})


def file_names(history) -> list[tuple]:
    return sorted(
        to_tuples(
            history.files.select(F.substring_index("file_id", "/", -1), "batch_id")
        )
    )


@pytest.fixture
def topic(store):
    return store.create("orders", 2)


@pytest.mark.parametrize("source_format", ["parquet", "orc", "json", "json-lines"])
def test_source_formats_with_inferred_schema(spark, topic, tmp_path, source_format):
    make_df(spark, EDGE_CASE_ROWS).write.save(
        str(tmp_path / "source"), source_format.removesuffix("-lines")
    )
    config = parse_config(job_settings(tmp_path, source_format))

    assert run_job(spark, config) == {0: len(EDGE_CASE_ROWS)}
    assert run_job(spark, config) == {}
    assert held(topic) == expected_records(EDGE_CASE_ROWS, width=2)
    assert to_tuples(run_audit("offset_check", read_history(spark, config), "id")) == []


@pytest.mark.parametrize(
    "source_format, schema",
    [("csv", f"{SCHEMA}, _corrupt_record string"), ("csv-lines", SCHEMA)],
)
def test_csv_job_quarantines_malformed_and_oversized_rows(
    spark, topic, tmp_path, source_format, schema
):
    (tmp_path / "source").mkdir()
    (tmp_path / "source" / "a.csv").write_text(
        f"id;label\n2;row 2\nx;bad id\n3;{'long' * 20}\n1;row 1\n"
    )
    settings = job_settings(tmp_path, source_format, {"header": True, "sep": ";"})
    settings["source-config"] |= {"explicit-infer-schema": False, "schema": schema}
    config = parse_config(
        settings | {"quarantine-dir": str(tmp_path / "held"), "max-message-bytes": 50}
    )
    run_job(spark, config)

    assert held(topic) == expected_records(make_labelled_rows([1, 2]), width=2)
    quarantined_df = spark.read.parquet(str(tmp_path / "held" / "batch-0-*")).select(
        "id", "_corrupt_record"
    )
    assert set(to_tuples(quarantined_df)) == {(None, "x;bad id"), (3, None)}
    assert to_tuples(run_audit("reconcile", read_history(spark, config), "id")) == []


def test_job_with_new_checkpoint_appends_to_existing_quarantine(spark, topic, tmp_path):
    overrides = {"quarantine-dir": str(tmp_path / "held"), "max-message-bytes": 1}
    overrides["topic-store"] = str(tmp_path / "topics")
    for i in range(2):
        (job_dir := tmp_path / f"job-{i}").mkdir()
        land(job_dir / "source", make_labelled_rows([i]))
        assert run_job(spark, parse_config(job_settings(job_dir) | overrides)) == {0: 0}
    assert sorted(
        to_tuples(spark.read.parquet(str(tmp_path / "held" / "*")))
    ) == make_labelled_rows([0, 1])


@pytest.mark.parametrize("source_format", ["parquet", "json-lines"])
def test_job_without_files_sends_nothing(spark, topic, tmp_path, source_format):
    (tmp_path / "source").mkdir()
    assert run_job(spark, parse_config(job_settings(tmp_path, source_format))) == {}


def test_misconfigured_job_fails_before_starting_stream(spark, store, tmp_path):
    land(tmp_path / "source", make_labelled_rows([1]))
    with pytest.raises(UnknownTopic):
        run_job(spark, parse_config(job_settings(tmp_path)))
    store.create("orders", 2)
    with pytest.raises(ConfigError, match="order_id"):
        run_job(spark, parse_config(job_settings(tmp_path) | {"id-column": "order_id"}))
    assert not (tmp_path / "checkpoint").exists()


def test_interrupted_batch_keeps_schema_when_id_type_changes_to_string(
    spark, topic, tmp_path
):
    config = parse_config(job_settings(tmp_path, "json"))
    make_df(spark, make_labelled_rows(range(30))).write.json(str(tmp_path / "source"))
    with pytest.raises(InjectedCrash):
        run_job(spark, config, CrashingTopic(topic, 0, F.col("send_rank") < 5))
    (tmp_path / "source" / "later.json").write_text('{"id":"A-1"}')

    assert run_job(spark, config) == {0: 20, 1: 1}
    assert held(topic.read().where("batch_id = 0")) == expected_records(
        make_labelled_rows(range(30)), width=2
    )
    assert [payload for _, _, payload in held(topic.read().where("batch_id = 1"))] == [
        '{"id":"A-1"}'
    ]


def test_interrupted_recovery_can_be_retried_and_job_resumes(
    spark, any_size, new_topic, tmp_path
):
    topic = new_topic(2)
    config = parse_config(job_settings(tmp_path, options={"maxFilesPerTrigger": 1}))
    write_batch(make_df(spark, EDGE_CASE_ROWS[::2]), topic, "id", topic.end_offsets())
    land(tmp_path / "source", EDGE_CASE_ROWS[:70])
    land(tmp_path / "source", EDGE_CASE_ROWS[70:])

    with pytest.raises(StreamingQueryException):
        recover_job(spark, config, CrashingTopic(topic, 0, F.col("send_rank") < 3))
    assert recover_job(spark, config, topic) == len(EDGE_CASE_ROWS[1::2]) - 6
    with pytest.raises(ConfigError, match="exists"):
        recover_job(spark, config, topic)
    land(tmp_path / "source", EDGE_CASE_ROWS[:1])

    assert run_job(spark, config, topic) == {1: 1}
    assert held(topic) == expected_records(
        EDGE_CASE_ROWS[::2], EDGE_CASE_ROWS[1::2], EDGE_CASE_ROWS[:1], width=2
    )


@pytest.mark.parametrize(
    "change", [{"target-topic": "other"}, {"checkpoint-dir": "other"}]
)
def test_rejects_jobs_sharing_topic_or_checkpoint(spark, tmp_path, change):
    with pytest.raises(ConfigError, match="several jobs"):
        run_jobs(
            spark,
            [
                parse_config(job_settings(tmp_path)),
                parse_config(job_settings(tmp_path) | change),
            ],
        )


def test_history_survives_checkpoint_log_compaction_and_purge(spark, topic, tmp_path):
    source_dir = tmp_path / "a source"
    config = parse_config(
        job_settings(
            tmp_path, options={"path": str(source_dir), "maxFilesPerTrigger": 1}
        )
    )
    for i in range(7):
        os.utime(
            land(source_dir, make_labelled_rows([i, i + 10])),
            (0, time.time() - 100 + i),
        )
    short_retention_conf = {
        "spark.sql.streaming.minBatchesToRetain": "2",
        "spark.sql.streaming.fileSource.log.compactInterval": "3",
    }
    with session_settings(spark, short_retention_conf):
        run_job(spark, config)
    land(source_dir, make_labelled_rows([99]))
    history = read_history(spark, config)

    assert not (tmp_path / "checkpoint" / "commits" / "0").exists()
    assert file_names(history) == [
        (f"file-00{n}.parquet", n if n < 7 else None) for n in range(8)
    ]
    assert sorted(to_tuples(history.commits.select("batch_id"))) == [
        (n,) for n in range(7)
    ]
    assert {
        name for name in AUDITS if to_tuples(run_audit(name, history, "id"))
    } == DESCRIPTIVE_REPORTS


def test_history_handles_batch_spanning_two_file_listings(spark, topic, tmp_path):
    config = parse_config(job_settings(tmp_path))
    source_dir = tmp_path / "source"
    checkpoint_dir = tmp_path / "checkpoint"
    land(source_dir, make_labelled_rows([0]))
    run_job(spark, config)
    # Simulate a run that logged its file listing but crashed before recording the batch.
    source_log_entry = {
        "path": land(source_dir, make_labelled_rows([1])).as_uri(),
        "timestamp": int(time.time() * 1000),
        "batchId": 1,
    }
    (checkpoint_dir / "sources" / "0" / "1").write_text(
        f"v1\n{json.dumps(source_log_entry)}"
    )
    for i in (2, 3):
        land(source_dir, make_labelled_rows([i]))
        run_job(spark, config)

    history = read_history(spark, config)
    assert [batch_id for _, batch_id in file_names(history)] == [0, 1, 1, 2]
    assert to_tuples(run_audit("offset_check", history, "id")) == []


def test_history_handles_json_lines_repartitioned_for_parsing(spark, topic, tmp_path):
    spark.range(8000).selectExpr("id", "repeat('x', 100) AS label").write.json(
        str(tmp_path / "source")
    )
    config = parse_config(
        job_settings(tmp_path, "json-lines", {"maxFilesPerTrigger": 4})
    )
    assert run_job(spark, config) == {0: 4000, 1: 4000}
    assert to_tuples(run_audit("offset_check", read_history(spark, config), "id")) == []


def test_audits_detect_second_writer_and_rewritten_file(spark, topic, tmp_path):
    config = parse_config(job_settings(tmp_path))
    source_file = land(tmp_path / "source", make_labelled_rows(range(6)))
    run_job(spark, config)
    write_batch(
        make_df(spark, [(2, "from another writer")]), topic, "id", topic.end_offsets()
    )
    land(tmp_path / "elsewhere", make_labelled_rows(range(7))).replace(source_file)
    history = read_history(spark, config)

    diff_df = run_audit("reconcile", history, "id").select("msg_value", "status")
    assert sorted(to_tuples(diff_df)) == [
        (b'{"id":2,"label":"from another writer"}', "surplus"),
        (b'{"id":6,"label":"row 6"}', "lost"),
    ]
    assert to_tuples(
        run_audit("rewritten_files", history, "id").select("row_count", "absent_rows")
    ) == [(7, 1)]


def test_cli_creates_topic_runs_job_and_audits(spark, tmp_path, capsys):
    land(tmp_path / "source", make_labelled_rows(range(11)))
    config_path = tmp_path / "job.json"
    store_dir = str(tmp_path / "topics")
    config_path.write_text(json.dumps({"stream-uploading": job_settings(tmp_path)}))

    assert main(["run", str(config_path)]) == 1
    assert main(["audit", "reconcile", str(config_path)]) == 1
    assert "UnknownTopic" in capsys.readouterr().err

    assert main(["topic", store_dir, "orders", "--partitions", "2"]) == 0
    assert main(["run", str(config_path)]) == 0
    assert main(["topic", store_dir, "orders"]) == 0
    assert capsys.readouterr().out.splitlines() == [
        '{"orders": {"0": 0, "1": 0}}',
        "orders: sent 11 rows in 1 batches",
        '{"orders": {"0": 4, "1": 7}}',
    ]

    assert (
        main(
            [
                "audit",
                "journal_health",
                str(config_path),
                "--output",
                str(tmp_path / "health"),
            ]
        )
        == 0
    )
    assert to_tuples(spark.read.parquet(str(tmp_path / "health"))) == [
        ("orders", 0, "ok", 2, True)
    ]
    assert main(["audit", "reconcile", str(config_path), "--expect-none"]) == 0
    assert main(["audit", "record_lineage", str(config_path), "--expect-none"]) == 1


def test_cli_lists_and_runs_queries(spark, data_dir, capsys):
    assert main(["list"]) == 0
    assert {
        line.split()[0] for line in capsys.readouterr().out.splitlines()[:-2]
    } == QUERIES.keys() | AUDITS.keys()
    assert main(["query", "end_offsets", str(data_dir / "sf0.001")]) == 0
    assert "start_offset" in capsys.readouterr().out
