"""Recovery drills that run on a directory of tables. Each validates the state left by its injected crash."""

from __future__ import annotations

import math
from collections import Counter
from contextlib import suppress
from dataclasses import replace
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onceward.drills.faults import (
    CrashingFanOut,
    CrashingJournal,
    CrashingTopic,
    DisconnectingClient,
    InjectedCrash,
    run_until_crash,
)
from onceward.drills.lifecycle import JobLifecycle
from onceward.errors import ensure
from onceward.functions.routing import lookup_partition_offset, partition_for_id
from onceward.jobs.checkpoints import read_history
from onceward.jobs.config import JobConfig
from onceward.jobs.ingest import run_job
from onceward.jobs.recovery import recover_job
from onceward.jobs.sandbox import (
    PARTITIONS,
    TOPIC,
    Sandbox,
    zero_offsets,
    routing_id,
    sandbox,
)
from onceward.plans.history import OFFSET_KEYS
from onceward.plans.progress import open_batch_progress
from onceward.runtime.scratch import materialize, temporary_folder, create_work_folder
from onceward.runtime.session import (
    SHARED_CODEGEN_SETTINGS,
    create_local_dataframe,
    session_settings,
)
from onceward.sources.staging import MicroBatchFeed
from onceward.sources.tables import DATA_COLUMNS, ID_COLUMN, Tables
from onceward.streaming.fanout import FanOutSink
from onceward.streaming.sink import ExactlyOnceSink
from onceward.topics.capture import CapturedTopic
from onceward.topics.records import payload_text
from onceward.topics.store import StoredTopic, TopicStore
from onceward.topics.writer import write_batch

FAILING_BATCH = 1
GROWN_PARTITIONS = 24
EVENT_PARTITIONS = 4
RUNS_TO_FINISH = 4
LOTS = 5

# A run that crashes mid-batch first sends up to SENT_BEFORE_CRASH + p rows to each partition p.
SENT_BEFORE_CRASH = 3


def recover_partial_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crash mid-batch, restart after new files arrive, and report which run wrote each record."""
    source = Tables(spark, sf_dir)["source_rows"]
    with sandbox(spark) as env:
        feed = _crash_in_second_batch(env, source)
        feed.land()
        env.sink(ID_COLUMN, _open_topic_for_run(env, 2)).drain(
            feed.stream(), arrivals=feed.arrivals()
        )
    return env.delivered("batch_id", _run_no(), payload_text())


def recover_uncommitted_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crash after sending a batch but before committing it; the replay must not resend any records."""
    source = Tables(spark, sf_dir)["source_rows"]
    with sandbox(spark) as env:
        feed = env.daily_feed(source)
        crashing_topic = CrashingTopic(
            _open_topic_for_run(env, 1), FAILING_BATCH, gets_through=F.lit(True)
        )
        if run_until_crash(
            env.sink(ID_COLUMN, crashing_topic), feed.stream(), arrivals=feed.arrivals()
        ):
            _check_interrupted(env, _failing_batch_counts(source, feed))
        env.sink(ID_COLUMN, _open_topic_for_run(env, 2)).drain(
            feed.stream(), arrivals=feed.arrivals()
        )
    return env.delivered("batch_id", _run_no(), payload_text())


def recover_after_partition_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add topic partitions after a mid-batch crash; only later batches may use the new partitions."""
    source = Tables(spark, sf_dir)["source_rows"]
    with sandbox(spark) as env:
        feed = _crash_in_second_batch(env, source)
        env.store.grow(TOPIC, GROWN_PARTITIONS)
        feed.land()
        env.sink(ID_COLUMN).drain(feed.stream(), arrivals=feed.arrivals())
    return env.delivered("batch_id", payload_text())


def recover_after_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crash on the first JSON file, then add files with different types; the replayed batch must keep its schema."""
    lines = Tables(spark, sf_dir)["json_lines"]
    in_first_file = F.col("file_name") == lines.agg(F.min("file_name")).first()[0]
    with sandbox(spark) as env:
        config = env.json_lines_config(ID_COLUMN)
        lines.where(in_first_file).select("raw_text").write.text(str(env.source_dir))
        with suppress(InjectedCrash):
            run_job(spark, config, CrashingTopic(env.topic, 0, F.col("send_rank") == 0))
        lines.where(~in_first_file).select("raw_text").write.mode("append").text(
            str(env.source_dir)
        )
        run_job(spark, config)
    return env.delivered("batch_id", payload_text())


def batch_offset_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crash while writing a journal entry and again while sending, then recover and return the journal files."""
    with sandbox(spark) as env:
        feed = env.daily_feed(Tables(spark, sf_dir)["source_rows"])
        crashing_journal = CrashingJournal(env.journal, FAILING_BATCH)
        if run_until_crash(
            ExactlyOnceSink(env.topic, crashing_journal, ID_COLUMN),
            feed.stream(),
            arrivals=feed.arrivals(),
        ):
            ensure(
                env.journal.next_batch_id() == FAILING_BATCH,
                "a half-written entry is visible",
            )
            crashing_topic = CrashingTopic(
                env.topic, FAILING_BATCH, _is_sent_before_crash()
            )
            ensure(
                run_until_crash(env.sink(ID_COLUMN, crashing_topic), feed.stream()),
                "the batch was not replayed",
            )
            env.sink(ID_COLUMN).drain(feed.stream(), arrivals=feed.arrivals())
    return env.journal.entries().select("batch_id", "file_path", "body")


def checkpoint_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crash mid-batch and report per-partition progress using only the job's persisted state."""
    with sandbox(spark) as env:
        feed = _crash_in_second_batch(env, Tables(spark, sf_dir)["source_rows"])
        return materialize(
            open_batch_progress(
                *read_history(spark, _build_job_config(env, feed))
            ).drop("topic")
        )


def resume_on_new_checkpoint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crash mid-batch and lose the checkpoint, then backfill missing rows by comparing content and resume."""
    with sandbox(spark) as env:
        feed = _crash_in_second_batch(env, Tables(spark, sf_dir)["source_rows"])
        config = replace(
            _build_job_config(env, feed), checkpoint_dir=f"{env.checkpoint_dir}-new"
        )
        feed.land()
        recover_job(spark, config, _open_topic_for_run(env, 2))
        run_job(spark, config, _open_topic_for_run(env, 3), feed.arrivals())
    return env.delivered(_run_no(), payload_text())


def recover_task_retry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Disconnect each partition's sender halfway; the retry must get its resume offset from the topic alone."""
    rows = Tables(spark, sf_dir).data()
    disconnect_offsets = {
        partition_no: row_count // 2
        for partition_no, row_count in _count_by_partition(rows, ID_COLUMN).items()
    }
    capture_dir = create_work_folder(spark, "captured")
    topic = CapturedTopic(
        spark,
        TOPIC,
        capture_dir,
        PARTITIONS,
        client=partial(DisconnectingClient, disconnect_offsets),
    )
    write_batch(rows, topic, ID_COLUMN, zero_offsets())
    attempt_no = F.substring_index("writer", "-", -1).cast("int").alias("attempt_no")
    return topic.read().select("partition_no", "log_offset", attempt_no, payload_text())


def recover_repeated_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retry a skewed batch until it commits and report skipped, sent and remaining rows per run and partition."""
    tables = Tables(spark, sf_dir)
    planned_counts = _count_by_partition(tables["source_rows"], "account_id")
    max_partition_size = max(planned_counts.values(), default=0)
    rows_per_run = math.ceil(max_partition_size / RUNS_TO_FINISH)
    run_stats = []
    with sandbox(spark) as env:
        for run_no in count(1):
            start_offsets = env.topic.end_offsets()
            topic = env.topic
            if max(start_offsets.values()) + rows_per_run < max_partition_size:
                topic = CrashingTopic(
                    topic,
                    0,
                    F.col("log_offset")
                    < lookup_partition_offset(start_offsets) + rows_per_run,
                )
            stream = tables.stream("source_rows").select(*DATA_COLUMNS)
            crashed = run_until_crash(env.sink("account_id", topic), stream)
            for partition_no, end in env.topic.end_offsets().items():
                run_stats.append(
                    (
                        run_no,
                        partition_no,
                        start_offsets[partition_no],
                        end - start_offsets[partition_no],
                        planned_counts[partition_no] - end,
                    )
                )
            if not crashed:
                break
    return create_local_dataframe(
        spark,
        run_stats,
        "run_no int, partition_no int, skipped long, sent long, remaining long",
    )


def events_recovery_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream events through a crash and restart, and return per-partition counts to verify exactly-once delivery."""
    events = Tables(spark, sf_dir).stream("events")
    with sandbox(spark, EVENT_PARTITIONS) as env:
        run_until_crash(
            env.sink(
                "event_id",
                CrashingTopic(_open_topic_for_run(env, 1), 0, _is_sent_before_crash()),
            ),
            events,
        )
        env.sink("event_id", _open_topic_for_run(env, 2)).drain(events)
    summary = (
        env.topic.read()
        .groupBy("partition_no")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct(routing_id("event_id")).alias("distinct_ids"),
            F.count_if(_run_no() == 2).alias("resumed"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
        )
    )
    partitions = create_local_dataframe(
        spark,
        [(partition_no,) for partition_no in range(EVENT_PARTITIONS)],
        "partition_no int",
    )
    return partitions.join(summary, "partition_no", "left").fillna(
        0, ["records", "distinct_ids", "resumed"]
    )


def broker_job_lifecycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a broker job through incremental loads, two crashes and an idle restart, and report its send metrics."""
    with sandbox(spark) as env:
        job = JobLifecycle(
            env,
            Tables(spark, sf_dir)["source_rows"],
            F.pmod("file_id", F.lit(LOTS)),
            split_lot=4,
        )
        job.run(lot=0)
        job.run(lot=1)
        job.run(lot=2, dies_after=_is_sent_before_crash())
        job.run()
        job.run(lot=3, dies_after=F.lit(True))
        job.run()
        job.run(lot=4)
        job.run()
    return job.reports()


def stream_fanout_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fan out a stream to topics by source file, recovering from a crash that leaves a batch in only some topics."""
    tables = Tables(spark, sf_dir)
    work_dir = create_work_folder(spark, "delivery")
    store = TopicStore(spark, work_dir / "topics")
    topics = [
        store.create(row.topic, row.partition_count)
        for row in tables["topics"].collect()
    ]
    sink_args = (
        spark,
        topics,
        work_dir / "checkpoint",
        ID_COLUMN,
        work_dir / "unrouted",
    )
    with temporary_folder(spark, "source") as source_dir, session_settings(
        spark, SHARED_CODEGEN_SETTINGS
    ):
        feed = MicroBatchFeed(
            tables["source_rows"],
            F.unix_date("load_date"),
            [*DATA_COLUMNS, "file_id"],
            source_dir,
        )
        stream = feed.stream().join(
            tables["source_files"].select("file_id", "topic"), "file_id", "left"
        )
        run_until_crash(
            CrashingFanOut(FAILING_BATCH, *sink_args, columns=DATA_COLUMNS),
            stream,
            arrivals=feed.arrivals(),
        )
        FanOutSink(*sink_args, columns=DATA_COLUMNS).drain(
            stream, arrivals=feed.arrivals()
        )
    return store.read().select(*OFFSET_KEYS, "batch_id", payload_text())


def _build_job_config(env: Sandbox, feed: MicroBatchFeed) -> JobConfig:
    return replace(
        JobConfig.from_mapping(env.config("parquet", ID_COLUMN)), source=feed.source
    )


def _open_topic_for_run(env: Sandbox, run_no: int) -> StoredTopic:
    return env.store.topic(TOPIC, writer=str(run_no))


def _run_no() -> Column:
    return F.col("writer").cast("int").alias("run_no")


def _is_sent_before_crash() -> Column:
    return F.col("send_rank") < F.col("partition_no") + SENT_BEFORE_CRASH


def _count_by_partition(rows: DataFrame, id_column: str) -> Counter[int]:
    return Counter(
        dict(rows.groupBy(partition_for_id(id_column, PARTITIONS)).count().collect())
    )


def _failing_batch_counts(source: DataFrame, feed: MicroBatchFeed) -> Counter[int]:
    load_date = F.date_from_unix_date(F.lit(feed.instalments[FAILING_BATCH]))
    return _count_by_partition(source.where(F.col("load_date") == load_date), ID_COLUMN)


def _crash_in_second_batch(env: Sandbox, source: DataFrame) -> MicroBatchFeed:
    """Deliver the first daily batch in full and crash partway through the second, before later files land."""
    feed = env.daily_feed(source)
    crashing_topic = CrashingTopic(
        _open_topic_for_run(env, 1), FAILING_BATCH, _is_sent_before_crash()
    )
    if run_until_crash(
        env.sink(ID_COLUMN, crashing_topic),
        feed.stream(),
        arrivals=feed.arrivals(FAILING_BATCH + 1),
    ):
        send_limits = Counter(
            {
                partition_no: partition_no + SENT_BEFORE_CRASH
                for partition_no in range(PARTITIONS)
            }
        )
        _check_interrupted(env, _failing_batch_counts(source, feed) & send_limits)
    return feed


def _check_interrupted(env: Sandbox, expected_counts: Counter[int]) -> None:
    """Check that the failed batch has a journal entry, no commit, and the expected record count per partition."""
    ensure(
        env.journal.next_batch_id() == FAILING_BATCH + 1,
        "the failed batch has no journal entry",
    )
    ensure(env.journal.has_open_batch(), "the failed batch is committed")
    base_offsets = env.journal.bases_for(FAILING_BATCH, env.topic.end_offsets)
    expected_offsets = {
        partition_no: base + expected_counts[partition_no]
        for partition_no, base in base_offsets.items()
    }
    ensure(
        env.topic.end_offsets() == expected_offsets,
        "the failed run left other records than it should have",
    )
