"""Queries that run end-to-end jobs on a directory of tables and read back the resulting topics."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from onceward.errors import ensure
from onceward.functions.payloads import to_payload
from onceward.jobs.backfill import find_missing_messages, new_ids, send_new_batch
from onceward.jobs.config import JobConfig
from onceward.jobs.fleet import run_jobs, with_rejection_reasons
from onceward.jobs.ingest import run_job
from onceward.jobs.migration import migrate
from onceward.jobs.restart import RestartJob
from onceward.jobs.sandbox import routing_id, sandbox
from onceward.operators.joins import lookup_join
from onceward.plans.delivery import Encoding
from onceward.plans.history import OFFSET_KEYS, encode_source_messages
from onceward.runtime.parquet import write_parquet
from onceward.runtime.paths import SharedPath
from onceward.runtime.scratch import temporary_folder, create_work_folder
from onceward.runtime.session import create_local_dataframe
from onceward.sources import csv_lines, json_lines
from onceward.sources.readers import Source
from onceward.sources.staging import append_files, prepare_for_orc, write_text_files
from onceward.sources.tables import DATA_COLUMNS, DATA_SCHEMA, ID_COLUMN, Tables
from onceward.topics.records import payload_text
from onceward.topics.store import TopicStore

log = logging.getLogger(__name__)

BACKLOG_FILES = 10
BACKLOG_BATCHES = 5
MIGRATED_PARTITIONS = 32

CSV_OPTIONS = {
    "header": True,
    "sep": ";",
    "quote": '"',
    "timestampFormat": "dd.MM.yyyy HH:mm:ss",
    "timeZone": "UTC",
    "recursiveFileLookup": True,
}


def ingest_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the source rows from a Parquet directory through the config-driven entry point."""
    with sandbox(spark) as env:
        write_parquet(Tables(spark, sf_dir).data(), env.source_dir)
        run_job(spark, env.config("parquet", ID_COLUMN))
    return env.topic.read().select(
        *OFFSET_KEYS, F.col("msg_key").cast("string"), payload_text()
    )


def ingest_json_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest JSON lines with schema drift using one inferred schema. Corrupt lines are sent as text."""
    lines = Tables(spark, sf_dir)["json_lines"].select(F.col("raw_text").alias("value"))
    with sandbox(spark) as env:
        lines.write.text(str(env.source_dir))
        run_job(spark, env.json_lines_config(ID_COLUMN))

    # A valid object can also contain the corrupt-record field, so check those messages against the source lines.
    records = env.delivered(
        routing_id(ID_COLUMN), F.lit(False).alias("corrupt"), payload_text()
    )
    is_flagged = F.col("payload").startswith(f'{{"{json_lines.CORRUPT_COLUMN}":')
    corrupt_payload = to_payload(
        F.struct(F.col("value").alias(json_lines.CORRUPT_COLUMN))
    ).alias("payload")
    corrupt_lines = (
        json_lines.with_single_object_flag(lines)
        .where(~F.col("whole"))
        .select(corrupt_payload, "whole")
        .distinct()
    )
    joined = lookup_join(records.where(is_flagged), corrupt_lines, ["payload"], "left")
    return records.where(~is_flagged).unionByName(
        joined.withColumn("corrupt", F.col("whole").isNotNull()).drop("whole")
    )


def ingest_csv_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest CSV files with an explicit schema and quarantine the lines that do not match it."""
    with sandbox(spark) as env:
        write_text_files(Tables(spark, sf_dir)["csv_lines"], env.source_dir)
        config = env.config(
            csv_lines.FORMAT,
            ID_COLUMN,
            options=CSV_OPTIONS,
            schema=DATA_SCHEMA.toDDL(),
            settings={"quarantine-dir": str(env.quarantine_dir)},
        )
        run_job(spark, config)
    return env.delivered(payload_text())


def ingest_nested_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest ORC files with a string id and columns from every data type family."""
    with sandbox(spark) as env:
        orc_rows, restore_exprs = prepare_for_orc(Tables(spark, sf_dir)["typed_rows"])
        orc_rows.write.orc(str(env.source_dir))
        run_job(spark, env.config("orc", "row_key", columns=restore_exprs))
    return env.delivered(routing_id("row_key", "string"), payload_text())


def ingest_dated_folders_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest a date-partitioned directory, including the partition date in every message."""
    with sandbox(spark) as env:
        rows = Tables(spark, sf_dir)["source_rows"].select(*DATA_COLUMNS, "load_date")
        write_parquet(rows, env.source_dir, partition_by=["load_date"])
        run_job(spark, env.config("parquet", ID_COLUMN))
    return env.delivered(payload_text())


def ingest_topic_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the records of all topics, with their partitions and offsets, into a single target topic."""
    with sandbox(spark) as env:
        options = {"path": Tables(spark, sf_dir).pattern("topic_records")}
        run_job(spark, env.config("parquet", "log_offset", options))
    return env.delivered(routing_id("source_offset"), payload_text())


def rate_limited_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drain a backlog in one run, limiting each micro-batch to a fifth of the files."""
    with sandbox(spark) as env:
        append_files(Tables(spark, sf_dir).data(), env.source_dir, BACKLOG_FILES)
        backlog = spark.read.schema(DATA_SCHEMA).parquet(str(env.source_dir))
        file_count = backlog.select("_metadata.file_path").distinct().count()
        options = {
            "maxFilesPerTrigger": max(math.ceil(file_count / BACKLOG_BATCHES), 1)
        }
        run_job(spark, env.config("parquet", ID_COLUMN, options))
    return env.delivered("batch_id", routing_id(ID_COLUMN), payload_text())


def drain_and_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drain a multi-day backlog in one run; return the first offset and record count per batch and partition."""
    with sandbox(spark) as env:
        feed = env.daily_feed(Tables(spark, sf_dir)["source_rows"])
        config = env.config(
            "parquet", ID_COLUMN, feed.source.options, DATA_SCHEMA.toDDL()
        )
        run_job(spark, config, arrivals=feed.arrivals())
    return (
        env.topic.read()
        .groupBy("batch_id", "partition_no")
        .agg(F.min("log_offset").alias("first_offset"), F.count("*").alias("records"))
    )


def incremental_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the job after each daily load, then once more; return the offset range per run and partition."""
    offset_ranges = []
    with sandbox(spark) as env:
        feed = env.daily_feed(Tables(spark, sf_dir)["source_rows"])
        for run_no in range(1, len(feed.instalments) + 2):
            feed.land()
            base_offsets = env.topic.end_offsets()
            run_job(spark, env.config("parquet", ID_COLUMN, feed.source.options))
            for partition_no, end in env.topic.end_offsets().items():
                offset_ranges.append(
                    (
                        run_no,
                        partition_no,
                        base_offsets[partition_no],
                        end - base_offsets[partition_no],
                        end,
                    )
                )
    schema = (
        "run_no int, partition_no int, base_offset long, sent long, end_offset long"
    )
    return create_local_dataframe(spark, offset_ranges, schema)


def refused_jobs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the jobs that fail validation, each with its first rejection reason."""
    tables = Tables(spark, sf_dir)
    validated = with_rejection_reasons(
        tables["job_configs"], tables["topics"], DATA_COLUMNS
    )
    return validated.where(F.col("refusal").isNotNull()).select("job_name", "refusal")


def ingest_configured_jobs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate all job configurations, then run the valid jobs concurrently against empty topics."""
    tables = Tables(spark, sf_dir)
    valid_jobs = []
    for job in with_rejection_reasons(
        tables["job_configs"], tables["topics"], DATA_COLUMNS
    ).collect():
        if job.refusal is None:
            valid_jobs.append(job)
        else:
            log.warning("refusing job %s: %s", job.job_name, job.refusal)

    work_dir = create_work_folder(spark, "fleet")
    store = TopicStore(spark, work_dir / "topics")
    with temporary_folder(spark, "sources") as temp_dir:
        configs = []
        sources = _write_sources(tables, valid_jobs, temp_dir)
        for index, job in enumerate(valid_jobs):
            store.create(job.target_topic, job.partition_count)
            configs.append(
                JobConfig(
                    sources[job.job_name],
                    Encoding(job.id_column),
                    job.target_topic,
                    checkpoint_dir=str(work_dir / f"checkpoint-{index}"),
                    topic_store=str(store.root),
                )
            )
        run_jobs(spark, configs)

    job_topics = [(job.job_name, job.target_topic) for job in valid_jobs]
    writers = create_local_dataframe(spark, job_topics, "job_name string, topic string")
    return (
        store.read()
        .join(writers, "topic")
        .select("job_name", *OFFSET_KEYS, payload_text())
    )


def _write_sources(
    tables: Tables, jobs: list[Row], temp_dir: SharedPath
) -> dict[str, Source]:
    """Write each job's source directory, scanning the source rows once per format."""
    sources = {}
    for source_format in {job.source_format for job in jobs}:
        format_jobs = [job for job in jobs if job.source_format == source_format]
        paths = sorted({job.source_options["path"] for job in format_jobs})
        indexed_paths = create_local_dataframe(
            temp_dir.spark, enumerate(paths), "number int, folder string"
        )
        files = tables["source_files"].join(indexed_paths, "folder")
        rows = (
            tables["source_rows"].join(files, "file_id").select(*DATA_COLUMNS, "number")
        )
        rows, restore_exprs = (
            prepare_for_orc(rows, exact_times=True)
            if source_format == "orc"
            else (rows, {})
        )
        rows.write.partitionBy("number").save(
            str(temp_dir / source_format), source_format
        )

        schema = rows.drop("number").schema
        for job in format_jobs:
            folder = (
                temp_dir
                / source_format
                / f"number={paths.index(job.source_options['path'])}"
            )
            options = {
                key: value
                for key, value in job.source_options.items()
                if value is not None
            }
            options["path"] = str(folder.make_folder())
            sources[job.job_name] = Source(
                source_format, options, job.explicit_infer_schema, schema, restore_exprs
            )
    return sources


def resume_stopped_jobs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Finish safely resumable batches and deliver the backlogs on a copy of the topics; return the new records."""
    tables = Tables(spark, sf_dir)
    store, checkpoint_dir = _copy_topics(tables, create_work_folder(spark, "restart"))
    restart = RestartJob(
        tables["topics"],
        tables.messages(),
        tables["source_files"],
        tables["offset_journal"],
        tables["batch_commits"],
        store,
        checkpoint_dir,
    )
    restart.run()
    ensure(restart.run().sent == 0, "a second restart found more to send")
    return store.appended().select(*OFFSET_KEYS, "batch_id", payload_text())


def recover_lost_checkpoint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill all missing source rows into a copy of the topics and return the new records."""
    tables = Tables(spark, sf_dir)
    store, checkpoint_dir = _copy_topics(tables, create_work_folder(spark, "recovery"))
    messages = tables.messages().join(tables["source_files"], "file_id")

    def send_missing() -> int:
        return send_new_batch(
            find_missing_messages(messages, store.read()), store, checkpoint_dir
        )

    send_missing()
    ensure(send_missing() == 0, "rows were still missing after the recovery")
    return store.appended().select(*OFFSET_KEYS, routing_id(ID_COLUMN), payload_text())


def deliver_new_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Send the latest unprocessed row for each id not yet in its topic, using a copy of the topics."""
    tables = Tables(spark, sf_dir)
    store, checkpoint_dir = _copy_topics(tables, create_work_folder(spark, "new-ids"))
    versioned_rows = tables["source_rows"].withColumn(
        "version_time", F.col("event_time")
    )
    unprocessed_files = tables["source_files"].where(F.col("batch_id").isNull())
    backlog = encode_source_messages(versioned_rows, ID_COLUMN, DATA_COLUMNS).join(
        unprocessed_files, "file_id"
    )

    def send_new() -> int:
        new_messages = new_ids(
            backlog, store.read(), DATA_SCHEMA[ID_COLUMN], "version_time"
        )
        return send_new_batch(new_messages, store, checkpoint_dir)

    send_new()
    ensure(send_new() == 0, "ids were still missing after the delivery")
    return store.appended().select(*OFFSET_KEYS, routing_id(ID_COLUMN), payload_text())


def _copy_topics(tables: Tables, folder: SharedPath) -> tuple[TopicStore, SharedPath]:
    store = TopicStore.copy_of(
        tables["topics"], tables["topic_records"], folder / "topics"
    )
    return store, folder / "checkpoint"


def topic_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy every topic to a new one with 32 partitions; return each record's new and old partition and offset."""
    records = Tables(spark, sf_dir)["topic_records"]
    store = TopicStore(spark, create_work_folder(spark, "migration"))
    migrate(records, store, MIGRATED_PARTITIONS, DATA_SCHEMA[ID_COLUMN])
    rerun_sent_count = migrate(
        records, store, MIGRATED_PARTITIONS, DATA_SCHEMA[ID_COLUMN]
    )
    ensure(rerun_sent_count == 0, "the first copy was incomplete")
    return store.read().select(
        *OFFSET_KEYS,
        F.col("source_partition").alias("old_partition"),
        F.col("source_offset").alias("old_offset"),
        "msg_key",
        "msg_value",
    )
