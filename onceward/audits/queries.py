"""Entry points that run the audits on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onceward.audits import (
    attempts,
    checkpoints,
    content,
    files,
    journal,
    placement,
    versions,
)
from onceward.functions.journal_bodies import explode_base_offsets, with_base_offsets
from onceward.plans.history import BATCH_KEYS
from onceward.runtime.scratch import create_work_folder
from onceward.sources.tables import DATA_SCHEMA, ID_COLUMN, Tables


def reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each topic's missing and extra messages relative to the rows its job has read."""
    tables = Tables(spark, sf_dir)
    return content.differences(
        tables.messages(), tables["source_files"], tables["topic_records"]
    )


def duplicate_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate deliveries that consumers should skip."""
    tables = Tables(spark, sf_dir)
    return content.surplus_copies(
        tables.messages(), tables["source_files"], tables["topic_records"]
    )


def foreign_record_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find offset ranges that appear to have been written by another producer."""
    tables = Tables(spark, sf_dir)
    return content.foreign_runs(
        tables.messages(), tables["source_files"], tables["topic_records"]
    )


def record_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace every record back to its batch and its source file."""
    tables = Tables(spark, sf_dir)
    return content.lineage(
        tables.messages(),
        tables["source_files"],
        tables["offset_journal"],
        tables["topic_records"],
    )


def batch_checksum_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare counts and checksums to identify corrupted batches."""
    return content.batch_checksums(*Tables(spark, sf_dir).history())


def offset_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that every row of every committed batch is at its planned offset, and list the mismatches."""
    return placement.offset_faults(*Tables(spark, sf_dir).history())


def offset_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find offset gaps. Resuming delivery requires contiguous offsets."""
    return placement.holes(Tables(spark, sf_dir)["topic_records"])


def routing_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find records routed to the wrong partition for their id."""
    tables = Tables(spark, sf_dir)
    return placement.misrouted(
        tables["offset_journal"], tables["topic_records"], DATA_SCHEMA[ID_COLUMN]
    )


def order_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find records whose ids are out of order within a batch and partition."""
    tables = Tables(spark, sf_dir)
    return placement.out_of_order(
        tables["offset_journal"], tables["topic_records"], DATA_SCHEMA[ID_COLUMN]
    )


def journal_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check every batch's journal entry for corruption that would cause a failed or incorrect replay."""
    tables = Tables(spark, sf_dir)
    return journal.entry_health(
        tables["source_files"], tables["offset_journal"], tables["batch_commits"]
    )


def batch_count_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find batches that advanced a partition's offset by the wrong amount, without reading the topic."""
    tables = Tables(spark, sf_dir)
    return journal.count_mismatches(
        tables.messages(), tables["source_files"], tables["offset_journal"]
    )


def journal_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a repaired copy of the journal, read it back and return the base offsets of the rebuilt entries."""
    tables = Tables(spark, sf_dir)
    repaired = journal.repair_journal(
        tables.messages(), tables["source_files"], tables["offset_journal"]
    )
    output_path = str(create_work_folder(spark, "repaired") / "offset_journal.parquet")
    repaired.write.parquet(output_path)
    rebuilt = (
        spark.read.schema(repaired.schema)
        .parquet(output_path)
        .where(F.col("anchor_batch_id").isNotNull())
    )
    base_offsets = explode_base_offsets(with_base_offsets(rebuilt))
    return base_offsets.select(
        *BATCH_KEYS, "partition_no", "anchor_batch_id", "base_offset"
    )


def rewritten_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find files modified after their batch started, and count their undelivered rows."""
    tables = Tables(spark, sf_dir)
    return files.changed_after_reading(
        tables.messages(),
        tables["source_files"],
        tables["offset_journal"],
        tables["topic_records"],
    )


def overlooked_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find files skipped by later batches, as happens with eventually consistent file listings."""
    tables = Tables(spark, sf_dir)
    return files.passed_over(
        tables["source_rows"], tables["source_files"], tables["offset_journal"]
    )


def attempt_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find attempts that sent the same partition concurrently, as happens with speculative execution."""
    return attempts.concurrent_attempts(Tables(spark, sf_dir)["send_attempts"])


def retry_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report retried sends and the number of records the last attempt could skip."""
    tables = Tables(spark, sf_dir)
    return attempts.retries(tables["send_attempts"], tables["offset_journal"])


def update_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify records as first versions, updates or duplicates, and flag ids that span partitions."""
    records = Tables(spark, sf_dir)["topic_records"]
    return versions.version_history(
        records, DATA_SCHEMA[ID_COLUMN], DATA_SCHEMA["event_time"]
    )


def checkpoint_file_states(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Use checkpoints to identify source files that can be archived and missing files that would block a restart."""
    tables = Tables(spark, sf_dir)
    path = F.concat(F.lit("file://"), "folder", F.lit("/"), "file_name").alias("path")
    return checkpoints.file_states(
        tables["checkpoint_lines"],
        tables["source_files"].select("topic", path, "file_id"),
    )
