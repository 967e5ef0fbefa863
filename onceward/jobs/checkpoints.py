"""Read a configured job's delivery history from its checkpoint, source directory and topic.

Builds the audit input tables for any job with a file source. Access is read-only, and all files
are read through Spark, regardless of how many the job has processed.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onceward.errors import ConfigError
from onceward.jobs.config import JobConfig
from onceward.jobs.ingest import open_quarantine, open_topic
from onceward.plans.history import BATCH_KEYS, History, encode_source_messages
from onceward.runtime.paths import SharedPath
from onceward.runtime.session import create_local_dataframe
from onceward.streaming.journal import OffsetJournal


def read_history(spark: SparkSession, config: JobConfig) -> History:
    """Read the history of a job that has run at least once. Each ``file_id`` is a file path."""
    checkpoint = SharedPath(spark, config.checkpoint_dir)
    if not (checkpoint / "sources" / 0).exists():
        raise ConfigError(
            f"{checkpoint} is not the checkpoint of a job that has read files"
        )
    journal = (
        OffsetJournal(spark, checkpoint, config.target_topic)
        .entries()
        .drop("file_path")
    )
    return History(
        rows=_rows(spark, config),
        files=_files(config, checkpoint),
        journal=journal,
        commits=_read_commits(config, checkpoint, journal),
        records=open_topic(spark, config).records(),
    )


def _rows(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Encode all non-quarantined source rows as messages."""
    source, encoding = config.source.read(spark), config.encoding
    if quarantine := open_quarantine(config, source):
        source = quarantine.passing(source)
    payload_columns = [
        name
        for name in source.columns
        if encoding.send_id or name != encoding.id_column
    ]
    return encode_source_messages(
        source.withColumn("file_id", _file_id("_metadata.file_path")),
        encoding,
        payload_columns,
    )


def _files(config: JobConfig, checkpoint: SharedPath) -> DataFrame:
    """List current and previously processed source files with their batch ids."""
    listing = (
        checkpoint.spark.read.format("binaryFile")
        .options(**config.source.options)
        .load()
    )
    current_files = listing.select(
        _file_id("_metadata.file_path").alias("file_id"), "modificationTime"
    )
    return current_files.join(
        _read_source_file_log(checkpoint), "file_id", "full"
    ).select(
        "file_id",
        F.lit(config.target_topic).alias("topic"),
        "batch_id",
        F.coalesce("modificationTime", F.timestamp_millis("timestamp")).alias(
            "modified_at"
        ),
    )


def _read_source_file_log(checkpoint: SharedPath) -> DataFrame:
    """Return each file in Spark's file source log with the ``batch_id`` that consumed it.

    Each file listing gets a log offset, and each batch records the last offset it consumed. There is one listing
    per batch unless the job crashed between those two writes; purged batches are assumed to have had one each.
    """
    # Spark retains a fixed number of batches, 100 by default.
    end_offsets = sorted(
        _read_json_lines(checkpoint / "offsets", "logOffset long")
        .select("batch_id", "logOffset")
        .collect()
    )
    batch_mapping = [
        (log_offset, batch_id)
        for (_, previous_end), (batch_id, current_end) in pairwise(end_offsets)
        for log_offset in range(previous_end + 1, current_end + 1)
    ]
    min_batch_id = F.lit(end_offsets[0].batch_id if end_offsets else 0)
    source_log = _read_json_lines(
        checkpoint / "sources" / 0, "path string, timestamp long, batchId long"
    )
    files = source_log.select(
        _file_id("path").alias("file_id"),
        "timestamp",
        F.col("batchId").alias("listing"),
    )
    # Deduplicate because compacted logs repeat entries from earlier logs.
    return (
        files.distinct()
        .join(
            create_local_dataframe(
                checkpoint.spark, batch_mapping, "listing long, batch_id long"
            ),
            "listing",
            "left",
        )
        .select(
            "file_id",
            "timestamp",
            F.coalesce("batch_id", F.least("listing", min_batch_id)).alias("batch_id"),
        )
    )


def _read_commits(
    config: JobConfig, checkpoint: SharedPath, journal: DataFrame
) -> DataFrame:
    """Read Spark's retained commits and infer purged ones: a batch starts only after the previous one commits."""
    files = checkpoint.spark.read.format("binaryFile").load(str(checkpoint / "commits"))
    retained = files.select(
        F.lit(config.target_topic), _batch_id_from_file_name(), "modificationTime"
    )
    inferred = journal.where("batch_id > 0").selectExpr(
        "topic", "batch_id - 1 AS batch_id", "written_at"
    )
    return (
        inferred.union(retained)
        .groupBy(*BATCH_KEYS)
        .agg(F.min("written_at").alias("committed_at"))
    )


def _read_json_lines(log_dir: SharedPath, schema: str) -> DataFrame:
    """Parse a checkpoint log, dropping headers and other lines that lack any field of ``schema``."""
    lines = log_dir.spark.read.text(str(log_dir))
    parsed = lines.select(
        F.from_json("value", schema).alias("line"), _batch_id_from_file_name()
    )
    entries = parsed.select("line.*", "batch_id")
    return entries.dropna(subset=entries.columns[:-1])


def _batch_id_from_file_name() -> Column:
    return F.col("_metadata.file_name").try_cast("long").alias("batch_id")


def _file_id(path_column: str) -> Column:
    """Normalize URIs without a host, which Spark writes as either ``file:/a`` or ``file:///a``."""
    return F.regexp_replace(path_column, r"^(\w+):///", "$1:/")
