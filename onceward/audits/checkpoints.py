"""Derive the state of source files from the Structured Streaming checkpoints of multiple jobs.

``lines`` holds each job's checkpoint lines as ``topic, file_path, line_no, raw_text``, with checkpoint-relative paths.
The file source numbers its directory *listings*, and each batch records the last listing it consumes. Hidden files,
unrecognized file names and lines that are not exactly one JSON object are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from onceward.functions.strict_json import with_json_object
from onceward.operators.sequences import as_of_join
from onceward.plans.history import BATCH_KEYS
from onceward.runtime.scratch import materialize_if_needed

_FILE_NUMBER_PATTERN = "(0|[1-9][0-9]{0,17})"


def logged_batches(lines: DataFrame) -> DataFrame:
    """Return ``topic, batch_id, last_listing, committed`` for each started batch still in Spark's offset log."""
    offsets = lines.where(F.col("line_no") == 3).withColumn(
        "batch_id", _file_number("offsets")
    )
    offset_schema = StructType.fromDDL("logOffset long")
    parsed = with_json_object(
        offsets.where("batch_id IS NOT NULL"), F.col("raw_text"), offset_schema, "entry"
    )
    batches = parsed.select(
        *BATCH_KEYS, F.col("entry.logOffset").alias("last_listing")
    ).where("last_listing IS NOT NULL")
    commits = lines.select(
        "topic",
        _file_number("commits").alias("batch_id"),
        F.lit(True).alias("committed"),
    )
    return batches.join(commits.distinct(), BATCH_KEYS, "left").fillna(
        False, ["committed"]
    )


def listed_paths(lines: DataFrame) -> DataFrame:
    """Return ``topic, path, listing`` per discovered file, using its first listing as compacted logs repeat entries."""
    listings = lines.where(_file_number("sources/0", r"(?:\.compact)?").isNotNull())
    parsed = with_json_object(
        listings,
        F.col("raw_text"),
        StructType.fromDDL("path variant, batchId long"),
        "entry",
    )
    valid_entries = parsed.where(
        (F.schema_of_variant("entry.path") == "STRING")
        & F.col("entry.batchId").isNotNull()
    )
    path = F.col("entry.path").cast("string").alias("path")
    return valid_entries.groupBy("topic", path).agg(
        F.min("entry.batchId").alias("listing")
    )


def file_states(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the batch and state of every path in a checkpoint or in ``files`` (``topic, path, file_id``).

    A ``committed`` file has been delivered and can be archived. An ``open`` file is needed to replay its batch, a
    ``listed`` file goes into the next batch, and an ``unlisted`` file has not been discovered. ``file_id`` is null for
    a file that is no longer in its directory, which sets ``blocks_restart`` unless the file is committed. Files from
    batches that Spark has purged are assigned to the earliest retained batch.
    """
    # Match each listing to the first batch that covers it. Bitwise NOT reverses the sort order without overflow.
    batches = logged_batches(lines).select(
        "topic",
        F.bitwise_not("last_listing").alias("back"),
        F.bitwise_not("batch_id").alias("inverted"),
        "committed",
    )
    listed_files = materialize_if_needed(listed_paths(lines)).withColumn(
        "back", F.bitwise_not("listing")
    )
    files_with_batch = as_of_join(listed_files, batches, ["topic"], "back", "batch")
    state = (
        F.when(F.col("listing").isNull(), "unlisted")
        .when(F.col("batch").isNull(), "listed")
        .when(F.col("batch.committed"), "committed")
        .otherwise("open")
    )
    return files_with_batch.join(files, ["topic", "path"], "full").select(
        "topic",
        "path",
        "file_id",
        "listing",
        F.bitwise_not("batch.inverted").alias("batch_id"),
        state.alias("state"),
        (F.col("file_id").isNull() & (state != "committed")).alias("blocks_restart"),
    )


def _file_number(log_dir: str, suffix: str = "") -> Column:
    """Extract the file number from ``file_path``, or null if it is not a numbered file in ``log_dir``."""
    return F.regexp_extract(
        "file_path", rf"\A{log_dir}/{_FILE_NUMBER_PATTERN}{suffix}\z", 1
    ).try_cast("long")
