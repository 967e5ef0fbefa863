"""Reconstruct the contents, partitions and offsets of past batches from a job's stored state."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onceward.functions.journal_bodies import explode_base_offsets
from onceward.functions.payloads import to_payload
from onceward.functions.routing import partition_for_id
from onceward.operators.joins import lookup_join
from onceward.operators.numbering import add_row_number
from onceward.operators.sequences import as_of_join
from onceward.plans.delivery import SEND_ORDER, Encoding, build_records

BATCH_KEYS = ["topic", "batch_id"]
PARTITION_KEYS = ["topic", "partition_no"]
OFFSET_KEYS = [*PARTITION_KEYS, "log_offset"]


class History(NamedTuple):
    """Input tables for audits. All five grow with the data, so none gets a broadcast hint.

    * ``rows``: ``file_id, id, msg_value``, one per source row, from ``encode_source_messages``;
    * ``files``: ``file_id, topic, batch_id, modified_at``, with a null ``batch_id`` for unread files;
    * ``journal``: ``topic, batch_id, body, written_at``;
    * ``commits``: ``topic, batch_id, committed_at``;
    * ``records``: ``topic, partition_no, log_offset, msg_key, msg_value, sent_at``.
    """

    rows: DataFrame
    files: DataFrame
    journal: DataFrame
    commits: DataFrame
    records: DataFrame


def encode_source_messages(
    source: DataFrame, encoding: Encoding | str, payload_cols: Sequence[str]
) -> DataFrame:
    """Replace the ``payload_cols`` of ``source`` with the message ``id`` and serialized ``msg_value``.

    Catalyst prunes the serialization wherever only the id is used.
    """
    encoding = Encoding.of(encoding)
    return source.select(
        *(column for column in source.columns if column not in payload_cols),
        F.col(encoding.id_column).alias("id"),
        to_payload(F.struct(*payload_cols), encoding.json_options)
        .cast("binary")
        .alias("msg_value"),
    )


def last_batches(files: DataFrame) -> DataFrame:
    """Return each topic's highest ``batch_id``, or null if its job never ran."""
    return files.groupBy("topic").agg(F.max("batch_id").alias("batch_id"))


def open_batches(files: DataFrame, commits: DataFrame) -> DataFrame:
    """Return batches that were started but not committed. Only a topic's latest batch can be open."""
    return (
        last_batches(files)
        .where(F.col("batch_id").isNotNull())
        .join(commits, BATCH_KEYS, "left_anti")
    )


def count_planned_rows(
    rows: DataFrame, files: DataFrame, batches: DataFrame
) -> DataFrame:
    """Count planned rows per batch and partition, using each batch's partition count (``width``)."""
    batch_files = files.join(batches, BATCH_KEYS).select(
        "file_id", *BATCH_KEYS, "width"
    )
    return (
        lookup_join(rows.select("file_id", "id"), batch_files, ["file_id"])
        .groupBy(
            *BATCH_KEYS, partition_for_id("id", F.col("width")).alias("partition_no")
        )
        .agg(F.count("*").alias("planned"))
    )


def with_batch_bases(
    rows: DataFrame, files: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return the messages of each batch in the valid journal ``entries``, with ``partition_no`` and ``base_offset``."""
    batch_files = files.join(entries, BATCH_KEYS).select(
        "file_id", *BATCH_KEYS, "width", "bases"
    )
    return (
        lookup_join(rows, batch_files, ["file_id"])
        .withColumn("partition_no", partition_for_id("id", F.col("width")))
        .select(
            *BATCH_KEYS,
            "partition_no",
            *SEND_ORDER,
            F.get("bases", "partition_no").alias("base_offset"),
        )
    )


def rebuild_planned_records(
    rows: DataFrame, files: DataFrame, entries: DataFrame
) -> DataFrame:
    """Rebuild the planned records of each batch in the valid journal ``entries``."""
    messages = with_batch_bases(rows, files, entries)
    return build_records(
        add_row_number(messages, [*BATCH_KEYS, "partition_no"], SEND_ORDER, "send_rank")
    )


def with_owning_batch(records: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the ``owner`` struct: the batch with the greatest base offset at or below the record's offset.

    The struct holds that base offset as ``log_offset``, then ``batch_id`` and the entry's other columns. A batch
    that sent nothing to a partition shares its base offset with the next, so ties go to the highest ``batch_id``.
    """
    extra_cols = [
        column for column in entries.columns if column not in (*BATCH_KEYS, "bases")
    ]
    batch_starts = explode_base_offsets(entries).select(
        *PARTITION_KEYS,
        F.col("base_offset").alias("log_offset"),
        "batch_id",
        *extra_cols,
    )
    return as_of_join(records, batch_starts, PARTITION_KEYS, "log_offset", "owner")
