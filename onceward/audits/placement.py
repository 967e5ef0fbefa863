"""Validate that each record is at the partition and offset planned by its batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from onceward.audits.content import with_digest
from onceward.functions.journal_bodies import parse_valid_entries
from onceward.functions.payloads import decode_records
from onceward.functions.routing import partition_for_id
from onceward.operators.sequences import find_gaps, with_previous_value
from onceward.plans.history import (
    BATCH_KEYS,
    PARTITION_KEYS,
    OFFSET_KEYS,
    rebuild_planned_records,
    with_owning_batch,
)
from onceward.runtime.scratch import materialize_if_needed


def offset_faults(
    rows: DataFrame,
    files: DataFrame,
    journal: DataFrame,
    commits: DataFrame,
    records: DataFrame,
) -> DataFrame:
    """Return offsets in committed batches whose record is ``missing``, ``different`` or ``unexpected``."""
    committed_batches = commits.select(*BATCH_KEYS, F.lit(True).alias("committed"))
    entries = materialize_if_needed(
        parse_valid_entries(journal).join(committed_batches, BATCH_KEYS, "left")
    )
    planned = with_digest(
        rebuild_planned_records(rows, files, entries.where("committed"))
    ).select(
        *OFFSET_KEYS,
        F.col("batch_id").alias("planned_by"),
        F.col("digest").alias("planned"),
    )
    actual = with_owning_batch(
        with_digest(records.select(*OFFSET_KEYS, "msg_value")), entries
    ).select(
        *OFFSET_KEYS,
        F.lit(True).alias("present"),
        "digest",
        F.when(F.col("owner.committed"), F.col("owner.batch_id")).alias("owned_by"),
    )
    status = (
        F.when(
            F.col("planned_by").isNull(),
            F.when(F.col("owned_by").isNotNull(), "unexpected"),
        )
        .when(F.col("present").isNull(), "missing")
        .when(~F.col("digest").eqNullSafe(F.col("planned")), "different")
    )
    return materialize_if_needed(
        planned.join(actual, ["log_offset", *PARTITION_KEYS], "full")
        .select(
            *OFFSET_KEYS,
            F.coalesce("planned_by", "owned_by").alias("batch_id"),
            status.alias("status"),
        )
        .where(F.col("status").isNotNull())
    )


def holes(records: DataFrame) -> DataFrame:
    """Return the gaps between each partition's minimum and maximum offsets."""
    return find_gaps(records, PARTITION_KEYS, "log_offset").select(
        *PARTITION_KEYS,
        F.col("first").alias("first_missing"),
        F.col("last").alias("last_missing"),
        (F.col("last") - F.col("first") + 1).alias("missing"),
    )


def misrouted(
    journal: DataFrame, records: DataFrame, id_field: StructField
) -> DataFrame:
    """Return records outside their id's expected partition (``due_partition``), given the batch's partition count."""
    return (
        _get_batch_record_ids(journal, records, id_field)
        .withColumn("due_partition", partition_for_id(id_field.name, F.col("width")))
        .where(F.col("due_partition") != F.col("partition_no"))
        .drop("width")
    )


def out_of_order(
    journal: DataFrame, records: DataFrame, id_field: StructField
) -> DataFrame:
    """Return records whose id is lower than the previous record's id in the same batch and partition."""
    record_id = F.col(id_field.name)
    previous_id = F.col("previous.previous_id")
    offset_and_id = F.struct(
        F.col("log_offset").alias("previous_offset"), record_id.alias("previous_id")
    )
    ids = _get_batch_record_ids(journal, records, id_field).drop("width")
    return (
        with_previous_value(
            ids, [*PARTITION_KEYS, "batch_id"], "log_offset", offset_and_id, "previous"
        )
        .where(
            (record_id < previous_id) | (record_id.isNull() & previous_id.isNotNull())
        )
        .select(*ids.columns, "previous.*")
    )


def _get_batch_record_ids(
    journal: DataFrame, records: DataFrame, id_field: StructField
) -> DataFrame:
    """Return the position, batch, id and partition count (``width``) for each decodable record in a batch."""
    decoded = decode_records(records, StructType([id_field])).where(
        F.col("status") == "ok"
    )
    return (
        with_owning_batch(
            materialize_if_needed(decoded.select(*OFFSET_KEYS, id_field.name)),
            parse_valid_entries(journal),
        )
        .where(F.col("owner").isNotNull())
        .select(*OFFSET_KEYS, "owner.batch_id", id_field.name, "owner.width")
    )
