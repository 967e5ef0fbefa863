"""Classify each id's records as first versions, updates or duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from onceward.audits.content import with_digest
from onceward.functions.payloads import decode_records
from onceward.operators.joins import lookup_join
from onceward.operators.numbering import add_running_total
from onceward.plans.history import OFFSET_KEYS
from onceward.runtime.scratch import materialize_if_needed
from onceward.runtime.sizing import largest_group_fits_task


def version_history(
    records: DataFrame, id_field: StructField, time_field: StructField
) -> DataFrame:
    """Label every record that has an id as ``first``, ``update`` or ``repeat``, and assign version numbers.

    ``is_split`` flags ids whose records span multiple partitions, which consumers may read in any order.
    """
    id_keys = [id_field.name, "topic"]
    decoded = decode_records(records, StructType([id_field, time_field]))
    records_with_id = with_digest(decoded.where(F.col(id_field.name).isNotNull()))
    versions = materialize_if_needed(
        records_with_id.select(*OFFSET_KEYS, id_field.name, time_field.name, "digest")
    )
    flagged = materialize_if_needed(_flag_first_occurrences(versions, id_keys))
    sort_keys = [time_field.name, "log_offset", "partition_no"]
    change_type = (
        F.when(F.col("original") == 0, "repeat")
        .when(F.col("version_no") == 1, "first")
        .otherwise("update")
    )
    return add_running_total(
        flagged, id_keys, sort_keys, "original", "version_no"
    ).select(
        *OFFSET_KEYS,
        id_field.name,
        change_type.alias("change_type"),
        "version_no",
        "is_split",
    )


def _flag_first_occurrences(versions: DataFrame, id_keys: list[str]) -> DataFrame:
    """Add ``is_split`` and ``original`` (1 for the first occurrence of each message, otherwise 0).

    Duplicates share a timestamp, so offset and partition are enough to order them.
    """
    position = F.struct("log_offset", "partition_no")
    if largest_group_fits_task(versions, id_keys):
        id_window = Window.partitionBy(*id_keys)
        message_window = Window.partitionBy(*id_keys, "digest")
        is_split = F.min("partition_no").over(id_window) != F.max("partition_no").over(
            id_window
        )
        first_position = F.min(position).over(message_window)
        enriched = versions.withColumn("is_split", is_split).withColumn(
            "earliest", first_position
        )
    else:
        is_split = F.min("partition_no") != F.max("partition_no")
        split_flags = versions.groupBy(*id_keys).agg(is_split.alias("is_split"))
        first_occurrences = versions.groupBy(*id_keys, "digest").agg(
            F.min(position).alias("earliest")
        )
        enriched = lookup_join(
            versions,
            lookup_join(first_occurrences, split_flags, id_keys),
            [*id_keys, "digest"],
        )
    is_first_occurrence = (position == F.col("earliest")).cast("int")
    return enriched.withColumn("original", is_first_occurrence).drop(
        "earliest", "digest"
    )
