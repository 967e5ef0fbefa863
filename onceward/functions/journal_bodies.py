"""Parse and serialize offset journal entries as DataFrame columns.

An entry body uses Spark's JSON format for Kafka offsets, ``{"orders":{"0":41,"1":70}}``. It is valid
if it maps exactly the partitions 0 to N-1 of its own topic to integers. ``width`` is the partition
count N, and ``bases`` holds the base offsets at which the batch starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onceward.functions.strict_json import (
    VARIANT_MAP_TYPE,
    pushdown_barrier,
    with_json_object,
)

# Matches the ``schema_of_variant`` output for an object with only numeric keys and integer values.
_OFFSET_MAP_SCHEMA_PATTERN = r"^OBJECT<(?:`(?:0|[1-9]\d{0,8})`: BIGINT(?:, |>$))++$"


def with_base_offsets(journal: DataFrame) -> DataFrame:
    """Add ``bases`` (base offsets indexed by partition) and ``width``. Both are null for invalid entries."""
    topic_variant = F.try_element_at("_topics", "topic")
    offsets = F.when(
        F.schema_of_variant(topic_variant).rlike(_OFFSET_MAP_SCHEMA_PATTERN),
        topic_variant.cast("map<string, long>"),
    )
    sorted_offsets = F.sort_array(
        F.map_entries(offsets).cast("array<struct<number int, base long>>")
    )
    # Partition numbers are unique, so they cover 0 to N-1 if and only if the highest is N-1.
    has_all_partitions = F.element_at("_listed", -1)["number"] == F.size("_listed") - 1
    return (
        with_json_object(journal, F.col("body"), VARIANT_MAP_TYPE, "_topics")
        .withColumn("_listed", pushdown_barrier(sorted_offsets))
        .withColumn("bases", F.when(has_all_partitions, F.col("_listed")["base"]))
        .withColumn("width", F.array_size("bases"))
        .drop("_topics", "_listed")
    )


def parse_valid_entries(journal: DataFrame) -> DataFrame:
    """Return one row per valid entry, with columns ``topic, batch_id, width, bases``."""
    valid_entries = with_base_offsets(journal).where(F.col("bases").isNotNull())
    return valid_entries.select("topic", "batch_id", "width", "bases")


def explode_base_offsets(entries: DataFrame) -> DataFrame:
    """Explode ``bases`` into one row per partition, replacing it with ``partition_no`` and ``base_offset``."""
    exploded_offsets = F.posexplode("bases").alias("partition_no", "base_offset")
    return entries.select("*", exploded_offsets).drop("bases")


def encode_journal_entry(topic: str, bases: str) -> Column:
    """Serialize a topic and its array of base offsets to a JSON entry body."""
    partition_numbers = F.transform(bases, lambda _, index: index.cast("string"))
    return F.to_json(F.create_map(topic, F.map_from_arrays(partition_numbers, bases)))
