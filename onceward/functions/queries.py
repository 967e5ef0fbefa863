"""Queries that encode and decode entire tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from onceward.functions.journal_bodies import explode_base_offsets, parse_valid_entries
from onceward.functions.payloads import MICROSECOND_TIMESTAMP_OPTIONS, decode_records
from onceward.plans.delivery import Encoding
from onceward.plans.history import BATCH_KEYS, OFFSET_KEYS
from onceward.sources.tables import DATA_COLUMNS, DATA_SCHEMA, Tables


def json_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode rows covering every data type as JSON messages with microsecond timestamps."""
    payload = Encoding("row_key", MICROSECOND_TIMESTAMP_OPTIONS).payload()
    return Tables(spark, sf_dir)["typed_rows"].select(
        "row_key", payload.alias("payload")
    )


def json_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode every record to a typed row, flagging those that cannot be parsed."""
    decoded = decode_records(Tables(spark, sf_dir)["topic_records"], DATA_SCHEMA)
    return decoded.select(*OFFSET_KEYS, "status", *DATA_COLUMNS)


def offset_journal_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all journals into one table of base offsets, skipping corrupt entries."""
    base_offsets = explode_base_offsets(
        parse_valid_entries(Tables(spark, sf_dir)["offset_journal"])
    )
    return base_offsets.select(*BATCH_KEYS, "partition_no", "base_offset", "width")
