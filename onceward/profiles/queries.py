"""Profiling queries that run against a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onceward.functions.payloads import to_payload
from onceward.functions.routing import partition_for_id
from onceward.jobs.sandbox import PARTITIONS
from onceward.profiles import ids, schemas, traffic
from onceward.sources.tables import DATA_COLUMNS, DATA_SCHEMA, ID_COLUMN, Tables

PARTITION_COUNTS = (2, 7, 16, 64)
GROWTH_FACTOR = 1.5
HOT_SHARE = 0.01


def id_column_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check, per load date, whether the record id and account id are unique and replay-safe."""
    source_df = Tables(spark, sf_dir)["source_rows"]
    return ids.profile_uniqueness(
        source_df,
        "load_date",
        [ID_COLUMN, "account_id"],
        to_payload(F.struct(*DATA_COLUMNS)),
    )


def partition_skew_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare partition skew across candidate id columns and partition counts."""
    source_df = Tables(spark, sf_dir)["source_rows"]
    candidate_cols = [ID_COLUMN, "account_id", "kind"]
    return ids.spread(
        source_df, candidate_cols, PARTITION_COUNTS, to_payload(F.struct(*DATA_COLUMNS))
    )


def partition_growth_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the ids that would be reassigned if each topic's partition count grew by 50%."""
    tables = Tables(spark, sf_dir)
    return ids.measure_growth_impact(
        tables.messages(), tables["source_files"], tables["topics"], GROWTH_FACTOR
    )


def approx_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the account ids that are hot keys, and the partition each would overload."""
    hot_keys_df = ids.find_heavy_hitters(
        Tables(spark, sf_dir)["source_rows"], "account_id", HOT_SHARE
    )
    partition_no = partition_for_id("account_id", PARTITIONS).alias("partition_no")
    return hot_keys_df.select(
        "account_id", F.col("rows").alias("approx_rows"), partition_no
    )


def approx_distinct_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct id count per topic, as a cheap way to monitor updates and duplicates."""
    return traffic.distinct_ids(
        Tables(spark, sf_dir)["topic_records"], DATA_SCHEMA[ID_COLUMN]
    )


def approx_payload_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate message sizes per source, for tuning send groups and the broker's size limit."""
    tables = Tables(spark, sf_dir)
    return traffic.message_sizes(tables.messages(), tables["source_files"])


def approx_delivery_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the latency from event time to delivery, per topic and day."""
    return traffic.profile_latency(
        Tables(spark, sf_dir)["topic_records"], DATA_SCHEMA["event_time"]
    )


def backlog_over_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each topic's hourly backlog of landed but uncommitted rows."""
    tables = Tables(spark, sf_dir)
    return traffic.hourly_backlog(
        tables["source_rows"], tables["source_files"], tables["batch_commits"]
    )


def send_time_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Model each topic's send time as a function of record count, for tuning batch sizes."""
    return traffic.fit_send_time_model(Tables(spark, sf_dir)["send_attempts"])


def inferred_schema_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the stream schema inferred from the JSON source, and the completeness of each field."""
    return schemas.infer_field_types(Tables(spark, sf_dir)["json_lines"])


def schema_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find files whose inferred types differ from the directory's, since schema drift changes payloads."""
    return schemas.detect_schema_drift(Tables(spark, sf_dir)["json_lines"])


def json_round_trip_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the columns whose values change in a JSON round trip with default options."""
    return schemas.count_round_trip_changes(Tables(spark, sf_dir)["typed_rows"])
