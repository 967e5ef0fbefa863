"""Profile topic traffic: volume, message sizes and latency.

Estimates use mergeable sketches, so topics of any size are pre-aggregated on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from onceward.functions.payloads import decode_records
from onceward.functions.times import (
    MICROS_PER_MILLI,
    micros_between,
    millis_between,
    utc_date,
    utc_hour,
)
from onceward.plans.history import BATCH_KEYS

PERCENTILES = (50, 95, 99)

# The relative rank error of approximate percentiles is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 5_000
# 2^15 HyperLogLog registers have a standard error of 0.6 percent.
_REGISTER_BITS = 15
_MIN_ATTEMPTS_TO_FIT = 3


def distinct_ids(records_df: DataFrame, id_field: StructField) -> DataFrame:
    """Return the record count, non-null id count and approximate distinct id count per topic."""
    sketch = F.hll_sketch_agg(id_field.name, _REGISTER_BITS)
    return (
        decode_records(records_df, StructType([id_field]))
        .groupBy("topic")
        .agg(
            F.count("*").alias("records"),
            F.count(id_field.name).alias("id_records"),
            F.hll_sketch_estimate(sketch).alias("approx_ids"),
        )
    )


def message_sizes(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return the total, maximum and approximate percentiles of message size per topic."""
    sizes_df = rows.select(
        "file_id", F.octet_length("msg_value").cast("long").alias("bytes")
    )
    return (
        sizes_df.join(files, "file_id")
        .groupBy("topic")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("bytes").alias("total_bytes"),
            F.max("bytes").alias("max_bytes"),
            *_percentiles("bytes"),
        )
    )


def profile_latency(records_df: DataFrame, time_field: StructField) -> DataFrame:
    """Return the maximum and approximate percentiles of event-to-send latency per topic and day."""
    decoded_df = decode_records(records_df, StructType([time_field]))
    return (
        decoded_df.where(F.col(time_field.name).isNotNull())
        .withColumn("ms", millis_between(time_field.name, "sent_at"))
        .groupBy("topic", utc_date("sent_at").alias("sent_date"))
        .agg(
            F.count("*").alias("records"),
            F.max("ms").alias("max_ms"),
            *_percentiles("ms"),
        )
    )


def hourly_backlog(rows: DataFrame, files: DataFrame, commits: DataFrame) -> DataFrame:
    """Count new (``landed``), committed (``cleared``) and pending (``backlog``) rows per topic and hour."""
    cleared_at = F.when(
        F.col("committed_at").isNotNull(), F.greatest("committed_at", "modified_at")
    )
    backlog_events = F.array(
        F.struct(F.col("modified_at").alias("at"), F.lit(True).alias("lands")),
        F.struct(cleared_at.alias("at"), F.lit(False).alias("lands")),
    )
    hourly_df = (
        rows.groupBy("file_id")
        .agg(F.count("*").alias("rows"))
        .join(files, "file_id")
        .join(commits, BATCH_KEYS, "left")
        .select("topic", "rows", F.inline(backlog_events))
        .where(F.col("at").isNotNull())
        .groupBy("topic", utc_hour("at").alias("hour_start"))
        .agg(
            F.sum(F.when(F.col("lands"), F.col("rows")).otherwise(0)).alias("landed"),
            F.sum(F.when(F.col("lands"), 0).otherwise(F.col("rows"))).alias("cleared"),
        )
    )
    # Window partitions stay small: after aggregation, a topic has one row per hour regardless of volume.
    cumulative_window = Window.partitionBy("topic").orderBy("hour_start")
    return hourly_df.withColumn(
        "backlog", F.sum(F.col("landed") - F.col("cleared")).over(cumulative_window)
    )


def fit_send_time_model(attempts_df: DataFrame) -> DataFrame:
    """Fit a least-squares linear regression of send time on record count per topic, using successful attempts."""
    successful_df = attempts_df.where(F.col("outcome") == "ok").select(
        "topic",
        F.col("sent_records").cast("double").alias("records"),
        (micros_between("started_at", "ended_at") / MICROS_PER_MILLI).alias("ms"),
    )
    valid_df = successful_df.where(F.col("records").isNotNull() & (F.col("ms") >= 0))
    moments_df = valid_df.groupBy("topic").agg(
        F.count("*").alias("attempts"),
        (F.min("records") < F.max("records")).alias("varied"),
        F.avg("records").alias("mean_records"),
        F.avg("ms").alias("mean_ms"),
        F.var_pop("records").alias("var_records"),
        F.var_pop("ms").alias("var_ms"),
        F.covar_pop("records", "ms").alias("covariance"),
    )
    can_fit = F.col("varied") & (F.col("attempts") >= _MIN_ATTEMPTS_TO_FIT)
    slope = F.when(can_fit, F.try_divide("covariance", "var_records"))
    residual_variance = F.greatest(
        F.col("var_ms") - slope * F.col("covariance"), F.lit(0.0)
    )
    return moments_df.select(
        "topic",
        "attempts",
        (F.col("mean_ms") - slope * F.col("mean_records")).alias("fixed_ms"),
        slope.alias("ms_per_record"),
        F.when(can_fit, F.sqrt(residual_variance)).alias("rmse_ms"),
    )


def _percentiles(column: str) -> list[Column]:
    estimates = F.percentile_approx(
        column, [percent / 100 for percent in PERCENTILES], _RANK_ACCURACY
    )
    return [
        estimates[index].alias(f"p{percent}_{column}")
        for index, percent in enumerate(PERCENTILES)
    ]
