"""Validate job configurations, check them for conflicts and run the jobs concurrently."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onceward.errors import ConfigError
from onceward.jobs.config import JobConfig
from onceward.jobs.ingest import run_job

SUPPORTED_FORMATS = ("parquet", "orc")


def with_rejection_reasons(
    jobs: DataFrame, topics: DataFrame, source_columns: Sequence[str]
) -> DataFrame:
    """Add a ``refusal`` column with each job config's rejection reason, or null if the job can run.

    A topic can have only one writer, so if valid jobs share a topic, only the first by name is accepted.
    """
    existing_topics = topics.select(
        F.col("topic").alias("target_topic"), "partition_count"
    )
    config_error = F.coalesce(
        *(F.when(F.col(name).isNull(), f"{name} is missing") for name in jobs.columns),
        F.when(
            ~F.col("source_format").isin(*SUPPORTED_FORMATS),
            "source_format is not supported",
        ),
        F.when(
            F.try_element_at("source_options", F.lit("path")).isNull(),
            "path is missing",
        ),
        F.when(
            ~F.col("id_column").isin(*source_columns), "id_column is not in the source"
        ),
        F.when(F.col("partition_count").isNull(), "target_topic does not exist"),
    )
    writer = F.min(F.when(config_error.isNull(), F.col("job_name"))).over(
        Window.partitionBy("target_topic")
    )
    conflict = F.when(
        writer != F.col("job_name"),
        F.concat(F.lit("target_topic is written by "), writer),
    )
    return jobs.join(existing_topics, "target_topic", "left").withColumn(
        "refusal", F.coalesce(config_error, conflict)
    )


def run_jobs(
    spark: SparkSession, configs: Sequence[JobConfig], max_workers: int = 8
) -> list[dict[int, int]]:
    """Run up to ``max_workers`` jobs concurrently in one application. A failed job does not stop the others."""
    resource_counts = Counter(
        resource
        for config in configs
        for resource in (
            f"topic {config.target_topic} at {config.bootstrap_servers or config.topic_store}",
            f"checkpoint {config.checkpoint_dir.rstrip('/')}",
        )
    )
    if conflicts := [
        resource for resource, job_count in resource_counts.items() if job_count > 1
    ]:
        raise ConfigError(f"several jobs use the same {', '.join(conflicts)}")
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_job), spark, config)
            for config in configs
        ]
    return [future.result() for future in futures]
