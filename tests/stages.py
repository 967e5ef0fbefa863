"""Capture Spark stage metrics for a block of test code."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def finished_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    job_tag = uuid4().hex
    stages = []
    jvm_context.addJobTag(job_tag)
    try:
        yield stages
    finally:
        jvm_context.removeJobTag(job_tag)
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, jvm_context.statusTracker().getJobIdsForTag(job_tag))
    # Long-running sessions evict stages from the status store, starting with skipped stages.
    retained_stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages.extend(map(jvm_context.statusStore().lastStageAttempt, retained_stage_ids))
