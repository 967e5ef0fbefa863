"""Run a configured broker job repeatedly on one checkpoint while its source data arrives incrementally."""

from __future__ import annotations

import math
from contextlib import suppress
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onceward.drills.faults import CrashingTopic, InjectedCrash
from onceward.errors import ensure
from onceward.functions.payloads import to_payload
from onceward.functions.routing import partition_for_id
from onceward.jobs.config import JobConfig
from onceward.jobs.ingest import open_topic, run_job
from onceward.jobs.sandbox import PARTITIONS, TOPIC, Sandbox
from onceward.runtime.scratch import create_work_folder
from onceward.runtime.session import session_settings
from onceward.sources.staging import MicroBatchFeed
from onceward.sources.tables import DATA_COLUMNS, ID_COLUMN
from onceward.topics.capture import CaptureClient, CapturedTopic
from onceward.topics.send_log import read_send_log

_SPLIT_BATCHES = 2


class JobLifecycle:
    """Harness that delivers ``rows`` over several job runs, using a captured topic in place of a broker.

    The integer ``lot`` column groups the rows into incremental loads, which land in ascending order.
    Each load is one micro-batch, except ``split_lot``, which is split by ``maxFilesPerTrigger``.
    """

    def __init__(self, env: Sandbox, rows: DataFrame, lot: Column, split_lot: int):
        self._spark = rows.sparkSession
        self._box = env
        self._split_lot = split_lot
        self._broker = env.source_dir / "broker"
        self._captured = CapturedTopic(self._spark, TOPIC, self._broker, PARTITIONS)
        self._send_log = create_work_folder(self._spark, "send-log")
        self._run_no = 0
        self._landed: list[int] = []

        payload = to_payload(F.struct(*DATA_COLUMNS)).cast("binary")
        load_stats = (
            rows.groupBy(lot)
            .agg(*_count_and_checksum(partition_for_id(ID_COLUMN, PARTITIONS), payload))
            .collect()
        )
        self._counts = {load_id: count for load_id, count, _ in load_stats}
        self._checksums = {
            load_id: int(checksum) for load_id, _, checksum in load_stats
        }
        rows_per_file = math.ceil(self._counts.get(split_lot, 0) / _SPLIT_BATCHES)
        with session_settings(
            self._spark, {"spark.sql.files.maxRecordsPerFile": str(rows_per_file)}
        ):
            self._feed = MicroBatchFeed(rows, lot, DATA_COLUMNS, env.source_dir)

    def run(self, lot: int | None = None, dies_after: Column | None = None) -> None:
        """Land the files of load ``lot``, if it has rows, and run the job.

        If ``dies_after`` is set, the job crashes in that load after sending the records matching it.
        After a successful run, the topic must contain exactly the rows that have landed so far.
        """
        self._run_no += 1
        options = dict(self._feed.source.options)
        has_rows = lot in self._counts
        if has_rows:
            self._landed.append(self._feed.land())
            if lot == self._split_lot:
                options["maxFilesPerTrigger"] = math.ceil(
                    self._feed.file_count(lot) / _SPLIT_BATCHES
                )
        config = self._config(options)
        client_factory = partial(CaptureClient.at_bootstrap_servers, PARTITIONS)

        if has_rows and dies_after is not None:
            topic = open_topic(self._spark, config, client_factory)
            with suppress(InjectedCrash):
                run_job(
                    self._spark,
                    config,
                    CrashingTopic(topic, self._box.journal.next_batch_id(), dies_after),
                )
            ensure(
                self._box.journal.has_open_batch(),
                f"run {self._run_no} left no batch to replay",
            )
        else:
            run_job(self._spark, config, connect=client_factory)
            self._check_topic()

    def reports(self) -> DataFrame:
        """Aggregate the send log by run and partition.

        Offsets only increase, so the minimum is the offset seen by the run's first sender.
        """
        run_no = F.substring_index("client_id", "-", -1).cast("int").alias("run_no")
        base_offset = F.min("base_offset")
        current_offset = F.min("seen_offset")
        return (
            read_send_log(self._spark, self._send_log)
            .groupBy(run_no, "partition_no")
            .agg(
                base_offset.alias("base_offset"),
                current_offset.alias("current_offset"),
                (current_offset - base_offset).alias("skipped"),
                F.coalesce(F.sum("sent_records"), F.lit(0)).alias("sent"),
                F.coalesce(F.sum("sent_bytes"), F.lit(0)).alias("sent_bytes"),
            )
        )

    def _config(self, source_options: dict) -> JobConfig:
        settings = {
            "topic-store": None,
            "bootstrap-servers": self._broker.uri(),
            "client-options": {"client.id": f"run-{self._run_no}"},
            "send-log-dir": str(self._send_log),
        }
        return JobConfig.from_mapping(
            self._box.config("parquet", ID_COLUMN, source_options, settings=settings)
        )

    def _check_topic(self) -> None:
        actual = (
            self._captured.read()
            .agg(*_count_and_checksum(F.col("partition_no"), F.col("msg_value")))
            .first()
        )
        expected = [
            sum(metric_by_load[load_id] for load_id in self._landed)
            for metric_by_load in (self._counts, self._checksums)
        ]
        ensure(
            list(actual) == expected,
            f"after run {self._run_no}, the topic does not hold every row exactly once",
        )


def _count_and_checksum(partition_no: Column, payload: Column) -> tuple[Column, Column]:
    """Return a count and an order-independent checksum to detect lost, duplicated, modified or misrouted messages."""
    return F.count("*"), F.coalesce(
        F.sum(F.xxhash64(partition_no, payload).cast("decimal(28)")), F.lit(0)
    )
