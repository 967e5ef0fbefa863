"""Broker topics, written through a caller-supplied client."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from contextlib import closing
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from onceward.errors import ConfigError, Mismatch, OffsetMismatch
from onceward.plans.delivery import DeliveryPlan
from onceward.runtime.parquet import read_parquet
from onceward.runtime.paths import Location, SharedPath
from onceward.runtime.scratch import materialize, temporary_folder, temporary_tables
from onceward.topics.base import AppendResult, Topic
from onceward.topics.client import ClientFactory, build_client_settings
from onceward.topics.runs import read_runs, write_runs
from onceward.topics.send_log import SendLog
from onceward.topics.sender import RECEIPT_ARROW_SCHEMA, SENT_COLUMNS, Sender

log = logging.getLogger(__name__)

_RECEIPT_SCHEMA = from_arrow_schema(RECEIPT_ARROW_SCHEMA)


class BrokerTopic(Topic):
    """Sends each partition's records in offset order and verifies every acknowledgement.

    Acknowledgements are awaited in groups of ``group_size`` messages. A sender makes up to ``attempts``
    connection attempts per group before failing its task. If set, ``receipts_dir`` stores one row per
    acknowledged group, and ``send_log_dir`` stores one row per connection, including failed ones.

    With ``check_last_record``, a replay reads back each partition's last record to detect writes by another producer
    while the job was down. Disable it if those records have expired. Subclasses implement reading the topic.
    """

    one_writer_per_partition = True

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        connect: ClientFactory,
        options: Mapping[str, str] | None = None,
        group_size: int = 100,
        attempts: int = 3,
        receipts_dir: Location | None = None,
        send_log_dir: Location | None = None,
        check_last_record: bool = True,
    ):
        self.spark = spark
        self.name = name
        self.checks_last_record = check_last_record
        send_log = SendLog(
            None
            if send_log_dir is None
            else SharedPath(spark, send_log_dir).make_folder().uri()
        )
        self._sender = Sender(
            name,
            connect,
            build_client_settings(options),
            attempts,
            group_size,
            send_log,
        )
        self._receipts_dir = receipts_dir

    def end_offsets(self) -> dict[int, int]:
        with closing(self._sender.connect(self._sender.settings)) as client:
            return client.end_offsets(self.name)

    def append(self, plan: DeliveryPlan) -> dict[int, AppendResult]:
        if self.spark.conf.get("spark.speculation", "false").lower() == "true":
            raise ConfigError(
                "turn spark.speculation off: two copies of a task would both send"
            )
        records_df = plan.records.select(*SENT_COLUMNS)
        sender = replace(self._sender, batch_id=plan.batch_id)
        if plan.in_send_order:
            results = self._outcomes(records_df.mapInArrow(sender, _RECEIPT_SCHEMA))
        else:
            with temporary_folder(self.spark, "sorted") as folder:
                runs_df = write_runs(records_df, folder / "records", plan.width)
                uri = (folder / "records").uri()
                results = self._outcomes(
                    runs_df.mapInArrow(
                        lambda runs: sender(read_runs(uri, runs)), _RECEIPT_SCHEMA
                    )
                )
        mismatches = [row for row in results if row.actual is not None]
        if mismatches:
            raise OffsetMismatch(
                Mismatch(self.name, row.partition_no, row.planned, row.actual)
                for row in mismatches
            )
        for row in results:
            if row.skipped:
                log.info(
                    "%s[%d]: a sender found %d records already there",
                    self.name,
                    row.partition_no,
                    row.skipped,
                )
        return {
            row.partition_no: AppendResult(row.last + 1, row.skipped) for row in results
        }

    def receipts(self) -> DataFrame:
        """Read the stored receipts, one per message group."""
        if self._receipts_dir is None:
            raise ConfigError("this topic was opened without a receipts_dir")
        return read_parquet(
            SharedPath(self.spark, self._receipts_dir).make_folder(), _RECEIPT_SCHEMA
        )

    def _outcomes(self, receipts_df: DataFrame) -> list[Row]:
        """Run the senders once and aggregate their receipts by partition."""
        with temporary_tables():
            if self._receipts_dir is not None:
                receipts_df = materialize(receipts_df)
                receipts_df.write.mode("append").parquet(str(self._receipts_dir))
            results_df = receipts_df.groupBy("partition_no").agg(
                F.max("last_offset").alias("last"),
                F.sum("skipped").alias("skipped"),
                F.max("planned_offset").alias("planned"),
                F.max("actual_offset").alias("actual"),
            )
            return results_df.collect()
