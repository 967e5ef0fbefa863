"""Streaming consumers of topic records. Each stores its output and checkpoint in one folder.

``writer()`` returns the unstarted stream writer, and ``read()`` returns the result of all batches so far.
Results are independent of batch boundaries and record arrival order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from onceward.functions.payloads import decode_records, digest
from onceward.functions.times import floor_div, utc_date, utc_hour
from onceward.operators.joins import lookup_join
from onceward.runtime.paths import Location, SharedPath
from onceward.runtime.scratch import materialize, temporary_tables
from onceward.sources.staging import write_if_absent
from onceward.streaming.sink import create_batch_writer
from onceward.streaming.upsert import MergedTable
from onceward.topics.quarantine import Quarantine
from onceward.topics.records import RECORD_COLUMNS, value_bytes


class LatestStateConsumer:
    """Maintain the latest record for each topic and id, with a count of the ``versions`` seen.

    Versions are ordered by time, with ties broken by highest offset, then highest partition. Records that
    cannot be decoded or have a null id go to ``quarantine``.
    """

    def __init__(
        self,
        records: DataFrame,
        folder: Location,
        schema: StructType,
        id_column: str,
        time_column: str,
    ):
        self._folder = SharedPath(records.sparkSession, folder)
        self._records, self._schema = records, schema
        self._keys = ["topic", id_column]
        self._precedence = [time_column, "log_offset", "partition_no"]
        self._values = [
            *(name for name in schema.names if name != id_column),
            "partition_no",
            "log_offset",
        ]
        table_schema = self._versions(decode_records(records, schema)).schema
        self._table = MergedTable(self._folder / "table", table_schema, self._merge)
        self.quarantine = Quarantine(
            self._folder / "quarantine", F.col(id_column).isNull()
        )

    def writer(self) -> DataStreamWriter:
        return create_batch_writer(
            self._records, self._folder / "checkpoint", self._upsert
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        decoded_df = decode_records(batch_df, self._schema)
        # The quarantine check caches the batch, so retain the raw message only for quarantined records.
        raw_columns = [
            name
            for name in decoded_df.columns
            if name in RECORD_COLUMNS and name not in self._keys + self._values
        ]
        pruned_df = decoded_df.withColumns(
            {
                name: F.when(self.quarantine.condition, F.col(name))
                for name in raw_columns
            }
        )
        with self.quarantine.screening(pruned_df, batch_id) as valid_df:
            self._table.add(self._versions(valid_df), batch_id)

    def _versions(self, decoded_df: DataFrame) -> DataFrame:
        return decoded_df.select(
            *self._keys, *self._values, F.lit(1).cast("long").alias("versions")
        )

    def _merge(self, versions_df: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*self._values), F.struct(*self._precedence)).alias(
            "newest"
        )
        merged_df = versions_df.groupBy(*reversed(self._keys)).agg(
            latest, F.sum("versions").alias("versions")
        )
        return merged_df.select(*self._keys, "newest.*", "versions")


class ArchiveConsumer:
    """Archive each raw record exactly once to Parquet, partitioned by topic and UTC date."""

    def __init__(self, records: DataFrame, folder: Location):
        self._folder = SharedPath(records.sparkSession, folder)
        self._dated = records.withColumn("sent_date", utc_date("sent_at"))
        self.records_dir = (self._folder / "records").make_folder()

    def writer(self) -> DataStreamWriter:
        """Return a file sink writer. Spark's metadata log ensures readers see only files from committed batches."""
        writer = self._dated.writeStream.format("parquet").partitionBy(
            "topic", "sent_date"
        )
        return writer.options(
            path=str(self.records_dir),
            checkpointLocation=str(self._folder / "checkpoint"),
        )

    def read(self) -> DataFrame:
        archived_df = self._folder.spark.read.schema(self._dated.schema).parquet(
            str(self.records_dir)
        )
        # Partition paths do not distinguish an empty topic name from null.
        return archived_df.fillna("", ["topic"])

    def summary(self) -> DataFrame:
        """Return the record count, offset range and value bytes for each topic partition and day."""
        return (
            self.read()
            .groupBy("topic", "partition_no", "sent_date")
            .agg(
                F.count("*").alias("records"),
                F.min("log_offset").alias("first_offset"),
                F.max("log_offset").alias("last_offset"),
                value_bytes(),
            )
        )


class ThroughputMonitor:
    """Track record and byte counts per topic and hour, and the load on the busiest partition.

    There is no watermark, so late records are included. The state has one row per partition and hour.
    """

    _KEYS = ("topic", "hour_start", "partition_no")

    def __init__(self, records: DataFrame, folder: Location):
        self._folder = SharedPath(records.sparkSession, folder)
        self._totals = (
            records.withColumn("hour_start", utc_hour("sent_at"))
            .groupBy(*self._KEYS)
            .agg(F.count("*").alias("records"), value_bytes())
        )
        self._table = MergedTable(
            self._folder / "table", self._totals.schema, self._latest
        )

    def writer(self) -> DataStreamWriter:
        return create_batch_writer(
            self._totals, self._folder / "checkpoint", self._table.add
        ).outputMode("update")

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .groupBy("topic", "hour_start")
            .agg(
                F.sum("records").alias("records"),
                F.sum("value_bytes").alias("value_bytes"),
                F.count("*").alias("active_partitions"),
                F.max("records").alias("busiest_records"),
            )
        )

    def _latest(self, totals_df: DataFrame) -> DataFrame:
        """Return the latest totals per key. Totals never decrease, so the maximum is the latest."""
        return totals_df.groupBy(*self._KEYS).agg(
            F.max("records").alias("records"), F.max("value_bytes").alias("value_bytes")
        )


class OverdueRowMonitor:
    """Detect source rows whose message was not sent between ``early`` before and ``late`` after their file landed.

    ``rows`` is a stream of ``topic, file_id, modified_at, msg_value``. A stream-stream join would be
    many-to-many on duplicate payloads, and would have to drop late data to finalize results.
    Instead, time is bucketed into periods as long as the delivery window, and only the first and last send
    of each payload per period are stored. A window covers the end of one period and the start of the next,
    so it is enough to check the last send of the former and the first send of the latter.

    Each batch matches rows to sends and carries forward only the unmatched rows. Sends are retained, since
    a row may be read long after its message.
    """

    _PAYLOAD_PERIOD = ("digest", "topic", "period")

    def __init__(
        self,
        rows: DataFrame,
        records: DataFrame,
        folder: Location,
        early: timedelta,
        late: timedelta,
    ):
        self._folder = SharedPath(rows.sparkSession, folder)
        microsecond = timedelta(microseconds=1)
        self._span = (early + late) // microsecond
        window_start = F.unix_micros("modified_at") - early // microsecond
        source_df = rows.select(
            "topic", "msg_value", "file_id", window_start.alias("at")
        )
        sent_df = records.select(
            "topic", "msg_value", F.unix_micros("sent_at").alias("at")
        )
        self._sightings = source_df.unionByName(
            sent_df, allowMissingColumns=True
        ).select(
            "topic",
            digest("msg_value").alias("digest"),
            floor_div(F.col("at"), self._span).alias("period"),
            "file_id",
            F.col("at").alias("first_at"),
            F.col("at").alias("last_at"),
            F.lit(1).cast("long").alias("copies"),
        )
        self._sends = MergedTable(
            self._folder / "sends", self._sightings.schema, self._merge
        )
        self._unmatched_dir = (self._folder / "unmatched").make_folder()

    def writer(self) -> DataStreamWriter:
        return create_batch_writer(
            self._sightings, self._folder / "checkpoint", self._settle
        )

    def read(self) -> DataFrame:
        """Return the ``overdue_rows`` count per file, omitting files with none."""
        last_batch_id = max(
            (int(name.removeprefix("after-")) for name in self._unmatched_dir.names()),
            default=-1,
        )
        return (
            self._unmatched_after(last_batch_id)
            .groupBy("file_id", "topic")
            .agg(F.sum("copies").alias("overdue_rows"))
        )

    def _settle(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            events_df = materialize(self._merge(batch_df))
            sent_df = events_df.where(F.col("file_id").isNull())
            source_df = events_df.where(F.col("file_id").isNotNull())
            self._sends.add(sent_df, batch_id)
            min_period, max_period = source_df.agg(
                F.min("period"), F.max("period") + 1
            ).first()
            sends_in_range_df = self._sends.read().where(
                F.col("period").between(F.lit(min_period), F.lit(max_period))
            )
            # Rows carried forward were already checked against earlier sends, so they only need this batch's.
            candidate_sends_df = (
                sends_in_range_df.unionByName(sent_df)
                if batch_id
                else sends_in_range_df
            )
            pending_df = source_df.unionByName(self._unmatched_after(batch_id - 1))
            write_if_absent(
                self._unmatched(pending_df, candidate_sends_df),
                self._unmatched_dir,
                f"after-{batch_id}",
            )

    def _unmatched_after(self, batch_id: int) -> DataFrame:
        paths = (
            [str(self._unmatched_dir / f"after-{batch_id}")] if batch_id >= 0 else []
        )
        return self._folder.spark.read.schema(self._sightings.schema).parquet(*paths)

    def _unmatched(self, rows: DataFrame, sent_df: DataFrame) -> DataFrame:
        null_time = F.lit(None).cast("long")
        period_bounds = F.array(
            F.struct(
                "period", F.col("last_at").alias("closing"), null_time.alias("opening")
            ),
            F.struct(
                (F.col("period") - 1).alias("period"),
                null_time.alias("closing"),
                F.col("first_at").alias("opening"),
            ),
        )
        send_bounds_df = (
            sent_df.select("topic", "digest", F.inline(period_bounds))
            .groupBy(*self._PAYLOAD_PERIOD)
            .agg(F.max("closing").alias("closing"), F.min("opening").alias("opening"))
        )
        window_start = F.col("first_at")
        is_on_time = (F.col("closing") >= window_start) | (
            F.col("opening") <= window_start + self._span
        )
        joined_df = lookup_join(rows, send_bounds_df, self._PAYLOAD_PERIOD, "left")
        return joined_df.where(~F.coalesce(is_on_time, F.lit(False))).select(
            *rows.columns
        )

    def _merge(self, events_df: DataFrame) -> DataFrame:
        return events_df.groupBy(*self._PAYLOAD_PERIOD, "file_id").agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("copies").alias("copies"),
        )
