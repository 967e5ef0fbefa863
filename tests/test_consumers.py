"""Tests for streaming upserts and for staging input one micro-batch at a time."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from onceward import drain
from onceward.runtime.paths import SharedPath
from onceward.runtime.session import create_local_dataframe
from onceward.sources.staging import MicroBatchFeed, append_files
from onceward.streaming.consumers import LatestStateConsumer
from onceward.streaming.upsert import MergedTable
from onceward.topics.records import RECORD_COLUMNS, RECORD_SCHEMA
from tests.comparing import to_tuples
from tests.stages import finished_stages


def test_merged_table_is_idempotent_on_batch_replay(spark, tmp_path):
    def make_batch(batch_id: int):
        return spark.range(1).select(
            F.lit("key").alias("key"), F.lit(10**batch_id).cast("long").alias("total")
        )

    def merge(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    table = MergedTable(SharedPath(spark, tmp_path), make_batch(0).schema, merge)
    assert to_tuples(table.read()) == []
    for batch_id in range(7):
        table.add(make_batch(batch_id), batch_id)
        table.add(make_batch(batch_id), batch_id)
        assert to_tuples(table.read()) == [("key", int("1" * (batch_id + 1)))]
    assert [str(path)[-1] for path in table.superseded()] == ["0", "1", "2", "4"]


def test_upsert_reads_cached_batch_once_without_valid_payloads(spark, tmp_path):
    # Synthetic data: large messages with duplicate ids, then malformed messages and messages without an id.
    valid_payloads = [
        f'{{"id":{i % 2},"at":{i},"padding":"{"x" * 2000}"}}'.encode()
        for i in range(100)
    ]
    payloads = [
        *valid_payloads,
        None,
        b"",
        b"\xff",
        b'{"id":1',
        b'{"at":1}',
        b'{"at":1}',
    ]
    records_df = create_local_dataframe(
        spark,
        [
            ("t", 0, offset, b"key", payload, None)
            for offset, payload in enumerate(payloads)
        ],
        RECORD_SCHEMA,
    )
    records_df = records_df.withColumn(
        "sent_at", F.timestamp_seconds("log_offset")
    ).coalesce(1)
    consumer = LatestStateConsumer(
        records_df, tmp_path, StructType.fromDDL("id long, at long"), "id", "at"
    )
    with finished_stages(spark) as stages:
        consumer._upsert(records_df, 0)
    consumer._upsert(records_df, 0)

    cache_read_bytes = [stage.inputBytes() for stage in stages if stage.inputBytes()]
    assert (
        len(cache_read_bytes) == 1
        and max(cache_read_bytes) < sum(map(len, valid_payloads)) / 10
    )
    consumer._upsert(records_df.limit(0), 1)
    assert sorted(to_tuples(consumer.read())) == [
        ("t", 0, 98, 0, 98, 50),
        ("t", 1, 99, 0, 99, 50),
    ]
    quarantined_df = (
        consumer.quarantine.read(spark).select(*RECORD_COLUMNS).orderBy("log_offset")
    )
    assert to_tuples(quarantined_df) == to_tuples(records_df)[len(valid_payloads) :]


def test_feed_emits_one_micro_batch_per_group_regardless_of_file_count(spark, tmp_path):
    df = spark.range(0, 40, 1, 8).selectExpr(
        "id", "CASE WHEN id = 0 THEN 10 WHEN id < 30 THEN -1 ELSE 2 END AS day"
    )
    feed = MicroBatchFeed(
        df, F.col("day"), ["id"], SharedPath(spark, tmp_path / "feed")
    )
    batches = []
    writer = feed.stream().writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: batches.append(sorted(row.id for row in batch_df.collect()))
    )
    drain(writer, arrivals=feed.arrivals())
    assert batches == [list(range(1, 30)), list(range(30, 40)), [0]]


def test_append_writes_multiple_files_and_preserves_existing_files(spark, tmp_path):
    append_files(spark.range(0, 2, 1, 1), tmp_path)
    existing_files = {path: path.read_bytes() for path in tmp_path.glob("*.parquet")}
    append_files(spark.range(2, 13, 1, 1), tmp_path, min_files=10)

    assert len(existing_files) == 2
    assert len(list(tmp_path.glob("*.parquet"))) >= 12
    assert all(path.read_bytes() == content for path, content in existing_files.items())
    assert spark.read.parquet(str(tmp_path)).count() == 13
