"""Tests for the streaming sink across runs, crashes and restarts, on stored and client-backed topics."""

from __future__ import annotations

import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from onceward import (
    ExactlyOnceSink,
    JournalError,
    OffsetJournal,
    Quarantine,
    UnsafeResume,
    exactly_once,
    write_batch,
)
from onceward.drills.faults import CrashingTopic, run_until_crash
from onceward.runtime.session import session_settings
from onceward.streaming.dedup import deduplicate_by_id
from onceward.streaming.sink import create_batch_writer, drain
from tests.by_hand import route
from tests.comparing import to_tuples
from tests.small_rows import (
    SCHEMA,
    expected_records,
    make_df,
    held,
    make_labelled_rows,
    land,
)

FIRST_ROWS_PREDICATE = "send_rank < 3 + partition_no"


@pytest.fixture
def source(tmp_path):
    (tmp_path / "source").mkdir()
    return tmp_path / "source"


@pytest.fixture
def stream(spark, source):
    return (
        spark.readStream.schema(SCHEMA)
        .option("maxFilesPerTrigger", 2)
        .parquet(str(source))
    )


@pytest.fixture
def journal(spark, tmp_path):
    return OffsetJournal(spark, tmp_path / "checkpoint", "orders")


def crash_during_batch(
    stream, topic, journal, batch_id, send_predicate, output_mode="append"
):
    crashing_sink = ExactlyOnceSink(
        CrashingTopic(topic, batch_id, F.expr(send_predicate)), journal, "id"
    )
    assert run_until_crash(crashing_sink, stream, output_mode)


def test_delivers_exactly_once_across_crashes_and_restarts(
    new_topic, source, stream, journal
):
    topic, sent_counts = new_topic(2), []
    batches = [
        make_labelled_rows(range(11)),
        *(make_labelled_rows(range(start, start + 10)) for start in (11, 21, 31)),
    ]

    def run() -> list[int]:
        sent_counts.clear()
        ExactlyOnceSink(
            topic,
            journal,
            "id",
            on_batch=lambda _, report: sent_counts.append(
                sum(partition.sent for partition in report)
            ),
        ).drain(stream)
        return sent_counts

    land(source, batches[0])
    assert run() == [11]
    assert topic.end_offsets() == {0: 4, 1: 7}

    land(source, batches[1])
    assert run() == [10]
    assert topic.end_offsets() == {0: 11, 1: 10}

    land(source, batches[2])
    crash_during_batch(stream, topic, journal, 2, FIRST_ROWS_PREDICATE)
    assert topic.end_offsets() == {0: 14, 1: 12}
    assert run() == [5]
    assert topic.end_offsets() == {0: 19, 1: 12}

    land(source, batches[3])
    crash_during_batch(stream, topic, journal, 3, "true")
    assert topic.end_offsets() == {0: 24, 1: 17}
    assert run() == [0]
    assert held(topic) == expected_records(*batches, width=2)

    for row in make_labelled_rows(range(41, 51)):
        land(source, [row])
    assert run() == [2] * 5
    assert run() == []
    assert topic.end_offsets() == {0: 29, 1: 22}
    expected_without_offsets = sorted(
        record[::2]
        for record in expected_records(make_labelled_rows(range(51)), width=2)
    )
    assert sorted(record[::2] for record in held(topic)) == expected_without_offsets


@pytest.mark.parametrize("hot_rows", [0, 300])
@pytest.mark.parametrize("replayed", [False, True])
def test_large_micro_batch_is_read_at_most_twice(
    spark, large, store, source, stream, journal, hot_rows, replayed
):
    topic = store.create("orders", 2)
    rows = make_labelled_rows(range(600)) + [
        (7, f"update {n}") for n in range(hot_rows)
    ]
    land(source, rows)
    if replayed:
        crash_during_batch(stream, topic, journal, 0, FIRST_ROWS_PREDICATE)
    query = (
        ExactlyOnceSink(topic, journal, "id")
        .writer(stream)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

    # numInputRows counts a row once per source scan.
    assert sum(progress.numInputRows for progress in query.recentProgress) in (
        len(rows),
        2 * len(rows),
    )
    assert held(topic) == expected_records(rows, width=2)


def test_drain_reads_large_file_in_small_splits(spark, source, stream, tmp_path):
    df = spark.range(0, 40_000, 1, 1).selectExpr(
        "id", "concat(id, repeat('x', 1000)) AS label"
    )
    df.write.option("parquet.block.size", 1 << 20).parquet(
        str(source), "append", compression="none"
    )
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    split_row_counts = []

    def record_split_row_counts(batch_df, _) -> None:
        split_row_counts.extend(
            count
            for _, count in to_tuples(batch_df.groupBy(F.spark_partition_id()).count())
        )

    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        drain(
            create_batch_writer(
                stream, tmp_path / "checkpoint", record_split_row_counts
            )
        )
    assert sum(split_row_counts) == 40_000 and max(split_row_counts) < 40_000 / 2
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes


def test_supports_custom_trigger(store, source, stream, tmp_path):
    topic = store.create("orders", 3)
    land(source, make_labelled_rows(range(9)))
    query = (
        exactly_once(stream, topic, tmp_path / "checkpoint", "id")
        .trigger(processingTime="0 seconds")
        .start()
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert held(topic) == expected_records(make_labelled_rows(range(9)), width=3)


def test_replay_uses_original_partition_count_after_partitions_are_added(
    store, source, stream, journal
):
    topic = store.create("orders", 2)
    land(source, make_labelled_rows(range(30)))
    crash_during_batch(stream, topic, journal, 0, FIRST_ROWS_PREDICATE)
    store.grow("orders", 3)
    land(source, make_labelled_rows(range(30, 60)))
    ExactlyOnceSink(topic, journal, "id").drain(stream)

    assignments = to_tuples(
        topic.read().select(F.col("routing_id").cast("long"), "partition_no")
    )
    assert sorted(assignments) == [
        (record_id, route(record_id, 2 if record_id < 30 else 3))
        for record_id in range(60)
    ]


def test_rejects_journal_from_another_checkpoint(
    spark, store, source, stream, journal, tmp_path
):
    topic = store.create("orders", 2)
    land(source, make_labelled_rows(range(5)))
    ExactlyOnceSink(topic, journal, "id").drain(stream)
    journal_name = "kafka-target-topic-orders-offsets"
    shutil.copytree(
        tmp_path / "checkpoint" / journal_name, tmp_path / "fresh" / journal_name
    )

    with pytest.raises(JournalError, match="belongs to query"):
        ExactlyOnceSink(
            topic, OffsetJournal(spark, tmp_path / "fresh", "orders"), "id"
        ).drain(stream)
    assert held(topic) == expected_records(make_labelled_rows(range(5)), width=2)


def test_verified_replay_detects_record_from_another_writer(
    spark, store, source, stream, journal
):
    topic = store.create("orders", 1)
    land(source, make_labelled_rows(range(9)))
    crash_during_batch(stream, topic, journal, 0, FIRST_ROWS_PREDICATE)
    write_batch(
        make_df(spark, [(99, "from another writer")]), topic, "id", topic.end_offsets()
    )

    with pytest.raises(UnsafeResume, match=r"orders\[0\]"):
        ExactlyOnceSink(topic, journal, "id", verify_replays=True).drain(stream)
    assert topic.end_offsets() == {0: 4}


@pytest.mark.parametrize("gets_through", ["send_rank < 1", "true"])
def test_replayed_aggregation_does_not_double_count(
    any_size, store, source, stream, journal, gets_through
):
    topic = store.create("orders", 2)
    counts_df = stream.groupBy("id").agg(F.count("*").cast("string").alias("label"))
    land(source, make_labelled_rows([1, 1, 2, 3, 4]))
    crash_during_batch(counts_df, topic, journal, 0, gets_through, "update")
    land(source, make_labelled_rows([1, 4]))
    ExactlyOnceSink(topic, journal, "id").drain(counts_df, "update")

    assert held(topic) == expected_records(
        [(1, "2"), (2, "1"), (3, "1"), (4, "1")], [(1, "3"), (4, "2")], width=2
    )


def test_dedup_state_includes_ids_from_fully_skipped_batch(
    spark, store, source, stream, journal, tmp_path
):
    topic = store.create("orders", 2)
    land(source, make_labelled_rows([1, 1, 2]))
    crash_during_batch(deduplicate_by_id(stream, "id"), topic, journal, 0, "true")
    land(source, [*make_labelled_rows([2, 3]), (None, "no id"), (None, "no id")])
    quarantine = Quarantine(tmp_path / "quarantine", F.col("id").isNull())
    ExactlyOnceSink(topic, journal, "id", quarantine=quarantine).drain(
        deduplicate_by_id(stream, "id")
    )

    assert held(topic) == expected_records(
        make_labelled_rows([1, 2]), make_labelled_rows([3]), width=2
    )
    assert to_tuples(quarantine.read(spark)) == [(None, "no id")] * 2


def test_single_scan_dedup_preserves_all_null_id_rows(
    spark, store, source, stream, journal, tmp_path
):
    topic = store.create("orders", 2)
    quarantine = Quarantine(tmp_path / "quarantine", F.col("id").isNull())
    deduplicated_df = deduplicate_by_id(stream, "id", read_once=True)
    null_id_rows = [(None, "no id"), (None, "no id"), (None, None)]
    for rows in (
        make_labelled_rows([1, 1, 2]) + null_id_rows,
        null_id_rows,
        make_labelled_rows([1]),
        null_id_rows + make_labelled_rows([2, 3]),
    ):
        land(source, rows)
        writer = ExactlyOnceSink(topic, journal, "id", quarantine=quarantine).writer(
            deduplicated_df
        )
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == len(
            rows
        )

    assert held(topic) == expected_records(
        make_labelled_rows([1, 2]), make_labelled_rows([3]), width=2
    )
    assert Counter(to_tuples(quarantine.read(spark))) == Counter(null_id_rows * 3)


def test_single_scan_dedup_is_deterministic_on_replay(store, source, stream, journal):
    topic = store.create("orders", 2)
    null_id_rows = [(None, "no id")] * 9
    land(source, make_labelled_rows([1, 1, 2]) + null_id_rows)
    crash_during_batch(
        deduplicate_by_id(stream, "id", read_once=True),
        topic,
        journal,
        0,
        FIRST_ROWS_PREDICATE,
    )
    land(source, make_labelled_rows([2, 3]) + null_id_rows)
    ExactlyOnceSink(topic, journal, "id", verify_replays=True).drain(
        deduplicate_by_id(stream, "id", read_once=True)
    )

    assert held(topic) == expected_records(
        make_labelled_rows([1, 2]) + null_id_rows,
        make_labelled_rows([3]) + null_id_rows,
        width=2,
    )
