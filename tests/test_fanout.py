"""Tests for fanning out one stream to multiple topics of both types, including crash recovery."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from onceward import CapturedTopic, ConfigError, FanOutSink, OffsetJournal
from onceward.drills.faults import CrashingFanOut, CrashingTopic, run_until_crash
from onceward.runtime.paths import SharedPath
from onceward.runtime.session import create_local_dataframe
from onceward.sources.staging import MicroBatchFeed
from tests.comparing import to_tuples
from tests.small_rows import (
    EDGE_CASE_ROWS,
    SCHEMA,
    expected_records,
    held,
    make_labelled_rows,
)

BATCHES = {
    "orders": [make_labelled_rows(range(5)), EDGE_CASE_ROWS],
    "refunds": [make_labelled_rows([1]), make_labelled_rows(range(20))],
}
UNROUTED_ROWS = [("Orders", 1, "a"), ("Orders", 1, "a"), (None, 2, "b")]


@pytest.fixture
def topics(spark, store, tmp_path):
    return [
        store.create("orders", 3),
        CapturedTopic(spark, "refunds", tmp_path / "broker", 2),
        store.create("idle", 1),
    ]


@pytest.fixture
def feed(spark, tmp_path) -> MicroBatchFeed:
    rows = [
        (batch_id, topic_name, *row)
        for topic_name, batches in BATCHES.items()
        for batch_id, batch in enumerate(batches)
        for row in batch
    ]
    df = create_local_dataframe(
        spark,
        rows + [(1, *row) for row in UNROUTED_ROWS],
        f"batch int, topic string, {SCHEMA}",
    )
    return MicroBatchFeed(
        df,
        F.col("batch"),
        ["topic", "id", "label"],
        SharedPath(spark, tmp_path / "feed"),
    )


def assert_delivered(topics):
    expected = [
        expected_records(*BATCHES["orders"], width=3),
        expected_records(*BATCHES["refunds"], width=2),
        [],
    ]
    assert [held(topic) for topic in topics] == expected


def test_replay_delivers_partial_batch_to_remaining_topics(
    spark, any_size, topics, feed, tmp_path
):
    orders, refunds, _ = topics
    sink_args = (spark, topics, tmp_path / "checkpoint", "id", tmp_path / "unrouted")
    assert run_until_crash(
        CrashingFanOut(1, *sink_args), feed.stream(), arrivals=feed.arrivals()
    )
    refunds_before_replay = sorted(to_tuples(refunds.read()))
    assert (len(held(orders)), len(refunds_before_replay)) == (5, 21)

    FanOutSink(*sink_args).drain(feed.stream())
    assert_delivered(topics)
    assert sorted(to_tuples(refunds.read())) == refunds_before_replay
    unrouted_df = spark.read.parquet(
        str(tmp_path / "unrouted"), recursiveFileLookup=True
    )
    assert to_tuples(unrouted_df.orderBy("id")) == UNROUTED_ROWS
    assert [
        OffsetJournal(spark, tmp_path / "checkpoint", topic.name).next_batch_id()
        for topic in topics
    ] == [2, 2, 0]


def test_mid_batch_topic_failure_does_not_block_other_topics(
    spark, topics, feed, tmp_path, left_behind
):
    sink_args = (tmp_path / "checkpoint", "id", tmp_path / "unrouted")
    topics_with_fault = [
        CrashingTopic(topics[0], 1, F.col("send_rank") < 2),
        *topics[1:],
    ]
    assert run_until_crash(
        FanOutSink(spark, topics_with_fault, *sink_args, parallel=1),
        feed.stream(),
        arrivals=feed.arrivals(),
    )
    assert [len(held(topic)) for topic in topics] == [11, 21, 0]

    FanOutSink(spark, topics, *sink_args, verify_replays=True).drain(feed.stream())
    assert_delivered(topics)
    assert not left_behind("fanout-*")


def test_batch_is_read_once_for_all_topics(spark, large, topics, feed, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    stream = feed.stream()
    sink = FanOutSink(
        spark, topics, tmp_path / "checkpoint", "id", tmp_path / "unrouted"
    )
    sink.drain(stream.mapInArrow(count_rows, stream.schema), arrivals=feed.arrivals(1))
    assert rows_read.value == 6


def test_rejects_duplicate_topic_names(spark, topics, tmp_path):
    with pytest.raises(ConfigError, match="different names"):
        FanOutSink(
            spark, topics * 2, tmp_path / "checkpoint", "id", tmp_path / "unrouted"
        )
