"""Tests for topics stored as Parquet tables."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from onceward import (
    ConfigError,
    OffsetMismatch,
    OncewardError,
    UnknownTopic,
    drain,
    plan_delivery,
    write_batch,
)
from onceward.jobs.migration import migrate
from onceward.topics.store import TopicStore
from tests.comparing import to_tuples
from tests.small_rows import expected_records, make_df, held, make_labelled_rows


def test_write_does_not_auto_create_topic(spark, store):
    with pytest.raises(UnknownTopic):
        write_batch(
            make_df(spark, make_labelled_rows([1])), store.topic("orders"), "id", {0: 0}
        )


def test_topic_is_created_once_and_partition_count_only_increases(store):
    store.create("orders", 2, starts={1: 2**40})
    with pytest.raises(OncewardError):
        store.create("orders", 2)
    with pytest.raises(ConfigError):
        store.grow("orders", 1)
    for partition_count in range(3, 12):
        store.grow("orders", partition_count)
        assert store.topic("orders").end_offsets() == {
            **dict.fromkeys(range(partition_count), 0),
            1: 2**40,
        }


@pytest.mark.parametrize("name", ["a.b", "A b/..", "", "_hidden", "%2A*{x}", "é"])
def test_topic_name_cannot_escape_store_directory(spark, store, name):
    topic = store.create(name, 2)
    write_batch(
        make_df(spark, make_labelled_rows(range(5))), topic, "id", topic.end_offsets()
    )
    assert store.names() == [name]
    assert held(topic) == expected_records(make_labelled_rows(range(5)), width=2)


@pytest.mark.parametrize("kept", ["log_offset > 0", "log_offset != 2"])
def test_append_with_offset_gap_is_not_published(spark, store, kept):
    topic = store.create("orders", 1)
    plan = plan_delivery(
        make_df(spark, make_labelled_rows(range(5))), "orders", "id", {0: 0}
    )
    with pytest.raises(OffsetMismatch):
        topic.append(plan.where(F.expr(kept)))
    assert held(topic) == []


@pytest.mark.parametrize("offsets", ["0, 1, 1, 3, 4, 5", "0, 1, 1, 4, 4, 5"])
def test_append_with_duplicate_offsets_is_not_published(spark, store, offsets):
    topic = store.create("orders", 1)
    plan = plan_delivery(
        make_df(spark, make_labelled_rows(range(6))), "orders", "id", {0: 0}
    )
    duplicate_offsets_df = plan.records.withColumn(
        "log_offset", F.expr(f"bigint(array({offsets})[int(log_offset)])")
    )
    with pytest.raises(OncewardError, match="repeats some offsets"):
        topic.append(replace(plan, records=duplicate_offsets_df))
    assert held(topic) == []


def test_read_between_prunes_appends_outside_offset_range(spark, store):
    topic = store.create("orders", 2, starts={1: 2**62 - 3})
    end_offsets = []
    for start in range(0, 30, 10):
        end_offsets.append(topic.end_offsets())
        write_batch(
            make_df(spark, make_labelled_rows(range(start, start + 10))),
            topic,
            "id",
            end_offsets[-1],
        )
    second_batch_df = topic.read_between(end_offsets[1], end_offsets[2])
    assert sorted(int(row.routing_id) for row in second_batch_df.collect()) == list(
        range(10, 20)
    )
    assert {file.split("/")[-2][-1] for file in second_batch_df.inputFiles()} == {
        "2",
        "3",
    }


def test_concurrent_writer_with_stale_offsets_fails(spark, store):
    topic = store.create("orders", 1)
    stale_plan = plan_delivery(
        make_df(spark, make_labelled_rows([8, 9])), "orders", "id", topic.end_offsets()
    )
    write_batch(
        make_df(spark, make_labelled_rows([1])), topic, "id", topic.end_offsets()
    )
    with pytest.raises(OffsetMismatch) as exc_info:
        topic.append(stale_plan)
    assert exc_info.value.mismatches == [("orders", 0, 0, 1)]
    assert held(topic) == expected_records(make_labelled_rows([1]), width=1)


def test_topic_can_be_read_as_a_stream(spark, store, tmp_path):
    topic, consumed = store.create("orders", 2), []
    for ids in (range(5), range(5, 9)):
        write_batch(
            make_df(spark, make_labelled_rows(ids)), topic, "id", topic.end_offsets()
        )
        writer = topic.read_stream().writeStream.option(
            "checkpointLocation", str(tmp_path / "checkpoint")
        )
        drain(writer.foreachBatch(lambda batch_df, _: consumed.extend(held(batch_df))))
    assert sorted(consumed) == held(topic)


def test_migration_rejects_target_with_different_partition_count(
    spark, store, tmp_path
):
    source_topic = store.create("orders", 2)
    df = make_df(spark, make_labelled_rows(range(5)))
    write_batch(df, source_topic, "id", source_topic.end_offsets())
    target_store = TopicStore(spark, tmp_path / "target")
    assert migrate(source_topic.records(), target_store, 4, df.schema["id"]) == 5
    with pytest.raises(OncewardError, match="another partition count"):
        migrate(source_topic.records(), target_store, 5, df.schema["id"])
    assert len(to_tuples(target_store.read())) == 5
