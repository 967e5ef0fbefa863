"""Tests for idempotent batch writes to stored and client-backed topics."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from onceward import Quarantine, TopicStore, UnsafeResume, plan_delivery, write_batch
from onceward.functions.routing import lookup_partition_offset
from onceward.runtime.sizing import estimate_input_bytes
from onceward.topics.quarantine import exceeds_size_limit
from tests.comparing import to_tuples
from tests.small_rows import (
    EDGE_CASE_ROWS,
    SCHEMA,
    expected_records,
    make_df,
    held,
    make_labelled_rows,
    land,
)
from tests.stages import finished_stages

ZERO_OFFSETS = {0: 0, 1: 0, 2: 0}

ROWS_STRATEGY = st.lists(
    st.tuples(
        st.none() | st.integers(-3, 9), st.none() | st.text('a"é\n😀', max_size=2)
    ),
    max_size=25,
)


def send_first_rows(topic, df, counts):
    plan = plan_delivery(df, topic.name, "id", ZERO_OFFSETS)
    topic.append(
        plan.where(
            F.col("send_rank") < lookup_partition_offset(dict(enumerate(counts)))
        )
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    rows=ROWS_STRATEGY,
    counts=st.lists(st.integers(0, 9), min_size=3, max_size=3),
    random=st.randoms(),
)
def test_resumed_write_is_independent_of_failure_point_and_row_order(
    spark, tmp_path_factory, rows, counts, random
):
    topic = TopicStore(spark, tmp_path_factory.mktemp("topics")).create("orders", 3)
    send_first_rows(topic, make_df(spark, rows), counts)
    write_batch(
        make_df(spark, random.sample(rows, len(rows))),
        topic,
        "id",
        ZERO_OFFSETS,
        verify_replays=True,
    )
    assert held(topic) == expected_records(rows, width=3)


def test_report_counts_skipped_and_sent_records(spark, any_size, new_topic):
    topic = new_topic(3)
    df = make_df(spark, EDGE_CASE_ROWS)
    send_first_rows(topic, df, [0, 5, 1000])
    resume_report = write_batch(df, topic, "id", ZERO_OFFSETS)
    replay_report = write_batch(df, topic, "id", ZERO_OFFSETS)

    assert held(topic) == expected_records(EDGE_CASE_ROWS, width=3)
    end_offsets = topic.end_offsets()
    assert resume_report == [
        (0, 0, 0, end_offsets[0]),
        (1, 0, 5, end_offsets[1] - 5),
        (2, 0, end_offsets[2], 0),
    ]
    assert replay_report == [
        (partition, 0, end_offset, 0) for partition, end_offset in end_offsets.items()
    ]


@pytest.mark.parametrize("base, fault", [(11, "truncated"), (7, "overrun")])
def test_rejects_end_offset_outside_batch_range(spark, new_topic, base, fault):
    topic = new_topic(1)
    write_batch(make_df(spark, make_labelled_rows(range(10))), topic, "id", {0: 0})
    with pytest.raises(UnsafeResume, match=fault):
        write_batch(
            make_df(spark, make_labelled_rows([10, 11])), topic, "id", {0: base}
        )
    assert topic.end_offsets() == {0: 10}


def test_rejects_topic_with_fewer_partitions_than_base_offsets(spark, new_topic):
    with pytest.raises(UnsafeResume, match="lacks partitions"):
        write_batch(make_df(spark, EDGE_CASE_ROWS), new_topic(2), "id", ZERO_OFFSETS)


@pytest.mark.parametrize("already_sent", [0, 2])
def test_missing_base_offset_fails_and_publishes_nothing(
    spark, any_size, store, already_sent
):
    topic = store.create("orders", 3)
    df = make_df(spark, EDGE_CASE_ROWS)
    send_first_rows(topic, df, [already_sent, 0, 0])
    with pytest.raises(Exception, match="no base offset for partition 2"):
        write_batch(df, topic, "id", {0: 0, 1: 0})
    assert topic.end_offsets() == {0: already_sent, 1: 0, 2: 0}


def test_verified_replay_rejects_changed_rows(spark, new_topic):
    topic = new_topic(3)
    send_first_rows(topic, make_df(spark, EDGE_CASE_ROWS), [2, 2, 2])
    changed_df = make_df(
        spark, [(record_id, "rewritten") for record_id, _ in EDGE_CASE_ROWS]
    )
    with pytest.raises(UnsafeResume, match="did not plan"):
        write_batch(changed_df, topic, "id", ZERO_OFFSETS, verify_replays=True)
    assert topic.end_offsets() == {0: 2, 1: 2, 2: 2}


def test_oversized_rows_are_quarantined_once_without_offset_gaps(
    spark, new_topic, tmp_path
):
    at_limit = (1, "é" * 10)
    over_limit = (2, "é" * 10 + "x")
    topic = new_topic(1)
    df = make_df(spark, [at_limit, over_limit, (3, None)])
    quarantine = Quarantine(
        tmp_path / "quarantine",
        exceeds_size_limit(len('{"id":1,"label":""}') + 20, "id"),
    )
    for _ in range(2):
        write_batch(df, topic, "id", {0: 0}, quarantine=quarantine)

    assert held(topic) == expected_records([at_limit, (3, None)], width=1)
    assert to_tuples(quarantine.read(spark)) == [over_limit]
    assert not df.is_cached


def test_shared_quarantine_retains_rows_from_each_delivery(spark, store, tmp_path):
    quarantine = Quarantine(tmp_path / "quarantine", F.col("id") % 2 == 1)
    orders = store.create("orders", 1)
    refunds = store.create("refunds", 1)
    # Cover different rows at the same base offsets, then the same rows at later offsets and on another topic.
    for topic, ids in [
        (orders, [1]),
        (orders, [2, 3]),
        (orders, [2, 3]),
        (refunds, [2, 3]),
    ]:
        base_offsets = topic.end_offsets()
        for _ in range(2):
            write_batch(
                make_df(spark, make_labelled_rows(ids)),
                topic,
                "id",
                base_offsets,
                quarantine=quarantine,
            )
    assert sorted(to_tuples(quarantine.read(spark))) == make_labelled_rows([1, 3, 3, 3])


@pytest.mark.parametrize(
    "condition, count", [("id IS NULL", 3), ("length(label) > 99", 0)]
)
def test_quarantine_scans_once_and_is_idempotent(spark, tmp_path, condition, count):
    df = spark.read.schema(SCHEMA).parquet(
        str(land(tmp_path / "source", EDGE_CASE_ROWS))
    )
    quarantine = Quarantine(tmp_path / "quarantine", F.expr(condition))
    with finished_stages(spark) as stages:
        quarantine.screen(df)
    quarantine.screen(make_df(spark, EDGE_CASE_ROWS[::-1]))

    assert [stage.inputRecords() for stage in stages] == [len(EDGE_CASE_ROWS)]
    assert len(list((tmp_path / "quarantine").iterdir())) == 1
    assert quarantine.read(spark).count() == count


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_screening_provides_size_estimate_when_no_rows_are_quarantined(
    spark, tmp_path, rows
):
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2), SCHEMA
    )
    with Quarantine(tmp_path, F.lit(False)).screening(unknown_size_df, 0) as valid_df:
        assert estimate_input_bytes(valid_df) is not None
        assert valid_df.count() == len(rows)


def test_parquet_incompatible_rows_are_quarantined_as_json(spark, tmp_path):
    quarantine = Quarantine(tmp_path, F.lit(True))
    quarantine.screen(
        spark.range(1).selectExpr("1 AS kind", "2 AS Kind", "struct() AS origin")
    )
    assert to_tuples(quarantine.read(spark)) == [('{"kind":1,"Kind":2,"origin":{}}',)]


def test_write_cleans_up_temporary_tables(spark, large, new_topic, shared_dir):
    before = set(shared_dir.iterdir())
    write_batch(make_df(spark, EDGE_CASE_ROWS), new_topic(3), "id", ZERO_OFFSETS)
    assert set(shared_dir.iterdir()) == before
