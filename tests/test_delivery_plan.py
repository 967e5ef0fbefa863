"""Tests that the delivery plan assigns the same partitions and offsets regardless of input order, size and skew."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from onceward import Encoding, plan_delivery
from onceward.runtime.session import session_settings
from onceward.runtime.sizing import SORT_BYTES, TASK_BYTES, estimate_input_bytes
from tests.comparing import physical_plan, to_tuples
from tests.conftest import LARGE_INPUT_SETTINGS
from tests.small_rows import (
    EDGE_CASE_ROWS,
    expected_records,
    make_df,
    held,
    make_labelled_rows,
)
from tests.stages import finished_stages

ZERO_OFFSETS = {0: 0, 1: 0, 2: 0}
MANY_SHUFFLE_PARTITIONS_CONF = {
    **LARGE_INPUT_SETTINGS,
    "spark.sql.shuffle.partitions": "33",
}


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS, EDGE_CASE_ROWS[::-1], EDGE_CASE_ROWS[:1], []],
    ids=["odd", "reversed", "one", "none"],
)
def test_partitions_and_offsets_match_reference(spark, any_size, rows):
    plan = plan_delivery(make_df(spark, rows), "orders", "id", ZERO_OFFSETS)
    assert held(plan.records) == expected_records(rows, width=3)


def test_offsets_continue_from_base_offsets_beyond_32_bits(spark, any_size):
    base_offsets = {0: 2**40, 1: 5, 2: 0}
    end_offsets = {0: 2**40 + 11, 1: 5, 2: 17}
    plan = plan_delivery(
        make_df(spark, EDGE_CASE_ROWS),
        "orders",
        "id",
        base_offsets,
        end_offsets=end_offsets,
    )
    shifted = [
        (partition, base_offsets[partition] + rank, payload)
        for partition, rank, payload in expected_records(EDGE_CASE_ROWS, width=3)
    ]
    assert held(plan.records) == [
        record for record in shifted if record[1] >= end_offsets[record[0]]
    ]


def test_non_empty_partition_requires_base_offset(spark, any_size):
    plan = plan_delivery(
        make_df(spark, EDGE_CASE_ROWS), "orders", "id", {0: 0, 2: 0}, width=3
    )
    with pytest.raises(PySparkException, match="no base offset for partition 1"):
        plan.records.collect()


def test_partition_assignment_matches_repartition(spark):
    df = make_df(spark, EDGE_CASE_ROWS)
    planned_df = plan_delivery(
        df, "orders", "id", dict.fromkeys(range(7), 0)
    ).records.select("id", "partition_no")
    assert set(to_tuples(planned_df)) == set(
        to_tuples(df.repartition(7, "id").select("id", F.spark_partition_id()))
    )


@pytest.mark.parametrize(
    "id_value",
    [
        "int(n)",
        "concat('same start, é ', n)",
        "binary(string(n))",
        "elt(int(n % 5 + 1), 'NaN', '-0.0', '0.0', '-Infinity', string(n / 7))::double",
        "(n / 100)::decimal(30, 2)",
        "timestamp_micros(n - 200)",
        "date_from_unix_date(int(n))",
        "named_struct('a', nullif(n % 4, 0), 'b', string(n))",
        "n % 2 = 0",
    ],
)
def test_range_partitioning_gives_same_records_for_all_id_types(spark, id_value):
    numbers_df = spark.range(900).selectExpr("id AS row_no", "nullif(id % 400, 5) AS n")
    df = numbers_df.selectExpr("row_no", f"{id_value} AS id")
    small_plan_records = held(plan_delivery(df, "orders", "id", ZERO_OFFSETS).records)
    with session_settings(spark, MANY_SHUFFLE_PARTITIONS_CONF):
        assert (
            held(plan_delivery(df, "orders", "id", ZERO_OFFSETS).records)
            == small_plan_records
        )


@pytest.mark.parametrize(
    "hot_id, hot_label", [("7", "string(id)"), ("7", "'copy'"), ("NULL", "'copy'")]
)
def test_hot_key_is_split_across_tasks(spark, hot_id, hot_label):
    df = spark.range(0, 30_000, 1, 24).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id) AS id",
        f"if(id % 3 = 0, {hot_label}, 'other') AS label",
    )
    with session_settings(spark, MANY_SHUFFLE_PARTITIONS_CONF):
        records_df = plan_delivery(df, "orders", "id", ZERO_OFFSETS).records
        task_stats = to_tuples(
            records_df.groupBy(F.spark_partition_id()).agg(
                F.count("*"), F.max("log_offset")
            )
        )
    assert sum(count for _, count, _ in task_stats) == 30_000
    assert max(count for _, count, _ in task_stats) < 30_000 / 12


@pytest.mark.parametrize("inputs_per_task", [0, 2])
def test_task_size_stays_bounded_when_encoding_inflates_rows(
    spark, large, inputs_per_task
):
    columns = [F.lit(i).alias(f"a_column_with_a_long_name_{i}") for i in range(10)]
    for row_count in (5_000, 20_000):
        df = spark.range(row_count).select("id", *columns)
        with session_settings(
            spark,
            {
                TASK_BYTES: str(inputs_per_task * estimate_input_bytes(df)),
                SORT_BYTES: "200000",
            },
        ):
            records_df = plan_delivery(df, "orders", "id", ZERO_OFFSETS).records
            task_stats = to_tuples(
                records_df.groupBy(F.spark_partition_id()).agg(
                    F.count("*"), F.sum(F.length("msg_value"))
                )
            )
        assert sum(task_rows for _, task_rows, _ in task_stats) == row_count
        assert max(task_bytes for _, _, task_bytes in task_stats) < 2 * 200_000


def test_hot_key_payloads_are_not_sampled_on_driver(spark):
    # The labels differ only after a long common prefix.
    df = spark.range(0, 4000, 1, 4).selectExpr(
        "7L AS id", "concat(repeat('x', 5000), id) AS label"
    )
    with session_settings(spark, MANY_SHUFFLE_PARTITIONS_CONF), finished_stages(
        spark
    ) as stages:
        records_df = plan_delivery(df, "orders", "id", ZERO_OFFSETS).records

    assert 0 < sum(stage.resultSize() for stage in stages) < 4000 * 5000 / 10
    assert (
        max(
            count
            for _, count in to_tuples(
                records_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 4000 / 3
    )
    short_label_records = expected_records([(7, f"x{i}") for i in range(4000)], width=3)
    assert held(records_df) == [
        (partition, offset, payload.replace("x", "x" * 5000))
        for partition, offset, payload in short_label_records
    ]


@pytest.mark.parametrize(
    "hot_id, hot_label", [("7", "string(id)"), ("7", "'copy'"), ("NULL", "NULL")]
)
def test_micro_batch_hot_key_is_materialized_once_and_split_across_tasks(
    spark, hot_id, hot_label
):
    # Like a micro-batch, a checkpointed DataFrame does not support column pruning.
    df = (
        spark.range(0, 30_000, 1, 2)
        .selectExpr(
            f"if(id % 3 = 0, {hot_id}, id) AS id",
            f"if(id % 3 = 0, {hot_label}, 'other') AS label",
        )
        .localCheckpoint()
    )
    with session_settings(spark, MANY_SHUFFLE_PARTITIONS_CONF), finished_stages(
        spark
    ) as stages:
        records_df = plan_delivery(df, "orders", "id", ZERO_OFFSETS).records
        assignments = to_tuples(
            records_df.select(F.spark_partition_id(), "partition_no", "log_offset")
        )

    # Only the ids, the encoded rows and a few counts should be written.
    assert sum(stage.outputRecords() for stage in stages) < 2 * 30_000 + 100
    assert assignments == sorted(assignments)
    assert max(Counter(task for task, _, _ in assignments).values()) < 30_000 / 12
    assert held(records_df) == expected_records(to_tuples(df), width=3)


@pytest.mark.parametrize(
    "id_value",
    [
        "n",
        "elt(int(n + 1), '', 'a', 'A', 'a ', 'é')",
        "binary(string(n))",
        "elt(int(n + 1), 'NaN', '-0.0', '0.0', '-Infinity', '0.1')::double",
        "timestamp_micros(n - 2)",
        "named_struct('a', nullif(n % 2, 0), 'b', string(n))",
    ],
)
def test_small_and_large_plans_match_for_micro_batch_with_only_hot_keys(
    spark, id_value
):
    numbers_df = spark.range(900).selectExpr(
        "nullif(id % 35, 0) AS row_no", "nullif(id % 6, 5) AS n"
    )
    df = numbers_df.selectExpr("row_no", f"{id_value} AS id").localCheckpoint()
    small_plan_records = held(plan_delivery(df, "orders", "id", ZERO_OFFSETS).records)
    with session_settings(spark, MANY_SHUFFLE_PARTITIONS_CONF):
        assert (
            held(plan_delivery(df, "orders", "id", ZERO_OFFSETS).records)
            == small_plan_records
        )


@pytest.mark.parametrize(
    "settings", [{}, MANY_SHUFFLE_PARTITIONS_CONF], ids=["small", "large"]
)
def test_plan_has_one_shuffle_and_one_sort_and_encodes_after_shuffle(spark, settings):
    with session_settings(spark, settings):
        plan_text = physical_plan(
            plan_delivery(spark.range(30_000), "orders", "id", ZERO_OFFSETS).records
        )
    assert re.findall(r"\b(Sort|StructsToJson|Exchange)", plan_text) == [
        "Sort",
        "StructsToJson",
        "Exchange",
    ]


def test_single_partition_replay_shuffles_only_unsent_ranges(spark):
    df = spark.range(30_000)
    with session_settings(spark, MANY_SHUFFLE_PARTITIONS_CONF):
        unsent_df = plan_delivery(
            df, "orders", "id", ZERO_OFFSETS, end_offsets={1: 9_000}
        ).records
        assert unsent_df.inputFiles() == []
        assert unsent_df.rdd.getNumPartitions() < 8
    assert (
        held(unsent_df)
        == held(
            plan_delivery(
                df, "orders", "id", ZERO_OFFSETS, end_offsets={1: 9_000}
            ).records
        )
        != []
    )


def test_overestimated_input_gets_one_task_per_partition(spark):
    with session_settings(
        spark, {TASK_BYTES: "0", "spark.sql.shuffle.partitions": "200"}
    ):
        assert (
            plan_delivery(
                spark.range(3000), "orders", "id", ZERO_OFFSETS
            ).records.rdd.getNumPartitions()
            == 3
        )


def test_supports_arbitrary_source_column_names(spark, any_size):
    column_names = ["order.key", "id", "partition_no", "msg_value", "content", "a b"]
    df = spark.range(1).select(
        *(F.lit(i).alias(name) for i, name in enumerate(column_names))
    )
    payload = (
        '{"order.key":0,"id":1,"partition_no":2,"msg_value":3,"content":4,"a b":5}'
    )
    assert held(plan_delivery(df, "orders", "`order.key`", {0: 0}).records) == [
        (0, 0, payload)
    ]


def test_id_can_be_excluded_from_payload(spark):
    plan = plan_delivery(
        make_df(spark, make_labelled_rows([2, 1])),
        "orders",
        Encoding("id", send_id=False),
        {0: 0},
    )
    assert held(plan.records) == [
        (0, 0, '{"label":"row 1"}'),
        (0, 1, '{"label":"row 2"}'),
    ]
