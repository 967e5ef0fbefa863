"""Tests for shared directories, temporary tables and size estimation."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from onceward import ConfigError
from onceward.runtime.paths import SharedPath
from onceward.runtime.scratch import materialize, get_shared_root, temporary_tables
from onceward.runtime.session import session_settings
from onceward.runtime.sizing import (
    TASK_BYTES,
    broadcast_if_small,
    fits_one_task,
    largest_group_fits_task,
    estimate_input_bytes,
    state_store_settings,
)
from tests.comparing import physical_plan


def test_temporary_tables_use_shared_dir_and_remove_only_their_own_files(
    spark, shared_dir
):
    before = set(shared_dir.iterdir())
    with temporary_tables():
        table = materialize(spark.range(5))
        assert table.count() == 5
        assert all(str(shared_dir) in file for file in table.inputFiles())
    assert set(shared_dir.iterdir()) == before


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_dir(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(ConfigError, match=r"spark\.checkpoint\.dir"):
        get_shared_root(session)


def test_publish_does_not_overwrite_existing_path(spark, tmp_path):
    folder = SharedPath(spark, tmp_path)
    for text, should_publish in (("first", True), ("second", False)):
        with folder.draft() as staging_dir:
            (staging_dir / "file").write_text(text)
            assert staging_dir.publish_as(folder / "final") == should_publish
    assert (folder / "final" / "file").read_text() == "first"
    assert [path.name for path in tmp_path.iterdir()] == ["final"]


def test_join_size_estimate_is_sum_of_inputs(spark):
    df = spark.range(1000)
    assert estimate_input_bytes(
        df.join(spark.range(500), "id")
    ) == 1.5 * estimate_input_bytes(df)


def test_single_skewed_group_exceeds_task_size(spark):
    df = spark.range(3000).selectExpr(
        "id % 100 AS even", "if(id % 3 = 0, 0, id) AS skewed"
    )
    with session_settings(spark, {TASK_BYTES: str(estimate_input_bytes(df) // 4)}):
        assert largest_group_fits_task(df, ["even"])
        assert not largest_group_fits_task(df, ["skewed"])


def test_highly_compressed_duplicates_exceed_task_size(spark, tmp_path):
    spark.range(100_000).selectExpr("7 AS id").write.parquet(str(tmp_path / "a flood%"))
    duplicates_df = spark.read.parquet(str(tmp_path / "a flood%"))
    assert fits_one_task(duplicates_df)
    with session_settings(
        spark, {TASK_BYTES: str(8 * estimate_input_bytes(duplicates_df))}
    ):
        assert not fits_one_task(duplicates_df) and not largest_group_fits_task(
            duplicates_df, ["id"]
        )


def test_retained_table_is_removed_only_when_outer_scope_exits(spark, shared_dir):
    before = set(shared_dir.iterdir())
    with temporary_tables():
        with temporary_tables() as retain:
            retained_df = retain(materialize(spark.range(5)))
        assert retained_df.count() == 5 and len(set(shared_dir.iterdir()) - before) == 1
    assert set(shared_dir.iterdir()) == before


def test_materialize_temporarily_increases_low_shuffle_partition_count(spark):
    single_partition_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, single_partition_conf), temporary_tables():
        table = materialize(spark.range(1000).selectExpr("id % 500 AS key").distinct())
        assert len(table.inputFiles()) == spark.sparkContext.defaultParallelism
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"


def test_input_of_unknown_size_is_treated_as_large(spark):
    df = spark.createDataFrame([(1,)], "id int")
    assert estimate_input_bytes(df) is None
    assert not largest_group_fits_task(df, ["id"])
    assert (
        "RocksDB"
        in state_store_settings(df)["spark.sql.streaming.stateStore.providerClass"]
    )


@pytest.mark.parametrize("length, hinted", [(1000, True), (1_000_000, False)])
def test_only_small_tables_are_broadcast(spark, large, length, hinted):
    joined_df = spark.range(10).join(broadcast_if_small(spark.range(length)), "id")
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == hinted
