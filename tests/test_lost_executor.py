"""Tests delivery under simulated executor loss: a task fails and all shuffle files are deleted."""

from __future__ import annotations

from dataclasses import replace

import pytest

from onceward import plan_delivery
from tests.small_rows import (
    EDGE_CASE_ROWS,
    expected_records,
    make_df,
    held,
    make_labelled_rows,
)


@pytest.mark.loses_executor
def test_recomputed_stage_completes_delivery(
    spark, any_size, new_topic, local_dir, tmp_path
):
    rows = EDGE_CASE_ROWS + make_labelled_rows(range(100, 400))
    topic = new_topic(2)
    failure_marker = tmp_path / "lost"

    def simulate_executor_loss(batches):
        for batch in batches:
            for index, record in enumerate(batch.to_pylist()):
                if (record["partition_no"], record["log_offset"]) == (
                    0,
                    130,
                ) and not failure_marker.exists():
                    shuffle_files = list(local_dir.glob("blockmgr-*/*/shuffle_*"))
                    for file in shuffle_files:
                        file.unlink(missing_ok=True)
                    failure_marker.write_text(str(len(shuffle_files)))
                    raise RuntimeError("the machine is gone")
                yield batch.slice(index, 1)

    plan = plan_delivery(make_df(spark, rows), topic.name, "id", topic.end_offsets())
    topic.append(
        replace(
            plan,
            records=plan.records.mapInArrow(
                simulate_executor_loss, plan.records.schema
            ),
        )
    )

    assert int(failure_marker.read_text()) > 0
    assert held(topic) == expected_records(rows, width=2)
