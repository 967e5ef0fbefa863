"""Tests for the physical plans of the read-only queries."""

from __future__ import annotations

import re

import pytest

from onceward.catalog import QUERIES
from tests.comparing import physical_plan

READ_ONLY_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if re.search("audits|profiles|plans|functions", query.__module__)
]


@pytest.mark.parametrize("name", READ_ONLY_QUERY_NAMES)
def test_no_cross_joins_or_row_at_a_time_python_udfs(spark, data_dir, name):
    plan_text = physical_plan(QUERIES[name](spark, str(data_dir / "sf0.001")))
    assert not re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan_text
    )


@pytest.mark.parametrize(
    "name",
    [
        "end_offsets",
        "offset_gaps",
        "delivery_report",
        "batch_count_audit",
        "backlog_over_time",
        "base_offset_lookup",
    ],
)
def test_count_and_offset_queries_prune_payload_columns(spark, data_dir, name):
    plan_text = physical_plan(QUERIES[name](spark, str(data_dir / "sf0.001")))
    assert not re.findall("msg_value|note|StructsToJson", plan_text)
