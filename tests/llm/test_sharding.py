"""Tests for versioned slot maps and shard assignment."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from onceward.llm import SlotMaps, assign_shards
from tests.comparing import to_tuples


def shard_by_id(docs_df, slot_map) -> dict[int, int]:
    return dict(to_tuples(assign_shards(docs_df, slot_map).select("doc_id", "shard")))


def test_unused_slots_are_distributed_evenly_across_shards(spark, docs_of, tmp_path):
    assert set(
        Counter(
            SlotMaps(spark, tmp_path).rebalance(docs_of([]), 16).shard_of_slot
        ).values()
    ) == {256}
