"""Tests for detecting and removing benchmark contamination."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from onceward.llm import Benchmark, decontamination
from onceward.runtime.session import create_local_dataframe
from tests.llm import brute_force

ITEM_SCHEMA = "item_id long, text string"


def collect_contamination(benchmark, docs_df) -> list[tuple]:
    rows = benchmark.mark(docs_df).orderBy("doc_id").collect()
    return [(row.n_words, list(map(tuple, row.hits)), row["items"]) for row in rows]


@pytest.fixture
def jumble():
    rng = random.Random(1)

    def generate_text(num_words: int) -> str:
        return "".join(
            rng.choice("aAbéÉ7") + rng.choice([" ", "_", ",\n", "\x7f"])
            for _ in range(num_words)
        )

    return [(i, generate_text(3 + i % 6)) for i in range(14)], [
        generate_text(rng.randint(0, 120)) for _ in range(80)
    ]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 1500])
def test_hits_match_brute_force_regardless_of_broadcast_limit(
    spark, docs_of, jumble, broadcast_bytes
):
    items, texts = jumble
    benchmark = Benchmark(
        create_local_dataframe(spark, items, ITEM_SCHEMA),
        5,
        broadcast_bytes=broadcast_bytes,
    )
    assert collect_contamination(
        benchmark, docs_of(texts)
    ) == brute_force.find_contamination(texts, items, 5)


def test_hash_collisions_do_not_cause_false_positives(
    spark, docs_of, jumble, monkeypatch
):
    (items, texts), original_windows = jumble, decontamination._windows
    colliding_hash = F.col("hash") % 3
    monkeypatch.setattr(
        decontamination,
        "_windows",
        lambda *args: original_windows(*args).withColumn("hash", colliding_hash),
    )
    benchmark = Benchmark(create_local_dataframe(spark, items, ITEM_SCHEMA), 5)
    assert collect_contamination(
        benchmark, docs_of(texts)
    ) == brute_force.find_contamination(texts, items, 5)


def test_remove_spans_preserves_surrounding_text(spark, docs_of):
    benchmark = Benchmark(
        create_local_dataframe(spark, [(1, "one two three four")], ITEM_SCHEMA), 3
    )
    texts = [
        "¿ Zero, ONE two;three four! Five… (two three four) Six.",
        " one two three",
        "one two",
        None,
    ]
    cleaned_df = benchmark.remove_spans(docs_of(texts)).orderBy("doc_id")
    assert [row.text for row in cleaned_df.collect()] == [
        "¿ Zero, Five… (Six.",
        " ",
        "one two",
        None,
    ]
