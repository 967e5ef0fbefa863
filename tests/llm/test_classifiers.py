"""Tests for the toxicity, language and quality models, using synthetic text."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from onceward.llm.quality import fit_bradley_terry
from onceward.llm.sampling import balanced_sample, hash_texts
from onceward.llm.toxicity import Lexicon
from tests.comparing import to_tuples


def collect_by_doc_id(scored_df, *columns: str) -> list:
    return [
        row[0] if len(columns) == 1 else row
        for row in to_tuples(scored_df.orderBy("doc_id").select(*columns))
    ]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = spark.range(5000).selectExpr(
        "string(id % 4000) text", "if(id % 4000 < 20, 'rare', string(id % 8 = 0)) lang"
    )

    def collect_sample(df) -> list[tuple]:
        return sorted(
            to_tuples(
                balanced_sample(df, "text", hash_texts(df, "text", label="lang"), 420)
            )
        )

    sample = collect_sample(docs_df)
    labels = [label for *_, label in sample]
    assert (
        len(set(sample)) == 420
        and labels.count("rare") == 20
        and 160 < labels.count("true") < 240
    )
    assert collect_sample(docs_df.repartition(3)) == sample


def test_lexicon_counts_match_naive_search():
    terms = ["ab", "aba*", "abab", "ababéab*", "éé", "abς"]
    lexicon = Lexicon(terms)
    rng = random.Random(7)
    matched_terms = set()
    parts = [
        *(
            part.encode()
            for part in ["ab", "AB", "É", "é", "Σ", " ", "\n", "-", "7", "_", "\u00a0"]
        ),
        b"\xc3",
    ]

    def matches(word: str, term: str) -> bool:
        return (
            word.startswith(term[:-1]) and word != term[:-1]
            if term.endswith("*")
            else word == term
        )

    for length in [*range(100), 80_000]:
        data = b"".join(rng.choices(parts, k=length))
        words = re.findall(r"[^\W\d_]+", data.decode(errors="replace").lower())
        expected = Counter(
            term for word in words for term in terms if matches(word, term)
        )
        assert lexicon.count(data) == (expected, len(words))
        matched_terms |= expected.keys()
    assert matched_terms == set(terms)
    assert Lexicon([]).count(b"two words") == ({}, 2)


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([1.5, -0.5, 0.0])
    differences = rng.normal(size=(40_000, 3))
    first_wins = rng.random(40_000) < 1 / (1 + np.exp(-differences @ weights))
    assert fit_bradley_terry(
        np.where(first_wins[:, None], differences, -differences)
    ) == pytest.approx(weights, abs=0.05)
