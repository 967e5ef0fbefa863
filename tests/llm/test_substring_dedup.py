"""Tests for suffix array construction and substring deduplication."""

from __future__ import annotations

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from onceward.llm import remove_repeats
from onceward.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm import brute_force


def found(cleaned_df) -> list[tuple]:
    return [
        ([tuple(span) for span in row.removed], bytes(row.kept))
        for row in cleaned_df.orderBy("doc_id").collect()
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 3), max_size=40)
    | st.lists(st.integers(1, 257), max_size=40),
    st.integers(1, 4),
)
@example([1 + bin(number).count("1") % 2 for number in range(512)], 1)
def test_suffix_array_and_lcp_match_brute_force(symbols, repetitions):
    text = [*symbols * repetitions, 0]
    suffix_array = build_suffix_array(np.array(text, np.int16))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )

    predecessors, plcp = compute_permuted_lcp(np.array(text, np.int16), suffix_array)
    for prev_start, start in zip(suffix_array, suffix_array[1:]):
        assert (predecessors[start], plcp[start]) == (
            prev_start,
            len(commonprefix([text[prev_start:], text[start:]])),
        )


@pytest.mark.parametrize("length", [1, 14, 40])
def test_remove_repeats_matches_brute_force_on_two_letter_alphabet(docs_of, length):
    rng = random.Random(length)
    fragments = ["".join(rng.choices("aé", k=rng.randint(1, 30))) for _ in range(40)]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(80)]
    assert found(
        remove_repeats(docs_of(texts), length, shard_bytes=4000)
    ) == brute_force.repeats(texts, length)


def test_remove_repeats_at_minimum_length_boundary(docs_of):
    rng = random.Random(2)
    at_min, below_min, split_text, period = (
        rng.randbytes(100).hex()[:size] for size in (200, 199, 200, 37)
    )
    texts = [
        f"<{at_min}>",
        f"[{at_min}]",
        f"<{below_min}>",
        f"[{below_min}]",
        split_text,
        split_text[:100],
        split_text[100:],
    ]
    texts += ["x" * 200, "y" * 201, (period * 7)[:237], (period.upper() * 7)[:236]]
    actual = found(remove_repeats(docs_of(texts)))
    assert [spans for spans, _ in actual] == [[(1, 201)]] * 2 + [[]] * 6 + [
        [(0, 201)],
        [(0, 237)],
        [],
    ]
    assert actual == brute_force.repeats(texts, 200)
