"""Tests for tokenization, planning sequences from length histograms, and packing pieces into sequences."""

from __future__ import annotations

import struct
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from onceward.llm.packing import assemble_sequences, pack_pieces
from onceward.llm.packing_plan import (
    PackingPattern,
    SubsetSumIndex,
    pack_best_fit,
    plan_sequences,
)
from onceward.llm.queries import default_tokenizer
from onceward.llm.tokens import TokenEncoder, token_pieces
from onceward.runtime.session import create_local_dataframe
from tests.comparing import to_tuples

# Text fragments covering every boundary in the pre-tokenizer's rules.
FRAGMENTS = [*" \n\t\r\x1c\x85\xa0\u2003\u3000.,!'<|×éŉ\u0301字😀²_7\0"]
FRAGMENTS += ["  ", "the", "Word", "'s", "'ll", "<|endoftext|>"]
LENGTHS = st.lists(st.integers(1, 24), max_size=40)
deterministic_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def expand_packing_plan(plan: list[PackingPattern]) -> list[tuple[int, ...]]:
    return [lengths for lengths, num_sequences in plan for _ in range(num_sequences)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name):
    path = default_tokenizer().with_name(name)
    tokenizer = Tokenizer.from_file(str(path))
    encoder = TokenEncoder(path.read_text("utf-8"))

    @settings(deterministic_settings, max_examples=1500)
    @given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=30).map("".join))
    def assert_same_token_ids(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == struct.pack(f"<{len(ids)}I", *ids)

    assert_same_token_ids()


@deterministic_settings
@given(st.lists(st.integers(1, 24), max_size=12), st.integers(0, 12))
def test_index_finds_the_fewest_available_pieces_for_every_gap(lengths, num_removed):
    index = SubsetSumIndex(Counter(lengths), 24)
    for length in lengths[:num_removed]:
        index.change(length, -1)
    remaining = lengths[num_removed:]
    for gap in range(25):
        min_pieces = min(
            (
                count
                for count in range(4)
                if gap in map(sum, combinations(remaining, count))
            ),
            default=None,
        )
        complement = index.complement(gap)
        assert (None if complement is None else len(complement)) == min_pieces
        assert complement is None or (
            sum(complement) == gap and Counter(complement) <= Counter(remaining)
        )


@deterministic_settings
@given(LENGTHS)
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= 24), default=None
        )
        if best_fit_load is None:
            loads.append(length)
        else:
            loads[loads.index(best_fit_load)] += length
    assert sorted(
        map(sum, expand_packing_plan(pack_best_fit(Counter(lengths), 24)))
    ) == sorted(loads)


@deterministic_settings
@given(LENGTHS)
def test_plan_uses_every_piece_once_and_is_never_worse_than_best_fit(lengths):
    sequences = expand_packing_plan(plan_sequences(Counter(lengths), 24))
    assert sorted(length for sequence in sequences for length in sequence) == sorted(
        lengths
    )
    assert all(sum(sequence) <= 24 for sequence in sequences)
    assert len(sequences) <= len(
        expand_packing_plan(pack_best_fit(Counter(lengths), 24))
    )


def test_exact_complements_outperform_best_fit_at_scale():
    scale = 10**12
    counts = {51: 6 * scale, 27: 6 * scale, 26: 6 * scale, 23: 12 * scale}
    assert plan_sequences(counts, 100) == [
        PackingPattern((51, 26, 23), 6 * scale),
        PackingPattern((27, 27, 23, 23), 3 * scale),
    ]
    assert (
        sum(pattern.sequences for pattern in pack_best_fit(counts, 100)) == 11 * scale
    )


def test_sequences_decode_to_original_documents(spark):
    texts = {
        1: "One two three. " * 9,
        2: "",
        3: None,
        4: "é😀 x",
        5: "a b c d e f g",
        6: "a b c d e f g h",
    }
    pieces_df = token_pieces(
        create_local_dataframe(spark, texts.items(), "doc_id long, text string"),
        default_tokenizer(),
        8,
    )
    packed_df = pack_pieces(pieces_df, 8)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    token_ids_by_doc = {doc_id: [] for doc_id in texts}
    for piece in sorted(packed_df.collect()):
        sequence = sequences[piece.sequence_id]
        assert (
            piece.start == len(token_ids_by_doc[piece.doc_id])
            and piece.offset in sequence.offsets
        )
        assert piece.length == 8 or piece.piece == 0
        token_ids_by_doc[piece.doc_id] += struct.unpack_from(
            f"<{piece.length}I", sequence.ids, 4 * piece.offset
        )
    tokenizer = Tokenizer.from_file(str(default_tokenizer()))
    assert {
        doc_id: (tokenizer.decode(ids[:-1]), ids[-1])
        for doc_id, ids in token_ids_by_doc.items()
    } == {doc_id: (text or "", 0) for doc_id, text in texts.items()}


def test_packs_many_duplicate_rows_with_conflicting_column_names(spark):
    duplicates_df = spark.range(3000).selectExpr(
        "CAST(NULL AS long) doc_id", "0 piece", "3 length", "'x' rank", "'x' offset"
    )
    packed_df = pack_pieces(duplicates_df, 10)
    assert packed_df.columns == [*duplicates_df.columns, "sequence_id"]
    assert sorted(to_tuples(packed_df.select("sequence_id", "offset", "rank"))) == [
        (sequence_id, offset, "x")
        for sequence_id in range(1000)
        for offset in (0, 3, 6)
    ]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_pieces(
            spark.range(1).withColumn("length", F.lit(length).cast("int")),
            10,
            key_columns=["id"],
        )
