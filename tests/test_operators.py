"""Tests the generic operators against brute-force results, using both the small-input and large-input plans."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, datetime
from itertools import accumulate, combinations, groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from onceward.operators.dedup import get_latest_per_key
from onceward.operators.joins import find_overlapping_pairs
from onceward.operators.numbering import (
    number_by_slices,
    add_row_number_per_task,
    add_row_number,
    add_running_total,
)
from onceward.operators.packing import pack_by_bytes
from onceward.operators.ranges import range_bucket, with_range_bucket
from onceward.operators.sequences import (
    as_of_join,
    find_consecutive_runs,
    explode_range,
    find_gaps,
    with_previous_value,
)
from onceward.runtime.session import create_local_dataframe
from tests.comparing import physical_plan, to_tuples

# Dense and sparse ranges that cross block and word boundaries, start below 0 and exceed 2^32.
SEQUENCES = {
    "long": sorted(
        {*range(-70, 200), *range(2**40, 2**40 + 40)}
        - {*Random(3).sample(range(60, 200), 25)}
    ),
    "edges": [0, 15, 16, 63, 64, 127, 129],
    "": [5],
}


@pytest.fixture
def positions(spark):
    rows = [
        (key, pos, pos % 5) for key, sequence in SEQUENCES.items() for pos in sequence
    ]
    return create_local_dataframe(
        spark, Random(0).sample(rows, len(rows)), "key string, at long, weight long"
    )


def test_add_row_number(positions, any_size):
    numbered_df = add_row_number(positions, ["key"], [F.desc("at")], "place").select(
        "key", "at", "place"
    )
    expected = [
        (key, pos, rank)
        for key, sequence in SEQUENCES.items()
        for rank, pos in enumerate(sequence[::-1])
    ]
    assert sorted(to_tuples(numbered_df)) == sorted(expected)


def test_add_row_number_handles_duplicates_and_null_keys(spark, any_size):
    duplicates_df = spark.range(0, 90, 1, 6).selectExpr(
        "nullif(id % 2, 0) AS key", "'same' AS value"
    )
    numbered_df = add_row_number(duplicates_df, ["key"], ["value"], "place").select(
        "key", "place"
    )
    assert Counter(to_tuples(numbered_df)) == Counter(
        (key, rank) for key in (None, 1) for rank in range(45)
    )


def test_add_row_number_orders_by_binary_payload(spark, any_size):
    payloads = [None, b"", b"\x00", b"a", b"a\x00", b"ab", b"\x7f", b"\x80", b"\xff"]
    expected = [
        (key, payloads[rank // 3], rank)
        for key in (None, "", "é")
        for rank in range(3 * len(payloads))
    ]
    df = create_local_dataframe(
        spark,
        [row[:2] for row in Random(0).sample(expected, len(expected))],
        "key string, payload binary",
    )
    assert Counter(
        to_tuples(add_row_number(df, ["key"], ["payload"], "place"))
    ) == Counter(expected)


@pytest.mark.parametrize("keys", [(None, "", "é"), ()], ids=["odd", "none"])
def test_number_by_slices_with_stored_key_handles_duplicates_and_nulls(spark, keys):
    payloads = [None, b"", b"\x00", b"a", b"\x80", b"\xff"]
    expected = [
        (key, payloads[rank // 5], rank)
        for key in keys
        for rank in range(5 * len(payloads))
    ]
    shuffled_rows = [
        (*row[:2], row_no)
        for row_no, row in enumerate(Random(0).sample(expected, len(expected)))
    ]
    df = create_local_dataframe(
        spark, shuffled_rows, "key string, payload binary, row_no long"
    )
    numbered_df = number_by_slices(
        df, ["key"], ["payload"], "place", stored_key="row_no"
    )
    assert Counter(to_tuples(numbered_df.drop("row_no"))) == Counter(expected)


def test_payloads_are_sorted_as_strings_in_byte_order(spark):
    # Synthetic payloads, some of which are not valid UTF-8.
    payloads = [
        None,
        *sorted(
            [
                b"",
                b"a",
                b"a ",
                b"A",
                b"\xc3",
                b"\xff\x00",
                "\uffff".encode(),
                "😀".encode(),
            ]
        ),
    ]
    df = create_local_dataframe(
        spark, [(payload,) for payload in payloads[::-1]], "payload binary"
    ).repartition(1)
    numbered_df = add_row_number_per_task(df, ["payload"], "place")
    assert "as string" in physical_plan(numbered_df).partition("Sort")[2]
    assert to_tuples(numbered_df) == [
        (payload, rank) for rank, payload in enumerate(payloads)
    ]


def test_add_running_total(positions, any_size):
    totals_df = add_running_total(positions, ["key"], ["at"], "weight", "total").select(
        "key", "at", "total"
    )
    expected = [
        (key, pos, total)
        for key, sequence in SEQUENCES.items()
        for pos, total in zip(
            sequence, accumulate(pos % 5 for pos in sequence), strict=True
        )
    ]
    assert sorted(to_tuples(totals_df)) == sorted(expected)


def test_as_of_join(spark, positions, any_size):
    right_rows = [
        ("long", -3, 1),
        ("long", 16, 2),
        ("long", 16, 9),
        ("long", 10_000, 4),
        ("", 6, 5),
        ("absent", 0, 6),
    ]
    joined_df = as_of_join(
        positions,
        create_local_dataframe(spark, right_rows, "key string, at long, name int"),
        ["key"],
        "at",
        "mark",
    )
    expected = {
        (
            key,
            pos,
            max(
                (row for row in right_rows if row[0] == key and row[1] <= pos),
                default=[None],
            )[-1],
        )
        for key, sequence in SEQUENCES.items()
        for pos in sequence
    }
    assert Counter(to_tuples(joined_df.select("key", "at", "mark.name"))) == Counter(
        expected
    )


def test_with_previous_value_skips_nulls_and_empty_blocks(positions, any_size):
    sparse_col = F.when(F.col("at") % 63 == 0, F.col("at"))
    result_df = with_previous_value(
        positions, ["key"], "at", sparse_col, "previous"
    ).select("key", "at", "previous")
    expected = {
        (
            key,
            pos,
            max(
                (
                    prev_pos
                    for prev_pos in sequence
                    if prev_pos < pos and prev_pos % 63 == 0
                ),
                default=None,
            ),
        )
        for key, sequence in SEQUENCES.items()
        for pos in sequence
    }
    assert Counter(to_tuples(result_df)) == Counter(expected)


def test_find_consecutive_runs(positions, any_size):
    expected = []
    for key, sequence in SEQUENCES.items():
        for _, group in groupby(enumerate(sequence), lambda pair: pair[1] - pair[0]):
            run = [pos for _, pos in group]
            expected.append((key, run[0], run[-1], sum(pos % 5 for pos in run)))
    assert sorted(
        to_tuples(find_consecutive_runs(positions, ["key"], "at", ["weight"]))
    ) == sorted(expected)


def test_find_gaps(positions, any_size):
    adjacent_pairs = [
        (key, *pair)
        for key, sequence in SEQUENCES.items()
        for pair in pairwise(sequence)
    ]
    expected = [
        (key, low + 1, high - 1) for key, low, high in adjacent_pairs if high > low + 1
    ]
    assert sorted(to_tuples(find_gaps(positions, ["key"], "at"))) == sorted(expected)


def test_explode_range(spark, any_size):
    intervals = [(1, 50), (3, 3), (4, 3), (-20, -4)]
    exploded_df = explode_range(
        create_local_dataframe(spark, intervals, "low int, high int"),
        F.col("low"),
        F.col("high"),
        "at",
    )
    assert sorted(to_tuples(exploded_df)) == sorted(
        (low, high, pos) for low, high in intervals for pos in range(low, high + 1)
    )


def test_find_overlapping_pairs(spark, any_size):
    rng = Random(5)
    starts = [rng.randrange(40) for _ in range(70)]
    intervals = [
        (n % 3 // 2, n, start, start + rng.choice([-1, 0, 1, 5, 40]))
        for n, start in enumerate(starts)
    ]
    df = create_local_dataframe(
        spark, [*intervals, (0, 99, 0, None)], "key int, name int, start int, end int"
    )
    intersections = [
        (a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
        for a, b in combinations(intervals, 2)
        if a[0] == b[0]
    ]

    pairs = to_tuples(find_overlapping_pairs(df, ["key"], "name", "start", "end"))
    assert sorted((*sorted(pair[1:3]), *pair[3:]) for pair in pairs) == [
        row for row in intersections if row[2] < row[3]
    ]


@pytest.mark.parametrize("limit", [1, 20, 500, 10_000])
def test_pack_by_bytes(spark, any_size, limit):
    rng = Random(limit)
    sizes_by_partition = {
        0: rng.choices([0, 1, 10, 20, 21, 600], [1, 9, 9, 2, 2, 1], k=150),
        1: [10] * 64,
        5: [30],
    }
    expected = []
    for partition, sizes in sizes_by_partition.items():
        groups = []
        for offset, size in enumerate(sizes):
            if not groups or sum(groups[-1][1]) + size > limit:
                groups.append((offset, []))
            groups[-1][1].append(size)
        expected += [
            (partition, n, first_offset, len(group), sum(group))
            for n, (first_offset, group) in enumerate(groups)
        ]

    messages = [
        (partition, *message)
        for partition, sizes in sizes_by_partition.items()
        for message in enumerate(sizes)
    ]
    df = create_local_dataframe(
        spark, messages, "partition_no int, log_offset long, payload_bytes int"
    )
    assert sorted(to_tuples(pack_by_bytes(df, limit))) == expected


def test_range_buckets_are_balanced_and_ordered(spark):
    df = spark.range(40_000).selectExpr("nullif(id * id, 4) AS value")
    grouped = df.groupBy(range_bucket(df, "value", 21))
    bucket_stats = sorted(
        to_tuples(
            grouped.agg(F.min("value"), F.max("value"), F.count("*"), F.count("value"))
        )
    )

    assert [row[0] for row in bucket_stats] == list(range(21))
    assert all(lower[2] < higher[1] for lower, higher in pairwise(bucket_stats))
    assert max(row[3] for row in bucket_stats) < 2 * 40_000 / 21
    assert bucket_stats[0][3] - bucket_stats[0][4] == 1


@pytest.mark.parametrize("ranges", [1, 2, 21, 5000])
def test_codegen_bucket_search_matches_range_bucket(spark, ranges):
    df = spark.range(20_000).selectExpr("nullif(id * id % 9973, 4) AS value")
    bucketed_df = with_range_bucket(df, "value", ranges, "number")
    assert "lambdafunction" not in physical_plan(bucketed_df)
    comparison_df = bucketed_df.select("number", range_bucket(df, "value", ranges))
    assert all(actual == expected for actual, expected in to_tuples(comparison_df))


def test_get_latest_per_key_takes_all_columns_from_same_row(spark):
    early = datetime(1960, 1, 1, tzinfo=UTC)
    late = datetime(1960, 1, 1, microsecond=1, tzinfo=UTC)
    rows = [
        (1, early, "a", "x"),
        (1, late, "c", "y"),
        (1, late, "b", None),
        (1, None, "", "z"),
        (2, None, "d", None),
    ]
    df = create_local_dataframe(
        spark, rows, "id int, time timestamp, name string, note string"
    )
    latest_df = get_latest_per_key(df, ["id"], "time", F.col("name")).drop("time")
    assert sorted(to_tuples(latest_df)) == [(1, "b", None, 4), (2, "d", None, 1)]
