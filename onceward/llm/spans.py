"""Column expressions over arrays of spans: structs with a ``start`` and an exclusive ``end``.

All run in near-linear time in the array length, so a text may have any number of spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def spans_or_empty(spans: Column) -> Column:
    """Return ``spans``, or an empty array if it is null."""
    return F.coalesce(spans, F.array().cast(SPANS_SCHEMA))


def index_range(count: Column) -> Column:
    """Return the indices from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_sums(values: Column) -> Column:
    """Return inclusive prefix sums. The scan doubles its stride each pass, because appending would copy the array."""

    def scan_step(sums: Column, power: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return bind_once(
        values,
        lambda bound: F.aggregate(
            index_range(F.ceil(F.log2(F.size(bound))).cast("int")), bound, scan_step
        ),
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted. The input may be in any order."""

    def merge_sorted(bounds: Column) -> Column:
        starts, ends = bounds["start"], bounds["end"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (F.get(starts, i + 1) > end)
        )
        return F.zip_with(merged_starts, merged_ends, span)

    return bind_once(
        span(F.sort_array(spans["start"]), F.sort_array(spans["end"])), merge_sorted
    )


def between(spans: Column, total_length: Column) -> Column:
    """Return the possibly empty gaps before, between and after ``spans``, which must come from ``merge_spans``."""
    return F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], total_length),
        span,
    )


def replace_spans(data: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each byte span of the binary ``data`` with ``replacement``. ``spans`` must come from ``merge_spans``."""

    def join_gaps(bound: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            return F.substring(bound, gap["start"] + 1, gap["end"] - gap["start"]).cast(
                "string"
            )

        return F.array_join(
            F.transform(between(spans, F.octet_length(bound)), extract_gap), replacement
        ).cast("binary")

    return bind_once(data, join_gaps)
