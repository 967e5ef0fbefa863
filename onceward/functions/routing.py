"""Column expressions for hash partitioning by id and per-partition offset lookups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Offsets = Mapping[int, int]


def partition_for_id(id_col: Column | str, width: Column | int) -> Column:
    """Return an id's partition: its Murmur3 hash modulo ``width``, always non-negative.

    The id is never cast, since 1 hashes differently as an int, a bigint and a string.
    """
    return F.pmod(F.hash(id_col), width).cast("int")


def lookup_partition_offset(offsets: Offsets) -> Column:
    """Look up each row's ``partition_no`` in ``offsets``, returning null if it is missing."""
    offset_literals = (
        (
            f"{int(offsets[partition_no])}L"
            if partition_no in offsets
            else "CAST(NULL AS BIGINT)"
        )
        for partition_no in range(max(offsets, default=0) + 1)
    )
    return F.get(F.expr(f"array({', '.join(offset_literals)})"), F.col("partition_no"))


def in_offset_range(start_offsets: Offsets, end_offsets: Offsets) -> Column:
    """Return whether ``log_offset`` is within its partition's ``[start, end)`` range."""
    offset = F.col("log_offset")
    return (offset >= lookup_partition_offset(start_offsets)) & (
        offset < lookup_partition_offset(end_offsets)
    )


def base_offset(bases: Offsets) -> Column:
    """Return the base offset of each row's partition, failing the job if it is missing."""
    error_message = F.concat(
        F.lit("no base offset for partition "), F.col("partition_no").cast("string")
    )
    return F.coalesce(lookup_partition_offset(bases), F.raise_error(error_message))
