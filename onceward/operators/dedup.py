"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], time_column: str, tie_breaker: Column
) -> DataFrame:
    """Return the latest row per key by ``time_column``, along with the key's ``row_count``.

    Null timestamps rank last and ties go to the lowest ``tie_breaker``, so the result is
    deterministic. Partial aggregation reduces a hot key to one row per input split
    before the shuffle.
    """
    value_columns = [column for column in df.columns if column not in keys]
    latest_first = F.struct(
        F.col(time_column).isNull(),
        F.bitwise_not(F.unix_micros(time_column)),
        tie_breaker,
    )
    latest = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_columns), latest_first).alias("_winner"),
        F.count("*").alias("row_count"),
    )
    return latest.select(*keys, "_winner.*", "row_count")
