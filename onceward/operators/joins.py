"""Joins that stay parallel when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onceward.operators.numbering import add_running_total
from onceward.operators.sequences import explode_range
from onceward.runtime.scratch import materialize, materialize_if_needed
from onceward.runtime.sizing import fits_one_task


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate that has one row per key.

    Spark cannot estimate an aggregate's size in advance, and does not split a skewed join that reads
    directly from one. Once materialized, ``lookup_df`` is broadcast if its actual size is under the
    session's threshold; otherwise both sides are shuffled and AQE splits the skewed partitions.
    """
    if not (fits_one_task(df) and fits_one_task(lookup_df)):
        lookup_df = materialize(lookup_df)
    return df.join(lookup_df, list(keys), how)


def find_overlapping_pairs(
    intervals: DataFrame,
    keys: Sequence[str],
    id_column: str,
    start_column: str,
    end_column: str,
) -> DataFrame:
    """Return overlapping half-open intervals with equal keys as ``earlier, later, shared_from, shared_until``.

    The cost scales with the output size rather than quadratically with group size. With intervals ranked
    by start, each one pairs with exactly the following ranks up to the last that starts before it ends.
    """
    endpoints = F.array(
        F.struct(F.col(start_column).alias("at"), F.lit(1).alias("opens")),
        F.struct(F.col(end_column).alias("at"), F.lit(0).alias("opens")),
    )
    events = intervals.where(F.col(start_column) < F.col(end_column)).select(
        *keys, id_column, F.inline(endpoints)
    )
    ranked = materialize_if_needed(
        add_running_total(events, keys, ["at", "opens", id_column], "opens", "started")
        .groupBy(*keys, id_column)
        .agg(
            F.min("at").alias("shared_from"),
            F.max("at").alias("until"),
            F.min("started").alias("rank"),
            F.max("started").alias("last_partner"),
        )
    )
    earlier = explode_range(
        ranked, F.col("rank") + 1, F.col("last_partner"), "partner"
    ).select(
        *keys,
        "partner",
        F.col(id_column).alias("earlier"),
        F.col("until").alias("earlier_until"),
    )
    later = ranked.withColumnsRenamed({"rank": "partner", id_column: "later"})
    return earlier.join(later, [*keys, "partner"]).select(
        *keys,
        "earlier",
        "later",
        "shared_from",
        F.least("earlier_until", "until").alias("shared_until"),
    )
