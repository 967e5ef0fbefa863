"""Operators for long integer-indexed sequences, such as a partition's offsets.

A sequence is split into *blocks* of consecutive positions. Window functions run within blocks, and only
one summary row per block is ever sorted across a whole sequence. Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from onceward.functions.times import floor_div
from onceward.runtime.scratch import materialize
from onceward.runtime.sizing import block_rows, fits_one_task, slice_count

_WORD_BITS = 64


def block_number(df: DataFrame, position_col: str) -> Column:
    """Return the block number for each row's position."""
    return floor_div(F.col(position_col), block_rows(df.sparkSession))


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    position_col: str,
    output_col: str,
) -> DataFrame:
    """Join each ``left`` row to the nearest ``right`` row at or before its position, as the struct ``output_col``.

    ``right`` has the join keys, the position and any value columns. Ties on position are resolved by
    taking the greatest values. The struct is null if no ``right`` row is at or before the position.
    """
    value_cols = [
        column for column in right.columns if column not in (*keys, position_col)
    ]
    right = right.select(
        *keys, position_col, F.struct(position_col, *value_cols).alias(output_col)
    )
    partition_cols: list[Column | str] = list(keys)

    if not (fits_one_task(left) and fits_one_task(right)):
        right = materialize(
            right.groupBy(*keys, position_col).agg(F.max(output_col).alias(output_col))
        )
        partition_cols.append(block_number(left, position_col))
        block_summaries = (
            left.select(*keys, position_col)
            .unionByName(right, allowMissingColumns=True)
            .groupBy(*partition_cols)
            .agg(
                F.min(position_col).alias(position_col),
                F.max(output_col).alias(output_col),
            )
        )
        carried_forward = F.max(output_col).over(
            _preceding_rows_window(keys, position_col)
        )
        right = right.unionByName(
            block_summaries.select(
                *keys, position_col, carried_forward.alias(output_col)
            )
        )

    right_first_window = Window.partitionBy(*partition_cols).orderBy(
        position_col, F.col("_is_row").asc_nulls_first()
    )
    running_window = right_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        left.withColumn("_is_row", F.lit(True))
        .unionByName(right, allowMissingColumns=True)
        .withColumn(output_col, F.max(output_col).over(running_window))
        .where("_is_row")
        .drop("_is_row")
    )


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the last non-null ``value`` before each row. Positions must be unique within a sequence."""
    if fits_one_task(df):
        return df.withColumn(
            output_col,
            F.last(value, ignorenulls=True).over(
                _preceding_rows_window(keys, position_col)
            ),
        )

    block_keys = [*keys, "_block"]
    with_blocks = materialize(df).withColumn("_block", block_number(df, position_col))
    last_in_block = F.max_by(value, F.when(value.isNotNull(), F.col(position_col)))
    carried_forward = (
        with_blocks.groupBy(*block_keys)
        .agg(last_in_block.alias("_last"))
        .select(
            *block_keys,
            F.last("_last", ignorenulls=True)
            .over(_preceding_rows_window(keys, "_block"))
            .alias("_far"),
        )
    )
    return (
        with_blocks.withColumn(
            "_near",
            F.last(value, ignorenulls=True).over(
                _preceding_rows_window(block_keys, position_col)
            ),
        )
        .join(carried_forward, block_keys)
        .select(*df.columns, F.coalesce("_near", "_far").alias(output_col))
    )


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], position_col: str, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``first``, ``last`` and the sums of ``sum_cols`` for each maximal run of consecutive positions."""
    spans = df.select(
        *keys,
        F.col(position_col).alias("first"),
        F.col(position_col).alias("last"),
        *sum_cols,
    )
    if fits_one_task(df):
        return _merge_adjacent_spans(spans, keys, sum_cols)

    block_size = block_rows(df.sparkSession)
    block_keys = [*keys, "_block"]
    runs = _merge_adjacent_spans(
        spans.withColumn("_block", block_number(df, "first")), block_keys, sum_cols
    )
    # At most two runs per block touch a block boundary; only those need merging across blocks.
    is_interior = (F.pmod("first", block_size) > 0) & (
        F.pmod("last", block_size) < block_size - 1
    )
    runs = runs.withColumn("_block", F.when(is_interior, F.col("_block")))
    return _merge_adjacent_spans(runs, block_keys, sum_cols).drop("_block")


def find_gaps(df: DataFrame, keys: Sequence[str], position_col: str) -> DataFrame:
    """Return one row per gap in a sequence, with its ``first`` and ``last`` missing positions.

    Positions are packed into 64-bit masks before the shuffle, and full masks are never unpacked.
    """
    bit_index = F.pmod(position_col, _WORD_BITS).cast("int")
    bitmaps = df.groupBy(
        *keys, floor_div(F.col(position_col), _WORD_BITS).alias("word")
    ).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)).alias(
            "mask"
        ),
        F.min(position_col).alias("lowest"),
        F.max(position_col).alias("highest"),
    )
    bitmaps = with_previous_value(bitmaps, keys, "word", F.col("highest"), "before")

    has_gaps = F.col("highest") - F.col("lowest") >= F.bit_count("mask")
    unpacked = F.filter(
        F.sequence("lowest", "highest"),
        lambda position: F.bit_get("mask", F.pmod(position, _WORD_BITS).cast("int"))
        == 1,
    )
    bitmaps = bitmaps.withColumn(
        "present", F.when(has_gaps, unpacked).otherwise(F.array("lowest"))
    )
    adjacent_pairs = F.arrays_zip(
        F.concat(F.array("before"), "present").alias("below"), "present"
    )
    return (
        bitmaps.select(*keys, F.inline(adjacent_pairs))
        .where(F.col("present") - 1 > F.col("below"))
        .select(
            *keys,
            (F.col("below") + 1).alias("first"),
            (F.col("present") - 1).alias("last"),
        )
    )


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last``, splitting long ranges into chunks."""
    block_size = block_rows(df.sparkSession)
    chunk_starts = F.sequence(
        first.cast("long"), last.cast("long"), F.lit(block_size).cast("long")
    )
    chunks = df.where(first <= last).withColumn("_start", F.explode(chunk_starts))
    if not fits_one_task(df):
        chunks = chunks.repartition(slice_count(df))
    chunk_values = F.sequence(
        "_start", F.least(F.col("_start") + (block_size - 1), last)
    )
    return chunks.withColumn(output_col, F.explode(chunk_values)).drop("_start")


def _preceding_rows_window(
    partition_cols: Sequence[str], position_col: str
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _merge_adjacent_spans(
    spans: DataFrame, partition_cols: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Merge adjacent spans by grouping on the number of missing positions before them (gaps and islands)."""
    preceding_length = F.sum(F.col("last") - F.col("first") + 1).over(
        _preceding_rows_window(partition_cols, "first")
    )
    return (
        spans.withColumn(
            "_absent", F.col("first") - F.coalesce(preceding_length, F.lit(0))
        )
        .groupBy(*partition_cols, "_absent")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *(F.sum(column).alias(column) for column in sum_cols),
        )
        .drop("_absent")
    )
