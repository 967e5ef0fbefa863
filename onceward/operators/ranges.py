"""Range bucketing: split a column's values into ranges with roughly equal row counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from onceward.functions.payloads import (
    MICROSECOND_TIMESTAMP_OPTIONS,
    from_payload,
    to_payload,
)

_SAMPLES_PER_RANGE = 32


def range_bucket(
    df: DataFrame,
    column: str,
    num_buckets: int,
    min_rows: int = 1,
    row_count: int | None = None,
) -> Column:
    """Return an expression for each row's range bucket, from 0 to at most ``num_buckets - 1``.

    Fewer buckets are used if each would have fewer than ``min_rows`` rows. Equal values share a bucket,
    bucket numbers are monotonic in the value, and nulls go to bucket 0. Pass ``row_count`` if it is known.

    ``repartitionByRange`` resamples its boundaries for every job. These are sampled once and embedded in
    the expression, so bucket counts computed from this column alone remain valid in later jobs.
    """
    boundaries = _sample_range_boundaries(df, column, num_buckets, min_rows, row_count)
    if not boundaries:
        return F.lit(0)
    boundary_array = _array_literal(boundaries, df.schema[column].dataType)

    def search_step(bucket: Column, stride: Column) -> Column:
        at_or_above_boundary = F.get(boundary_array, bucket + stride - 1) <= F.col(
            column
        )
        return F.when(at_or_above_boundary, bucket + stride).otherwise(bucket)

    # Make the result non-nullable, or a join on it would repeat the search for its null check.
    return F.coalesce(
        F.aggregate(F.lit(_binary_search_strides(boundaries)), F.lit(0), search_step),
        F.lit(0),
    )


def with_range_bucket(
    df: DataFrame, column: str, num_buckets: int, output_col: str
) -> DataFrame:
    """Add each row's ``range_bucket`` as ``output_col``.

    Spark evaluates a single-expression search in interpreted mode, which is slow on structs. Here each step is a
    separate projection, so it benefits from code generation.
    """
    boundaries = _sample_range_boundaries(df, column, num_buckets)
    bucket = F.col(output_col)
    bucketed = df.withColumn(output_col, F.lit(0))
    for stride in _binary_search_strides(boundaries):
        # Each step bisects the current ranges using only their midpoints, so each boundary appears in the plan once.
        midpoints = _array_literal(
            boundaries[stride - 1 :: 2 * stride], df.schema[column].dataType
        )
        upper_half_bit = F.when(F.get(midpoints, bucket) <= F.col(column), 1).otherwise(
            0
        )
        bucketed = bucketed.withColumn(output_col, 2 * bucket + upper_half_bit)
    return bucketed


def _sample_range_boundaries(
    df: DataFrame,
    column: str,
    num_buckets: int,
    min_rows: int = 1,
    row_count: int | None = None,
) -> list[str]:
    """Return the sampled lower bound of every bucket except the first, in ascending order."""
    if row_count is None:
        row_count = df.count() if num_buckets > 1 else 0
    num_buckets = min(num_buckets, row_count // min_rows)
    if num_buckets <= 1:
        return []
    # The sample size depends only on the number of buckets.
    sample = df.select(column).sample(
        fraction=min(num_buckets * _SAMPLES_PER_RANGE / row_count, 1.0), seed=0
    )
    return _select_quantile_boundaries(sample, column, num_buckets)


def _select_quantile_boundaries(
    sample: DataFrame, column: str, num_buckets: int
) -> list[str]:
    """Return the quantile boundaries of ``sample`` as JSON strings.

    Values may be large, so the sample uses a sort that can spill to disk, and only the boundaries are collected.
    """
    bucketed = sample.where(F.col(column).isNotNull()).withColumn(
        "_part", F.ntile(num_buckets).over(Window.orderBy(column))
    )
    # The JSON writer does not accept scalars, so wrap each value in a single-element array.
    boundaries = (
        bucketed.where("_part > 1")
        .groupBy("_part")
        .agg(to_payload(F.array(F.min(column)), MICROSECOND_TIMESTAMP_OPTIONS))
    )
    return [json_array[1:-1] for _, json_array in sorted(boundaries.collect())]


def _array_literal(json_values: list[str], data_type: DataType) -> Column:
    """Build an array of any element type from JSON values. Catalyst constant-folds it to a literal."""
    return from_payload(
        F.lit(f"[{','.join(json_values)}]"),
        ArrayType(data_type),
        MICROSECOND_TIMESTAMP_OPTIONS,
    )


def _binary_search_strides(boundaries: list[str]) -> list[int]:
    """Return the strides for a binary search over ``boundaries``, in descending order."""
    return [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]
