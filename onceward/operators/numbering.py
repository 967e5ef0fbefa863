"""Row numbers and running totals within groups of any size.

A window function processes each group in one task, and a single topic partition can be a third of the
input. If a group is too large for one task, the rows are range-partitioned and sorted into evenly
sized *slices*, regardless of group boundaries. Each slice is then numbered independently and offset
by its groups' totals in the preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onceward.operators.ranges import range_bucket, with_range_bucket
from onceward.runtime.scratch import materialize
from onceward.runtime.sizing import (
    broadcast_if_small,
    largest_group_fits_task,
    slice_count,
)

SortOrder = Sequence[Column | str]

_SLICE_KEYS = ["_group", "_slice"]
# ``monotonically_increasing_id`` stores the row index within a task in its lower 33 bits.
_IDS_PER_TASK = 1 << 33


def add_row_number(
    rows: DataFrame, groups: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    """Add a zero-based bigint row number within each group."""
    strategy = (
        number_by_window if largest_group_fits_task(rows, groups) else number_by_slices
    )
    return strategy(rows, groups, order, name)


def number_by_window(
    rows: DataFrame, groups: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    """Implement ``add_row_number`` for groups known to fit in one task, using one shuffle and one sort."""
    window = Window.partitionBy(*groups).orderBy(*order)
    return rows.withColumn(name, F.row_number().over(window).cast("long") - 1)


def add_row_number_per_task(rows: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Add a row number within each task. Unlike a window, this does not buffer a second copy of the rows."""
    # Spark copies binary values for every comparison. Cast to string, the same bytes are compared in place.
    dtypes = dict(rows.dtypes)
    binary_keys = [
        key for key in order if isinstance(key, str) and dtypes.get(key) == "binary"
    ]
    sorted_rows = rows.withColumns(
        {key: F.col(key).cast("string") for key in binary_keys}
    ).sortWithinPartitions(*order)
    position = F.monotonically_increasing_id() % _IDS_PER_TASK
    return sorted_rows.withColumns(
        {key: F.col(key).cast("binary") for key in binary_keys} | {name: position}
    )


def number_by_slices(
    rows: DataFrame,
    groups: Sequence[str],
    order: SortOrder,
    name: str,
    stored_key: str | None = None,
) -> DataFrame:
    """Implement ``add_row_number`` for groups of any size, including more than 2^31 rows.

    The sorted rows are materialized in a scratch table. Rows read from a table skip this copy if ``stored_key``
    names a unique column of that table and ``order`` contains only column names. They are then sorted lazily.
    """
    if stored_key is None:
        sliced = _sort_into_slices(rows, groups, order)
        slice_stats = sliced.groupBy(*_SLICE_KEYS).agg(
            F.count("*").alias("_total"), F.min("_position").alias("_first")
        )
    else:
        sliced, slice_stats = _sort_and_count_slices(rows, groups, order, stored_key)
    offsets = slice_stats.select(
        *_SLICE_KEYS,
        (_sum_preceding_slices("_total") - F.col("_first")).alias("_shift"),
    )
    numbered = sliced.join(broadcast_if_small(materialize(offsets)), _SLICE_KEYS)
    return numbered.select(
        *rows.columns, (F.col("_position") + F.col("_shift")).alias(name)
    )


def add_running_total(
    rows: DataFrame,
    groups: Sequence[str],
    order: SortOrder,
    value_column: str,
    name: str,
) -> DataFrame:
    """Add the cumulative sum of the non-null ``value_column`` within each group, including the current row."""
    running_window = Window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    if largest_group_fits_task(rows, groups):
        return rows.withColumn(
            name, F.sum(value_column).over(running_window.partitionBy(*groups))
        )

    sliced = _sort_into_slices(rows, groups, order)
    slice_totals = sliced.groupBy(*_SLICE_KEYS).agg(F.sum(value_column).alias("_total"))
    # Only a slice's first group can start in an earlier slice, so this has at most one row per slice.
    offsets = slice_totals.select(
        *_SLICE_KEYS, _sum_preceding_slices("_total").alias("_carry")
    ).where("_carry != 0")
    return (
        sliced.withColumn(
            "_within",
            F.sum(value_column).over(running_window.partitionBy(*_SLICE_KEYS)),
        )
        .join(F.broadcast(materialize(offsets)), _SLICE_KEYS, "left")
        .select(
            *rows.columns,
            (F.col("_within") + F.coalesce("_carry", F.lit(0))).alias(name),
        )
    )


def _sort_into_slices(
    rows: DataFrame, groups: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add ``_group``, ``_slice`` and a consecutive ``_position`` within each sorted slice.

    Range boundaries are sampled, so the result is materialized before anything
    depends on them. The input split id breaks ties between identical rows: it spreads
    heavily duplicated rows over many slices and, unlike a random salt, is stable across task retries.
    """
    partitioned = _partition_by_key_range(
        rows.withColumn("_split", F.spark_partition_id()), [*groups, *order, "_split"]
    )
    numbered = add_row_number_per_task(
        partitioned.drop("_split"), [*groups, *order], "_position"
    )
    sliced = materialize(numbered.withColumn("_slice", F.spark_partition_id()))
    return sliced.withColumn("_group", _group_key(rows, groups))


def _sort_and_count_slices(
    rows: DataFrame, groups: Sequence[str], order: Sequence[str], stored_key: str
) -> tuple[DataFrame, DataFrame]:
    """Sort like ``_sort_into_slices``, but without materializing the rows.

    Also return the row count (``_total``) and first position (``_first``) per group and slice. A row's slice depends
    only on its stored values, so these can be computed before the sort. ``stored_key`` spreads heavily duplicated
    rows over many slices.
    """
    num_slices = slice_count(rows)
    group_key = _group_key(rows, groups)
    keyed = rows.withColumn(
        "_key", F.struct(*dict.fromkeys([*groups, *order, stored_key]))
    )
    bucketed = with_range_bucket(keyed, "_key", num_slices, "_slice").drop("_key")
    counts = (
        bucketed.withColumn("_group", group_key)
        .groupBy(*_SLICE_KEYS)
        .agg(F.count("*").alias("_total"))
    )
    first_position = F.sum("_total").over(
        Window.partitionBy("_slice").orderBy("_group")
    ) - F.col("_total")
    sliced = add_row_number_per_task(
        bucketed.repartitionById(num_slices, "_slice"), [*groups, *order], "_position"
    )
    return sliced.withColumn("_group", group_key), counts.withColumn(
        "_first", first_position
    )


def _partition_by_key_range(rows: DataFrame, keys: SortOrder) -> DataFrame:
    """Range-partition ``rows`` by ``keys``.

    ``repartitionByRange`` collects a few hundred keys per range on the driver, which is too much when they contain
    payloads. If the keys are column names and one is binary, the sample is kept on the executors instead.
    """
    num_slices = slice_count(rows)
    dtypes = dict(rows.dtypes)
    if not all(isinstance(key, str) for key in keys) or "binary" not in map(
        dtypes.get, keys
    ):
        return rows.repartitionByRange(num_slices, *keys)
    keyed = rows.withColumn("_key", F.struct(*dict.fromkeys(keys)))
    bucketed = keyed.withColumn("_range", range_bucket(keyed, "_key", num_slices)).drop(
        "_key"
    )
    return bucketed.repartitionById(num_slices, "_range").drop("_range")


def _group_key(rows: DataFrame, groups: Sequence[str]) -> Column:
    """Return a non-null join key. A numeric column gives a much smaller broadcast table than a struct."""
    is_single_non_nullable = len(groups) == 1 and any(
        field.name == groups[0] and not field.nullable for field in rows.schema
    )
    return F.col(groups[0]) if is_single_non_nullable else F.struct(*groups)


def _sum_preceding_slices(total_column: str) -> Column:
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(total_column).over(preceding_window), F.lit(0))
