"""Size checks for choosing between a simple plan and one that splits oversized groups.

They only affect how work is distributed across tasks. Both plans must return the same rows and perform the same
validation, which the tests enforce by running against both.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import lru_cache
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onceward.runtime.paths import SharedPath
from onceward.runtime.session import session_settings

TASK_BYTES = "spark.onceward.taskBytes"
BLOCK_ROWS = "spark.onceward.blockRows"
SORT_BYTES = "spark.onceward.sortBytes"

# A task is skewed if its row count exceeds this multiple of the mean.
SKEW_FACTOR = 2

_DEFAULT_TASK_BYTES = 64 << 20
_DEFAULT_BLOCK_ROWS = 1 << 18
_DEFAULT_SORT_BYTES = 128 << 20
_SMALL_SPLIT_BYTES = 16 << 20
_SLICE_BYTES = 32 << 20
_MAX_SLICES = 100_000
_MAX_BROADCAST_ROWS = 2 * _MAX_SLICES
_MIN_SHARED_BYTES = 512 << 10
_MAX_SHARED_BYTES = 16 << 20
_STRAGGLER_SHARE = 0.25
# Duplicate rows compress to almost nothing on disk, but use as much task memory as any other row.
_MIN_ROW_BYTES = 32
_MAX_FOOTERS = 256
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Spark reports Long.MaxValue when it has no statistics, and multiplies size estimates across joins.
_UNKNOWN_SIZE_BYTES = 1 << 62
_PLAUSIBLE_SPLIT_BYTES = 256 << 20

# Concurrent jobs may share a session, so none must save another's split size override as the value to restore.
_split_size_lock = Lock()


def max_task_bytes(spark: SparkSession) -> int:
    """Return the maximum stored size, in bytes, of a single group assigned to one task."""
    return int(spark.conf.get(TASK_BYTES, str(_DEFAULT_TASK_BYTES)))


def block_rows(spark: SparkSession) -> int:
    """Return the number of consecutive offsets per block when splitting a long sequence."""
    return int(spark.conf.get(BLOCK_ROWS, str(_DEFAULT_BLOCK_ROWS)))


def max_sort_rows(spark: SparkSession, row_bytes: int) -> int:
    """Return the maximum number of rows one task should sort, given an in-memory row size of ``row_bytes``."""
    return max(
        int(spark.conf.get(SORT_BYTES, str(_DEFAULT_SORT_BYTES))) // row_bytes, 1
    )


def estimate_input_bytes(rows: DataFrame) -> int | None:
    """Estimate the total stored size of the inputs to ``rows``, or return None if Spark has no usable statistics."""
    total_bytes = 0
    for leaf in _get_plan_leaves(rows):
        leaf_bytes = int(leaf.stats().sizeInBytes())
        max_plausible_bytes = _UNKNOWN_SIZE_BYTES
        if leaf.nodeName() == "LogicalRDD":
            max_plausible_bytes = (
                max(leaf.rdd().getNumPartitions(), 1) * _PLAUSIBLE_SPLIT_BYTES
            )
        if leaf_bytes >= max_plausible_bytes:
            return None
        total_bytes += leaf_bytes
    return total_bytes


def supports_column_pruning(rows: DataFrame) -> bool:
    """Return whether ``rows`` supports column pruning. RDD-backed inputs, including micro-batches, do not."""
    return all(leaf.nodeName() != "LogicalRDD" for leaf in _get_plan_leaves(rows))


def fits_one_task(rows: DataFrame, limit_fraction: float = 1) -> bool:
    """Return whether the entire input is small enough, in bytes and rows, that no group can overload a task."""
    input_bytes = estimate_input_bytes(rows)
    limit_bytes = max_task_bytes(rows.sparkSession)
    if input_bytes is None or input_bytes >= limit_bytes * limit_fraction:
        return False
    files = [file for file in rows.inputFiles() if file.endswith(".parquet")]
    row_counts = (_count_file_rows(rows.sparkSession, file) for file in files)
    return len(files) <= _MAX_FOOTERS and sum(row_counts) * _MIN_ROW_BYTES < limit_bytes


def is_tiny(rows: DataFrame) -> bool:
    """Return whether a single task could process the entire input without becoming a straggler."""
    return fits_one_task(rows, _STRAGGLER_SHARE)


def largest_group_fits_task(
    rows: DataFrame,
    group_cols: Sequence[str],
    max_groups: int | None = None,
    split_stragglers: bool = True,
    keys: DataFrame | None = None,
    most_rows: int | None = None,
) -> bool:
    """Return whether the largest group is small enough for one task.

    With ``split_stragglers``, a group skewed enough to cause a straggler is held to a fraction of the
    usual limit. Clear cases are decided from the input size alone. Otherwise rows are counted per group,
    which reads only the key columns (from ``keys`` if given) and uses map-side aggregation. In that case,
    a group is also too large if its row count exceeds ``most_rows``.
    """
    input_bytes = estimate_input_bytes(rows)
    limit_bytes = max_task_bytes(rows.sparkSession)
    if input_bytes is None or (max_groups and input_bytes >= limit_bytes * max_groups):
        return False
    if is_tiny(rows):
        return True
    counts_df = (
        (rows if keys is None else keys)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("_rows"))
    )
    largest_group_rows, total_rows = counts_df.agg(
        F.max("_rows"), F.sum("_rows")
    ).first()
    if total_rows is None:
        return True
    if most_rows is not None and largest_group_rows > most_rows:
        return False
    if (
        split_stragglers
        and largest_group_rows > SKEW_FACTOR * total_rows / _default_parallelism(rows)
    ):
        limit_bytes *= _STRAGGLER_SHARE
    return (
        largest_group_rows * max(input_bytes / total_rows, _MIN_ROW_BYTES) < limit_bytes
    )


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to split, to parallelize expensive per-row work."""
    if (
        rows.isStreaming
        or not _MIN_SHARED_BYTES < (estimate_input_bytes(rows) or 0) < _MAX_SHARED_BYTES
    ):
        return rows
    return rows.repartition(
        min(_default_parallelism(rows), _MAX_SHARED_BYTES // _MIN_SHARED_BYTES)
    )


def slice_count(rows: DataFrame, min_partitions: int = 1) -> int:
    """Return the shuffle partition count for sorting ``rows``: the session's setting, increased if needed."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(
            shuffle_partitions,
            min_partitions,
            _default_parallelism(rows),
            (estimate_input_bytes(rows) or 0) // _SLICE_BYTES,
        ),
        _MAX_SLICES,
    )


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table unless its row count exceeds the broadcast limit."""
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= _MAX_BROADCAST_ROWS
        else materialized_df
    )


def state_store_settings(rows: DataFrame) -> dict[str, str]:
    """Return settings for starting a streaming query whose state may grow as large as ``rows``.

    The state partition count is fixed when the checkpoint is created, and adaptive execution never
    changes it. State that may reach ``max_task_bytes`` per core is stored in RocksDB instead of on the heap.
    """
    input_bytes = estimate_input_bytes(rows)
    cores = _default_parallelism(rows)
    if input_bytes is not None and input_bytes < cores * max_task_bytes(
        rows.sparkSession
    ):
        return {"spark.sql.shuffle.partitions": str(cores)}
    return {
        "spark.sql.shuffle.partitions": str(slice_count(rows)),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Reduce the file split size within a ``with`` block, unless it is already small enough.

    A task writing to many shuffle partitions buffers its whole split uncompressed, at 10x its on-disk size or more.
    """
    with ExitStack() as stack:
        with _split_size_lock:
            if spark._jconf.filesMaxPartitionBytes() > _SMALL_SPLIT_BYTES:
                overrides = {
                    "spark.sql.files.maxPartitionBytes": str(_SMALL_SPLIT_BYTES)
                }
                stack.enter_context(session_settings(spark, overrides))
        yield


@contextmanager
def cached(rows: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block, which also gives Spark accurate size statistics.

    If the block starts with a full scan, pass ``eager=False`` to skip the extra pass that populates the cache.
    """
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        if eager:
            rows.count()
        yield rows.select("*")
    finally:
        rows.unpersist()


def _get_plan_leaves(rows: DataFrame) -> list:
    leaves = rows._jdf.queryExecution().withCachedData().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


@lru_cache(maxsize=4 * _MAX_FOOTERS)
def _count_file_rows(spark: SparkSession, uri: str) -> int:
    return SharedPath(spark, unquote(uri)).parquet_rows()


def _default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism
