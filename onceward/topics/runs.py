"""Redistribute a globally sorted batch to one task per topic partition without re-sorting it.

The sorted records are written to the shared folder in their existing order. A *run* is a row range in one file
with consecutive offsets in one partition. Only run metadata is shuffled: each task then reads its partition's
runs in offset order, keeping one Arrow batch in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onceward.runtime.parquet import read_parquet, write_parquet
from onceward.runtime.paths import SharedPath

_BATCH_ROWS = 4096


def write_runs(records: DataFrame, folder: SharedPath, width: int) -> DataFrame:
    """Write records to Parquet and return their run metadata, with one task per topic partition.

    The records must already be sorted by partition and offset within each task.
    """
    write_parquet(records, folder)
    indexed = read_parquet(folder, records.schema).select(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    runs = indexed.groupBy(
        "partition_no",
        "file_name",
        (F.col("log_offset") - F.col("row_index")).alias("shift"),
    ).agg(F.min("row_index").alias("first_row"), F.count("*").alias("rows"))
    sort_keys = ["partition_no", F.col("first_row") + F.col("shift")]
    return runs.repartitionById(width, "partition_no").sortWithinPartitions(*sort_keys)


def read_runs(
    folder_uri: str, run_batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the records of the runs that ``write_runs`` assigned to the current task."""
    for run in (run for batch in run_batches for run in batch.to_pylist()):
        fs, folder = FileSystem.from_uri(folder_uri)
        with pq.ParquetFile(f"{folder}/{run['file_name']}", filesystem=fs) as file:
            yield from _read_row_range(
                file, run["first_row"], run["first_row"] + run["rows"]
            )


def _read_row_range(
    file: pq.ParquetFile, start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    bounds = np.cumsum(
        [
            0,
            *(
                file.metadata.row_group(row_group).num_rows
                for row_group in range(file.num_row_groups)
            ),
        ]
    )
    for row_group in np.flatnonzero(
        (bounds[1:] > start) & (bounds[:-1] < stop)
    ).tolist():
        batch_start = int(bounds[row_group])
        for batch in file.iter_batches(_BATCH_ROWS, [row_group], use_threads=False):
            if batch_start < stop and start < batch_start + len(batch):
                yield batch[max(start - batch_start, 0) : stop - batch_start]
            batch_start += len(batch)
