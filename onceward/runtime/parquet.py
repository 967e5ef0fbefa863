"""Parquet I/O for the directories the library manages: topics, scratch tables and staged sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from onceward.runtime.paths import SharedPath
from onceward.runtime.sizing import estimate_input_bytes

# Small row groups let many tasks read a small table's few files. Large tables already have enough parallelism.
_ROW_GROUPS = 1024
_MIN_GROUP_BYTES = 4 << 20
_MAX_GROUP_BYTES = 128 << 20

# Skip dictionary encoding for these columns: Parquet would build a dictionary for each and then discard it.
_HIGH_CARDINALITY_COLUMNS = (
    "msg_value",
    "digest",
    "log_offset",
    "id",
    "routing_id",
    "row_no",
    "_position",
)

_OPTIONS = {
    # On JSON payloads, zstd level 1 is as fast as the default codec and halves the output size.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.column.statistics.enabled#msg_value": "false",
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in _HIGH_CARDINALITY_COLUMNS
    },
}


def write_parquet(
    df: DataFrame, path: SharedPath, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` as Parquet to ``path``, which must not already exist."""
    input_bytes = estimate_input_bytes(df)
    row_group_bytes = (
        _MAX_GROUP_BYTES
        if input_bytes is None
        else max(input_bytes // _ROW_GROUPS, _MIN_GROUP_BYTES)
    )
    writer = df.write.options(**_OPTIONS).option(
        "parquet.block.size", min(row_group_bytes, _MAX_GROUP_BYTES)
    )
    writer.parquet(str(path), partitionBy=list(partition_by) or None)


def read_parquet(path: SharedPath, schema: StructType | str) -> DataFrame:
    """Recursively read all non-hidden files under ``path``, without partition discovery."""
    return path.spark.read.schema(schema).parquet(str(path), recursiveFileLookup=True)
