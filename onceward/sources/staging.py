"""Stage tables in landing folders so that file streams see only complete files."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, TimestampType

from onceward.runtime.parquet import write_parquet
from onceward.runtime.paths import Location, SharedPath
from onceward.runtime.sizing import slice_count
from onceward.sources.readers import Source

_ORC_MAP_CONVERSIONS = {MapType: ("map_entries", "map_from_entries")}
_ORC_TIMESTAMP_CONVERSIONS = {TimestampType: ("unix_micros", "timestamp_micros")}


def append_files(
    rows: DataFrame, folder: Location, min_files: int = 2, count: int | None = None
) -> None:
    """Append ``rows`` to a Parquet folder as at least ``min_files`` files, given enough rows.

    Files are split within the existing partitions, which avoids a shuffle and preserves write
    parallelism for large tables. Pass the row ``count`` if it is known.
    """
    max_records_per_file = max(
        (rows.count() if count is None else count) // min_files, 1
    )
    rows.write.option("maxRecordsPerFile", max_records_per_file).mode("append").parquet(
        str(folder)
    )


def write_if_absent(
    rows: DataFrame, parent: SharedPath, name: str | Callable[[], str]
) -> bool:
    """Atomically write ``rows`` to the Parquet folder ``parent/name``. Return False if it already exists.

    If the name depends on the data, pass a callable, which is invoked after the rows are written.
    """
    if not callable(name) and (parent / name).exists():
        return False
    with parent.draft() as temp_path:
        write_parquet(rows, temp_path)
        return temp_path.publish_as(parent / (name() if callable(name) else name))


def prepare_for_orc(
    rows: DataFrame, exact_times: bool = False
) -> tuple[DataFrame, dict[str, str]]:
    """Return ``rows`` encoded for an ORC round trip, and the ``Source.columns`` expressions that decode them.

    Spark's ORC writer sorts map keys, which would change the payload, so maps are stored as arrays of entries.
    ORC also shifts timestamps in the last second of 1969; ``exact_times`` stores timestamps as microseconds.
    """
    conversions = _ORC_MAP_CONVERSIONS | (
        _ORC_TIMESTAMP_CONVERSIONS if exact_times else {}
    )
    encode_exprs = {}
    decode_exprs = {}
    for field in rows.schema:
        if conversion := conversions.get(type(field.dataType)):
            encode_exprs[field.name], decode_exprs[field.name] = (
                f"{func}(`{field.name}`)" for func in conversion
            )
    return (
        rows.withColumns({name: F.expr(sql) for name, sql in encode_exprs.items()}),
        decode_exprs,
    )


def write_text_files(lines_df: DataFrame, folder: Location) -> None:
    """Rebuild text files verbatim from ``file_name, line_no, raw_text`` rows, one subfolder per file."""
    keyed_df = lines_df.withColumn("file", F.sha2("file_name", 256))
    sorted_df = keyed_df.repartition(
        slice_count(lines_df), "file"
    ).sortWithinPartitions("file", "line_no")
    sorted_df.select("file", "raw_text").write.partitionBy("file").text(str(folder))


class MicroBatchFeed:
    """Feed a table to a stream one chunk (instalment) per micro-batch, as in a day-by-day backfill.

    The table is partitioned by the integer ``instalment`` in one pass without a shuffle, so a chunk may have any
    number of files. Each chunk is published with a single folder rename, after the stream has read the previous one.
    """

    def __init__(
        self,
        rows: DataFrame,
        instalment: Column,
        columns: Sequence[str],
        folder: SharedPath,
    ):
        self._held = folder / "held"
        self._landing = (folder / "landing").make_folder()
        staged_df = rows.select(*columns, instalment.alias("instalment"))
        write_parquet(staged_df, self._held, partition_by=["instalment"])

        self.instalments = sorted(
            int(name.removeprefix("instalment=")) for name in self._held.names()
        )
        self._waiting = iter(self.instalments)
        options = {"path": str(self._landing), "recursiveFileLookup": "true"}
        self.source = Source("parquet", options, schema=rows.select(*columns).schema)

    def land(self) -> int | None:
        """Move the next instalment into the source folder and return its number, or None if none remain."""
        instalment = next(self._waiting, None)
        if instalment is not None:
            (self._held / f"instalment={instalment}").publish_as(
                self._landing / f"instalment-{instalment}"
            )
        return instalment

    def file_count(self, instalment: int) -> int:
        """Return the number of files in a published instalment."""
        return len((self._landing / f"instalment-{instalment}").names())

    def arrivals(self, count: int | None = None) -> Iterator[int]:
        """Return an iterator for ``drain`` that publishes one instalment per step, up to ``count`` if given."""
        return islice(iter(self.land, None), count)

    def stream(self) -> DataFrame:
        return self.source.stream(self._held.spark)
