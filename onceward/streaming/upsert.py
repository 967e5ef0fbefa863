"""A keyed Parquet table maintained by streaming upserts."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from onceward.runtime.paths import SharedPath
from onceward.sources.staging import write_if_absent


class MergedTable:
    """Merges micro-batches with ``merge_fn``, an aggregation that can be reapplied to its own output.

    Rewriting the whole table for every batch would make each batch cost as much as all earlier ones combined.
    Instead, compaction follows the carries of a binary counter: every second batch is merged with the previous
    one, every fourth with the previous three, and so on. After n batches a row has been rewritten at most
    log2(n) times, and a reader merges at most that many folders. Folders are immutable, so replaying
    a batch whose folder already exists is a no-op.
    """

    def __init__(
        self,
        folder: SharedPath,
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        self._folder = folder.make_folder()
        self._schema = schema
        self._merge = merge_fn

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table. Batch IDs must be consecutive from 0, as they are within one checkpoint."""
        ids_to_compact = set(_covering_batch_ids(batch_id - 1)) - set(
            _covering_batch_ids(batch_id)
        )
        if ids_to_compact:
            df = df.unionByName(self._stored(ids_to_compact))
        if not write_if_absent(self._merge(df), self._folder, f"through-{batch_id}"):
            # An upstream stateful operator commits its state only when its output is consumed.
            df.count()

    def read(self) -> DataFrame:
        """Return the current snapshot, with one row per key."""
        active_ids = _covering_batch_ids(max(self._batches(), default=-1))
        return (
            self._stored(active_ids)
            if len(active_ids) <= 1
            else self._merge(self._stored(active_ids))
        )

    def superseded(self) -> list[SharedPath]:
        """Return the folders that new readers no longer use, for a retention job to remove."""
        batch_ids = self._batches()
        superseded_ids = set(batch_ids) - set(
            _covering_batch_ids(max(batch_ids, default=-1))
        )
        return [
            self._folder / f"through-{batch_id}" for batch_id in sorted(superseded_ids)
        ]

    def _batches(self) -> list[int]:
        return [int(name.removeprefix("through-")) for name in self._folder.names()]

    def _stored(self, batch_ids: Iterable[int]) -> DataFrame:
        paths = [str(self._folder / f"through-{batch_id}") for batch_id in batch_ids]
        return self._folder.spark.read.schema(self._schema).parquet(*paths)


def _covering_batch_ids(batch_id: int) -> list[int]:
    """Return the IDs of the batches whose folders together cover batches 0 to ``batch_id`` without overlap."""
    batch_ids, remaining = [], batch_id + 1
    while remaining:
        batch_ids.append(remaining - 1)
        remaining &= remaining - 1
    return batch_ids
