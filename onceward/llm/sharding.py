"""Partition a corpus into shards of near-equal byte size via fixed virtual slots, using only Spark SQL functions.

Each record's text hashes to one of thousands of *slots*, and a small, versioned map assigns each slot to a
shard. Rebalancing updates the map, so only records in reassigned slots move to a different shard.
"""

from __future__ import annotations

import heapq
import json
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onceward.llm.rows import (
    nest_input_columns,
    unnest_input_columns,
    row_key,
    text_or_empty,
)
from onceward.operators.numbering import number_by_slices
from onceward.runtime.paths import Location, SharedPath
from onceward.runtime.scratch import materialize


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map. ``spread`` lists hot keys: hashes of texts whose copies exceed a shard."""

    version: int
    shards: int
    shard_of_slot: list[int]
    slot_bytes: list[int]
    spread: list[int]

    def shard_bytes(self) -> list[int]:
        loads = [0] * self.shards
        for shard, size in zip(self.shard_of_slot, self.slot_bytes):
            loads[shard] += size
        return loads

    def moves_since(self, previous: SlotMap) -> dict[int, tuple[int, int]]:
        """Return ``{slot: (old_shard, new_shard)}`` for the slots reassigned since ``previous``."""
        pairs = enumerate(zip(previous.shard_of_slot, self.shard_of_slot, strict=True))
        return {slot: (old, new) for slot, (old, new) in pairs if old != new}


class SlotMaps:
    """A store of a corpus's slot maps, with one immutable JSON file per version in a shared folder."""

    def __init__(self, spark: SparkSession, folder: Location, slots: int = 4096):
        self._folder = SharedPath(spark, folder).make_folder()
        self._slots = slots

    def versions(self) -> list[int]:
        stems = (name.removesuffix(".json") for name in self._folder.names())
        return sorted(int(stem) for stem in stems if stem.isdecimal())

    def load(self, version: int) -> SlotMap:
        return SlotMap(**json.loads((self._folder / f"{version}.json").read_text()))

    def rebalance(
        self,
        docs: DataFrame,
        shards: int,
        *,
        tolerance: float = 0.005,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> SlotMap:
        """Sum the bytes of ``docs`` per slot and save the next map version for the given number of shards.

        The first version fixes the slot count and assigns slots, largest first, to the least-loaded shard. Later
        versions move slots only to drain removed shards and to bring the gap between the largest and smallest
        shards within ``tolerance`` times the mean shard size. Ties go to the lower index.

        Identical texts share a slot. Only if their total size exceeds a shard are they salted by id across all slots.
        """
        versions = self.versions()
        previous = self.load(versions[-1]) if versions else None
        num_slots = len(previous.shard_of_slot) if previous else self._slots
        if not 1 <= shards <= num_slots:
            raise ValueError(
                f"shards must be from 1 to the number of slots, {num_slots}"
            )
        slot_bytes, hot_keys = _compute_slot_sizes(
            _records(docs, id_column, text_column).drop("doc"), num_slots, shards
        )
        assignments = _rebalance_slots(
            slot_bytes,
            previous.shard_of_slot if previous else [shards] * num_slots,
            shards,
            tolerance,
        )
        slot_map = SlotMap(
            previous.version + 1 if previous else 1,
            shards,
            assignments,
            slot_bytes,
            hot_keys,
        )
        with self._folder.draft() as temp_file:
            temp_file.write_text(json.dumps(asdict(slot_map)))
            if not temp_file.publish_as(self._folder / f"{slot_map.version}.json"):
                raise FileExistsError(
                    f"someone else has just stored version {slot_map.version} in {self._folder}"
                )
        return slot_map


def assign_shards(
    docs: DataFrame,
    slot_map: SlotMap,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``size``, ``virtual_slot`` and ``shard`` to every row, without a shuffle.

    ``size`` is the text's UTF-8 byte length plus 1, so null or empty text has size 1. Texts are never split.
    Ids may be null or duplicated; rows with the same id and text always share a shard. Empty input gives empty
    output. Other columns pass through, unless they share a name with an output column.
    """
    records_df = _records(docs, id_column, text_column)
    slotted_df = records_df.withColumn(
        "slot", _assign_slot(len(slot_map.shard_of_slot), slot_map.spread)
    )
    shard = F.from_json(F.lit(json.dumps(slot_map.shard_of_slot)), "array<int>")[
        F.col("slot")
    ]
    return unnest_input_columns(
        slotted_df, size=F.col("size"), virtual_slot=F.col("slot"), shard=shard
    )


def with_positions(
    assigned_df: DataFrame, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``position``: a gapless, zero-based row number per shard, ordered by virtual slot and then ``order_by``.

    The sort is distributed across the cluster regardless of the shard count. Tied rows get consecutive positions.
    """
    nested_df = materialize(nest_input_columns(assigned_df, shard=F.col("shard")))
    sort_keys = [F.col("doc").getField(name) for name in ("virtual_slot", *order_by)]
    return unnest_input_columns(
        number_by_slices(nested_df, ["shard"], sort_keys, "position"),
        position=F.col("position"),
    )


def write_shards(assigned_df: DataFrame, folder: Location) -> None:
    """Write ``assign_shards`` output to a new folder as evenly sized files, partitioned by shard and sorted by slot."""
    rebalanced_df = assigned_df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "virtual_slot"
    )
    rebalanced_df.write.partitionBy("shard").parquet(str(folder))


def _records(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    size = F.octet_length(text_or_empty(text_column)).cast("long") + 1
    return nest_input_columns(docs, size=size, **row_key(id_column, text_column))


def _assign_slot(num_slots: int, hot_keys: Sequence[int]) -> Column:
    text_hash = F.col("text_hash")
    key = F.when(text_hash.isin(*hot_keys), F.xxhash64("id_hash", text_hash)).otherwise(
        text_hash
    )
    return F.pmod(key, F.lit(num_slots)).cast("int")


def _compute_slot_sizes(
    records_df: DataFrame, num_slots: int, num_shards: int
) -> tuple[list[int], list[int]]:
    """Return the bytes per slot and the text hashes to salt, of which there are fewer than ``num_shards``."""

    def sum_slot_bytes(hot_keys: Sequence[int]) -> list[int]:
        bytes_by_slot = dict(
            records_df.groupBy(_assign_slot(num_slots, hot_keys))
            .agg(F.sum("size"))
            .collect()
        )
        return [bytes_by_slot.get(slot, 0) for slot in range(num_slots)]

    slot_bytes = sum_slot_bytes([])
    target_bytes = sum(slot_bytes) / num_shards
    oversized_slots = [
        slot for slot, size in enumerate(slot_bytes) if size > target_bytes
    ]
    if not oversized_slots:
        return slot_bytes, []
    sizes_df = (
        records_df.where(_assign_slot(num_slots, []).isin(oversized_slots))
        .groupBy("text_hash")
        .agg(F.sum("size").alias("bytes"))
    )
    hot_keys = sorted(
        row.text_hash for row in sizes_df.where(F.col("bytes") > target_bytes).collect()
    )
    return sum_slot_bytes(hot_keys), hot_keys


def _rebalance_slots(
    slot_bytes: Sequence[int],
    previous: Sequence[int],
    num_shards: int,
    tolerance: float,
) -> list[int]:
    """Return the shard for each slot. Slots whose ``previous`` shard does not exist are treated as unassigned."""
    slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(num_shards + 1)]
    for slot, size in enumerate(slot_bytes):
        slots_by_shard[min(previous[slot], num_shards)].append((size, slot))
    unassigned = sorted(slots_by_shard.pop(), key=lambda entry: -entry[0])

    load_heap = sorted(
        (sum(size for size, _ in entries), len(entries), shard)
        for shard, entries in enumerate(slots_by_shard)
    )
    for size, slot in unassigned:
        load, count, shard = load_heap[0]
        slots_by_shard[shard].append((size, slot))
        heapq.heapreplace(load_heap, (load + size, count + 1, shard))

    slots_by_shard = [sorted(entries) for entries in slots_by_shard]
    loads = [sum(size for size, _ in entries) for entries in slots_by_shard]
    while move := _find_best_move(
        slots_by_shard, loads, tolerance * sum(loads) / num_shards
    ):
        source, index, target = move
        size, slot = slots_by_shard[source].pop(index)
        insort(slots_by_shard[target], (size, slot))
        loads[source] -= size
        loads[target] += size
    return [
        shard
        for _, shard in sorted(
            (slot, shard)
            for shard, entries in enumerate(slots_by_shard)
            for _, slot in entries
        )
    ]


def _find_best_move(
    slots_by_shard: list[list[tuple[int, int]]], loads: list[int], max_gap: float
) -> tuple[int, int, int] | None:
    """Return the next move as ``(source shard, index within it, target shard)``, or None if there is none.

    The target is the least-loaded shard, and the source is the most-loaded shard that can narrow their gap.
    The index selects the slot that balances the two best.
    """
    target = loads.index(min(loads))
    for source in sorted(range(len(loads)), key=lambda shard: -loads[shard]):
        gap, entries = loads[source] - loads[target], slots_by_shard[source]
        if gap <= max_gap:
            break
        middle = bisect_left(entries, (gap / 2,))
        candidates = [
            i
            for i in (middle - 1, middle)
            if 0 <= i < len(entries) and 0 < entries[i][0] < gap
        ]
        if candidates:
            return (
                source,
                min(candidates, key=lambda i: abs(entries[i][0] - gap / 2)),
                target,
            )
    return None
