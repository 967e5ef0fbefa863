"""Build the delivery plan, which assigns a partition and offset to every row of a batch.

A row's partition is derived from its id. Its offset is the partition's *base offset* (the end offset at
the batch's first attempt) plus the row's rank in *send order*: by id, nulls first, then by payload.
Both depend only on the batch's rows and base offsets, so the plan is deterministic across retries and
a record's offset serves as its idempotency key.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from onceward.functions.payloads import to_payload
from onceward.functions.routing import (
    Offsets,
    base_offset,
    lookup_partition_offset,
    partition_for_id,
)
from onceward.operators.numbering import (
    number_by_slices,
    number_by_window,
    add_row_number_per_task,
)
from onceward.operators.ranges import range_bucket
from onceward.runtime.scratch import materialize
from onceward.runtime.session import create_local_dataframe
from onceward.runtime.sizing import (
    SKEW_FACTOR,
    block_rows,
    largest_group_fits_task,
    estimate_input_bytes,
    is_tiny,
    supports_column_pruning,
    slice_count,
    max_sort_rows,
)

# Ids may be duplicated or null, so the payload breaks ties. Rows that still tie are interchangeable.
SEND_ORDER = ("id", "msg_value")

_MIN_TASK_BYTES = 128 << 10
_MAX_CHUNKS_PER_BLOCK = 16
# Per-record sort overhead excluding the payload, and the typical size of a JSON value including punctuation.
_RECORD_BYTES, _VALUE_BYTES = 64, 12
_CHUNK_SCHEMA = "partition_no int, id_range int, piece_no int not null, first_rank long"


@dataclass(frozen=True)
class Encoding:
    """Settings for serializing rows as messages.

    ``id_column`` is the routing and sort key, and ``json_options`` are passed to Spark's JSON writer.
    If ``send_id`` is false, the id is omitted from the payload.
    """

    id_column: str
    json_options: Mapping[str, str] = field(default_factory=dict)
    send_id: bool = True

    @classmethod
    def of(cls, encoding: Encoding | str) -> Encoding:
        return cls(encoding) if isinstance(encoding, str) else encoding

    def content(self) -> Column:
        row = F.struct("*")
        return row if self.send_id else row.dropFields(self.id_column)

    def encode(self, content: Column) -> Column:
        return to_payload(content, self.json_options)

    def payload(self) -> Column:
        return self.encode(self.content())


class PassthroughEncoding(Encoding):
    """Encoding for rows whose payload is already serialized in ``msg_value``."""

    def content(self) -> Column:
        return F.col("msg_value")

    def encode(self, content: Column) -> Column:
        return content


@dataclass(frozen=True)
class DeliveryPlan:
    """A batch's records, assigned to ``width`` partitions and sorted by partition and offset within each task.

    If ``in_send_order`` is true, all records of a partition are in the same task.
    """

    records: DataFrame
    width: int
    batch_id: int = 0
    in_send_order: bool = False

    def where(self, condition: Column) -> DeliveryPlan:
        return replace(self, records=self.records.where(condition))


def route_rows(rows: DataFrame, encoding: Encoding | str, width: int) -> DataFrame:
    """Route rows to ``width`` partitions, returning ``partition_no``, ``id`` and the ``content`` struct."""
    encoding = Encoding.of(encoding)
    return rows.select(
        partition_for_id(encoding.id_column, width).alias("partition_no"),
        F.col(encoding.id_column).alias("id"),
        encoding.content().alias("content"),
    )


def route_ids(rows: DataFrame, encoding: Encoding | str, width: int) -> DataFrame:
    """Return each row's ``partition_no, id`` in a DataFrame that is cheap to count and sample repeatedly.

    A table scan can be pruned to the id column. A micro-batch cannot, so its ids are materialized unless it is tiny.
    """
    ids = route_rows(rows, encoding, width).drop("content")
    return ids if is_tiny(rows) or supports_column_pruning(rows) else materialize(ids)


def plan_delivery(
    rows: DataFrame,
    topic: str,
    encoding: Encoding | str,
    bases: Offsets,
    batch_id: int = 0,
    *,
    width: int | None = None,
    end_offsets: Offsets | None = None,
    one_writer_per_partition: bool = False,
    ids: DataFrame | None = None,
) -> DeliveryPlan:
    """Plan one batch for ``width`` partitions, defaulting to the number of partitions in ``bases``.

    This takes one shuffle and one sort at any input size. Rows are shuffled in Spark's compact internal
    format and encoded afterwards. Each task processes a whole partition if every partition fits in one
    task, and an id range otherwise. The threshold for using ranges is higher for a sink with
    ``one_writer_per_partition``, which has to read them back sequentially. Before the main pass, only
    the output of ``route_ids`` is read; pass it as ``ids`` if it is already available.

    If ``end_offsets`` is given, only its partitions are planned, starting from those offsets.
    """
    encoding = Encoding.of(encoding)
    width = width or len(bases)
    routed = route_rows(rows, encoding, width)
    ids = route_ids(rows, encoding, width) if ids is None else ids
    sent_counts = dict.fromkeys(range(width), 0)
    if end_offsets is not None:
        routed, ids = (
            df.where(F.col("partition_no").isin(*end_offsets)) for df in (routed, ids)
        )
        sent_counts = {
            partition_no: end - bases.get(partition_no, end)
            for partition_no, end in end_offsets.items()
        }

    rows_per_task = max_sort_rows(
        rows.sparkSession,
        _RECORD_BYTES + _estimate_payload_bytes(routed.schema["content"].dataType),
    )
    partitions_fit_task = largest_group_fits_task(
        routed,
        ["partition_no"],
        width,
        not one_writer_per_partition,
        keys=ids,
        most_rows=SKEW_FACTOR * rows_per_task,
    )
    if partitions_fit_task:
        ranked = _rank_whole_partitions(routed, encoding, width)
    else:
        ranked = _rank_in_id_ranges(routed, ids, encoding, sent_counts, rows_per_task)

    batch_cols = {
        "topic": F.lit(topic),
        "batch_id": F.lit(batch_id),
        "base_offset": base_offset(bases),
    }
    plan = DeliveryPlan(
        build_records(ranked.withColumns(batch_cols)),
        width,
        batch_id,
        in_send_order=partitions_fit_task,
    )
    return (
        plan
        if end_offsets is None
        else plan.where(F.col("log_offset") >= lookup_partition_offset(end_offsets))
    )


def _estimate_payload_bytes(data_type: DataType) -> int:
    """Estimate payload size, assuming short values. Payloads repeat every column name, which storage sizes omit."""
    if isinstance(data_type, StructType):
        return sum(
            len(struct_field.name) + _estimate_payload_bytes(struct_field.dataType)
            for struct_field in data_type
        )
    return (
        _estimate_payload_bytes(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else _VALUE_BYTES
    )


def _rank_whole_partitions(
    routed: DataFrame, encoding: Encoding, width: int
) -> DataFrame:
    """Compute ``send_rank`` with one task per partition, or fewer tasks if the batch is very small."""
    num_tasks = min(width, estimate_input_bytes(routed) // _MIN_TASK_BYTES + 1)
    messages = _encode(routed.repartitionById(num_tasks, "partition_no"), encoding)
    if num_tasks == width:
        return add_row_number_per_task(messages, SEND_ORDER, "send_rank")
    return number_by_window(messages, ["partition_no"], SEND_ORDER, "send_rank")


def _rank_in_id_ranges(
    routed: DataFrame,
    ids: DataFrame,
    encoding: Encoding,
    sent_counts: Offsets,
    rows_per_task: int,
) -> DataFrame:
    """Compute ``send_rank`` by splitting partitions of any size into id-range *chunks* of up to about ``rows_per_task``.

    Chunk row counts are computed from the ids alone and determine each chunk's first rank. ``sent_counts``
    holds the number of rows already sent per partition; fully sent chunks are dropped before the shuffle.
    Ranges cannot split a hot key, so a skewed chunk uses a distributed sort on its payloads instead.
    """
    total_rows = ids.count()
    num_slices = slice_count(routed, math.ceil(total_rows / rows_per_task))
    num_partitions = len(sent_counts)
    # Sizes are only estimates, so set a minimum to avoid splitting a few rows into many tiny tasks and files.
    min_rows = math.ceil(block_rows(routed.sparkSession) / _MAX_CHUNKS_PER_BLOCK)
    id_range = range_bucket(
        ids,
        "id",
        math.ceil(num_slices / num_partitions),
        min_rows * num_partitions,
        total_rows,
    )
    bucketed = routed.withColumn("id_range", id_range)
    # Safe to collect: there are fewer than num_slices + num_partitions chunks, regardless of input size.
    chunk_counts = sorted(
        ids.groupBy("partition_no", id_range.alias("id_range")).count().collect()
    )
    skew_threshold = SKEW_FACTOR * max(total_rows / num_slices, min_rows)

    balanced_chunks = []
    skewed_chunks = []
    next_rank = Counter()
    for partition_no, id_range, row_count in chunk_counts:
        if next_rank[partition_no] + row_count > sent_counts[partition_no]:
            chunks = skewed_chunks if row_count > skew_threshold else balanced_chunks
            chunks.append(
                (partition_no, id_range, len(chunks), next_rank[partition_no])
            )
        next_rank[partition_no] += row_count

    should_materialize = bool(skewed_chunks) and not supports_column_pruning(routed)
    if should_materialize:
        # Balanced and skewed chunks are read separately, so materialize to avoid rescanning the source.
        bucketed = materialize(
            _encode(bucketed, encoding).withColumn(
                "row_no", F.monotonically_increasing_id()
            )
        )
        bucketed, encoding = bucketed.withColumnRenamed(
            "msg_value", "content"
        ), PassthroughEncoding("id")

    def broadcast_chunks(chunks: list[tuple[int, int, int, int]]) -> DataFrame:
        return F.broadcast(
            create_local_dataframe(routed.sparkSession, chunks, _CHUNK_SCHEMA)
        )

    def get_chunk_rows(chunks: list[tuple[int, int, int, int]]) -> DataFrame:
        return bucketed.join(broadcast_chunks(chunks), ["partition_no", "id_range"])

    messages = _encode(
        get_chunk_rows(balanced_chunks).repartitionById(
            max(len(balanced_chunks), 1), "piece_no"
        ),
        encoding,
    )
    ranked = add_row_number_per_task(messages, SEND_ORDER, "place")
    if should_materialize:
        # Keep chunk-level columns out of the shuffle. The broadcast join restores them and preserves sort order.
        sort_input = _encode(get_chunk_rows(skewed_chunks), encoding).select(
            "piece_no", *SEND_ORDER, "row_no"
        )
        numbered = number_by_slices(
            sort_input, ["piece_no"], SEND_ORDER, "place", stored_key="row_no"
        )
        ranked = ranked.unionByName(
            numbered.join(broadcast_chunks(skewed_chunks), "piece_no")
        )
    elif skewed_chunks:
        numbered = number_by_slices(
            _encode(get_chunk_rows(skewed_chunks), encoding),
            ["piece_no"],
            SEND_ORDER,
            "place",
        )
        ranked = ranked.unionByName(numbered.sortWithinPartitions("piece_no", "place"))
    return ranked.selectExpr(
        "partition_no", *SEND_ORDER, "first_rank + place AS send_rank"
    )


def _encode(routed: DataFrame, encoding: Encoding) -> DataFrame:
    return routed.withColumn(
        "msg_value", encoding.encode(F.col("content")).cast("binary")
    ).drop("content")


def build_records(ranked: DataFrame) -> DataFrame:
    """Build records from messages with ``send_rank`` and ``base_offset`` columns. Message keys default to null."""
    if "msg_key" not in ranked.columns:
        ranked = ranked.withColumn("msg_key", F.lit(None).cast("binary"))
    return ranked.withColumns(
        {
            "log_offset": F.col("base_offset") + F.col("send_rank"),
            "batch_id": F.col("batch_id").cast("long"),
        }
    ).drop("base_offset")


def first_in_send_order(
    rows: DataFrame, encoding: Encoding | str, limits: Offsets
) -> DataFrame:
    """Return the first ``limits[p]`` rows that each partition ``p`` would receive, with their ``send_rank``.

    The constant upper bound lets Spark apply a top-k limit to each input split before the shuffle.
    """
    encoding = Encoding.of(encoding)
    row_number = F.row_number().over(
        Window.partitionBy("partition_no").orderBy(*SEND_ORDER)
    )
    return (
        _encode(route_rows(rows, encoding, len(limits)), encoding)
        .withColumn("place", row_number)
        .where(
            (F.col("place") <= max(limits.values()))
            & (F.col("place") <= lookup_partition_offset(limits))
        )
        .withColumn("send_rank", F.col("place").cast("long") - 1)
        .drop("place")
    )
