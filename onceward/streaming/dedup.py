"""Streaming deduplication upstream of the sink."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onceward.functions.payloads import digest, to_payload

# Spark's initial watermark is the Unix epoch, so older rows would be dropped as late. To prevent this,
# the watermark column is shifted 4,000 years ahead of the event time.
_CLOCK_LEAD_MS = 10 * 146_097 * 86_400_000


def deduplicate_by_id(
    stream_df: DataFrame, id_column: str, *, read_once: bool = False
) -> DataFrame:
    """Emit one row per id, in the first batch that contains it. Ids are kept in state indefinitely.

    Rows with a null id cannot be deduplicated and pass through for the sink to send or quarantine, which takes a
    second scan of the source. With ``read_once``, each gets a surrogate key instead, which is kept in state like
    an id. This requires a source that replays rows in the same order on task retry, as files and topics do.
    ``read_once`` cannot be changed when resuming from a checkpoint.
    """
    has_id = F.col(id_column).isNotNull()
    if read_once:
        keyed_df = _deduplicate_map_side(stream_df, id_column).withColumn(
            "_own_key", F.when(~has_id, F.expr("uuid()"))
        )
        return keyed_df.dropDuplicates([id_column, "_own_key"]).drop("_own_key")
    deduped_df = _deduplicate_map_side(
        stream_df.where(has_id), id_column
    ).dropDuplicates([id_column])
    return deduped_df.unionByName(stream_df.where(~has_id))


def deduplicate_within_watermark(
    stream_df: DataFrame, time_column: str, watermark_delay: str
) -> DataFrame:
    """Deduplicate by payload, retaining state only for ``watermark_delay``, such as ``"24 hours"``.

    The payload includes the event time, so a duplicate that arrives after state eviction is dropped as late and
    never emitted twice. Rows with a null event time pass through for the sink to send or quarantine.
    """
    has_event_time = F.col(time_column).isNotNull()
    keyed_df = stream_df.where(has_event_time).withColumns(
        {
            "_digest": digest(to_payload(F.struct("*"))),
            "_clock": F.timestamp_millis(F.unix_millis(time_column) + _CLOCK_LEAD_MS),
        }
    )
    deduped_df = (
        _deduplicate_map_side(keyed_df, "_digest")
        .withWatermark("_clock", watermark_delay)
        .dropDuplicates(["_digest", "_clock"])
    )
    return deduped_df.drop("_digest", "_clock").unionByName(
        stream_df.where(~has_event_time)
    )


def _deduplicate_map_side(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key in each Arrow batch, plus all rows with a null key.

    Streaming ``dropDuplicates`` has no map-side step and would shuffle every row of a hot key to one task.
    """
    return stream_df.mapInArrow(
        partial(_deduplicate_arrow_batches, key), stream_df.schema
    )


def _deduplicate_arrow_batches(
    key: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch[key]
        yield batch.take(pc.index_in(pc.unique(keys).drop_null(), value_set=keys))
        if keys.null_count:
            yield batch.filter(keys.is_null())
