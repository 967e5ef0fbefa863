"""Idempotent topic writes: replaying the same rows from the same base offsets creates no duplicates."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping
from contextlib import AbstractContextManager, nullcontext
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onceward.errors import UnsafeResume
from onceward.functions.routing import Offsets, in_offset_range, partition_for_id
from onceward.operators.numbering import SortOrder
from onceward.plans.backlog import plan_topics
from onceward.plans.delivery import (
    SEND_ORDER,
    Encoding,
    DeliveryPlan,
    plan_delivery,
    route_ids,
)
from onceward.plans.history import PARTITION_KEYS
from onceward.plans.progress import check_resumable
from onceward.runtime.scratch import temporary_tables
from onceward.runtime.session import create_local_dataframe
from onceward.runtime.sizing import cached, estimate_input_bytes, small_splits
from onceward.topics.base import AppendResult, Topic
from onceward.topics.quarantine import Quarantine
from onceward.topics.store import TopicStore

log = logging.getLogger(__name__)


class DeliveryResult(NamedTuple):
    """Per-partition result of a write. ``skipped`` counts existing records found by the write or a retried task."""

    partition_no: int
    base_offset: int
    skipped: int
    sent: int

    @property
    def end_offset(self) -> int:
        return self.base_offset + self.skipped + self.sent


def write_batch(
    df: DataFrame,
    topic: Topic,
    encoding: Encoding | str,
    bases: Offsets,
    batch_id: int = 0,
    *,
    width: int | None = None,
    quarantine: Quarantine | None = None,
    verify_replays: bool = False,
    ends: Offsets | None = None,
) -> list[DeliveryResult]:
    """Write ``df`` to ``topic`` starting at the base offsets ``bases``, skipping records already written.

    Rows are routed across ``width`` partitions, by default all of the topic's partitions. Every replay must
    supply the same rows, in any order. If the topic has advanced past the base offsets, the rows are counted
    first, so partitions and id ranges with nothing to send or verify are not encoded, shuffled or sorted again.

    Offsets alone cannot detect that another writer added a few records between two calls, which would cause
    the same number of rows to be skipped permanently. Such records are at the end of a partition, so topics with
    ``checks_last_record`` detect them. ``verify_replays`` works with any topic: it reads back all records about
    to be skipped and raises ``UnsafeResume`` if they differ from the plan. Pass ``ends`` to reuse end offsets
    that were just fetched.
    """
    encoding = Encoding.of(encoding)
    ends = ends or topic.end_offsets()
    width = width or len(ends)
    if width > len(ends) or not bases.keys() <= set(range(width)):
        raise UnsafeResume(
            f"{topic.name} lacks partitions that batch {batch_id} was planned for"
        )
    build_plan = partial(
        plan_delivery,
        topic=topic.name,
        encoding=encoding,
        bases=bases,
        batch_id=batch_id,
        width=width,
        one_writer_per_partition=topic.one_writer_per_partition,
    )

    resume_offsets = dict(ends)
    append_results: dict[int, AppendResult] = {}
    with (
        temporary_tables(),
        small_splits(df.sparkSession),
        _prepare_rows_to_send(
            df, quarantine, batch_id, f"{topic.name} {sorted(bases.items())}"
        ) as valid_df,
    ):
        routed_ids = route_ids(valid_df, encoding, width)
        build_plan = partial(build_plan, valid_df, ids=routed_ids)
        if all(ends[p] == base for p, base in bases.items()):
            append_results = topic.append(build_plan())
        else:
            planned_counts = dict(routed_ids.groupBy("partition_no").count().collect())
            progress = check_resumable(topic.name, bases, planned_counts, ends)
            if verify_replays:
                _check_records_match_plan(
                    build_plan().where(in_offset_range(bases, ends)),
                    topic.read_between(bases, ends),
                )
            elif topic.checks_last_record:
                resume_offsets |= {
                    part.partition_no: part.current_offset - 1
                    for part in progress
                    if part.to_skip
                }
            completed = (part.partition_no for part in progress if not part.to_send)
            if pending := planned_counts.keys() - {
                p for p in completed if resume_offsets[p] == ends[p]
            }:
                append_results = topic.append(
                    build_plan(end_offsets={p: resume_offsets[p] for p in pending})
                )

    results = []
    for p, base in sorted(bases.items()):
        end, existing = append_results.get(p, AppendResult(ends[p]))
        results.append(
            DeliveryResult(
                p,
                base,
                resume_offsets[p] + existing - base,
                end - existing - resume_offsets[p],
            )
        )
    skipped = sum(result.skipped for result in results)
    sent = sum(result.sent for result in results)
    log.info(
        "%s, batch %d: sent %d rows, skipped %d", topic.name, batch_id, sent, skipped
    )
    log.debug("%s, batch %d: %s", topic.name, batch_id, results)
    return results


def _prepare_rows_to_send(
    df: DataFrame, quarantine: Quarantine | None, batch_id: int, delivery_key: str
) -> AbstractContextManager[DataFrame]:
    """Apply any quarantine and prepare the rows for repeated reads. A plain scan of known size needs no caching."""
    if quarantine is not None:
        return quarantine.screening(df, batch_id, delivery_key)
    return cached(df) if estimate_input_bytes(df) is None else nullcontext(df)


def _check_records_match_plan(plan: DeliveryPlan, actual: DataFrame) -> None:
    """Raise ``UnsafeResume`` if ``actual`` differs from the plan. Equal hashes cancel under XOR, avoiding a join."""
    columns = [
        *PARTITION_KEYS,
        F.xxhash64("log_offset", "msg_key", "msg_value").alias("hash"),
    ]
    hashes = plan.records.select(*columns).union(actual.select(*columns))
    mismatches = (
        hashes.groupBy(*PARTITION_KEYS)
        .agg(F.bit_xor("hash").alias("rest"))
        .where("rest != 0")
        .collect()
    )
    if mismatches:
        names = ", ".join(
            f"{row.topic}[{row.partition_no}]" for row in sorted(mismatches)
        )
        raise UnsafeResume(
            f"{names}: holds records that batch {plan.batch_id} did not plan there"
        )


def write_topics(
    messages: DataFrame,
    store: TopicStore,
    bases: Mapping[str, Offsets],
    order: SortOrder = SEND_ORDER,
) -> tuple[int, dict[str, str]]:
    """Idempotently write one batch to each of several stored topics in a single job. See ``write_batch``.

    ``messages`` must have ``topic, batch_id, id, msg_value`` and the columns in ``order``; ``msg_key`` is
    optional. Only topics in ``bases`` are written, each across as many partitions as it has base offsets.
    Returns the number of records sent and an error message for each topic that was unsafe to resume.
    """
    spark = store.spark
    partition_counts = [(name, len(offsets)) for name, offsets in bases.items()]
    routed = (
        messages.join(
            create_local_dataframe(spark, partition_counts, "topic string, width int"),
            "topic",
        )
        .withColumn("partition_no", partition_for_id("id", F.col("width")))
        .drop("width")
    )
    ends = {name: defaultdict(int, store.state(name).ends) for name in bases}
    pending = {name: dict(offsets) for name, offsets in bases.items()}
    resume_errors = {}

    started_topics = [
        name
        for name in bases
        if any(ends[name][p] != base for p, base in bases[name].items())
    ]
    planned_counts = (
        _count_by_partition(routed.where(F.col("topic").isin(started_topics)))
        if started_topics
        else {}
    )
    for name in started_topics:
        try:
            progress = check_resumable(
                name, bases[name], planned_counts[name], ends[name]
            )
        except UnsafeResume as error:
            resume_errors[name], progress = str(error), []
        pending[name] = {
            part.partition_no: part.base_offset for part in progress if part.to_send
        }

    offset_rows = [
        (name, p, base, ends[name][p])
        for name in pending
        for p, base in pending[name].items()
    ]
    if not offset_rows:
        return 0, resume_errors
    partitions = create_local_dataframe(
        spark, offset_rows, "topic string, partition_no int, base_offset long, end long"
    )
    with temporary_tables():
        if started_topics:
            routed = routed.join(partitions, PARTITION_KEYS, "left_semi")
        records = plan_topics(routed, partitions.drop("end"), order)
        if started_topics:
            records = records.join(partitions, PARTITION_KEYS).where(
                F.col("log_offset") >= F.col("end")
            )
        new_ends = store.append(records)
    return (
        sum(
            end - ends[name][p]
            for name in new_ends
            for p, end in new_ends[name].items()
        ),
        resume_errors,
    )


def _count_by_partition(routed: DataFrame) -> dict[str, dict[int, int]]:
    counts: dict[str, dict[int, int]] = defaultdict(dict)
    for name, partition_no, count in routed.groupBy(*PARTITION_KEYS).count().collect():
        counts[name][partition_no] = count
    return counts
