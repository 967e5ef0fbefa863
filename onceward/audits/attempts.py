"""Audits of the send attempt log. Each attempt covers one partition of one batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onceward.functions.journal_bodies import parse_valid_entries
from onceward.functions.times import millis_between
from onceward.operators.joins import find_overlapping_pairs
from onceward.plans.history import BATCH_KEYS

_SEND_KEYS = [*BATCH_KEYS, "partition_no"]


def concurrent_attempts(attempts: DataFrame) -> DataFrame:
    """Return pairs of attempts that sent the same partition concurrently, the only case that can shift offsets."""
    pairs = find_overlapping_pairs(
        attempts, _SEND_KEYS, "attempt_id", "started_at", "ended_at"
    )
    return pairs.select(
        F.least("earlier", "later").alias("attempt_a"),
        F.greatest("earlier", "later").alias("attempt_b"),
        *_SEND_KEYS,
        millis_between("shared_from", "shared_until").alias("overlap_ms"),
    )


def retries(attempts: DataFrame, journal: DataFrame) -> DataFrame:
    """Return retried sends with the last attempt's outcome and the number of already delivered records it skipped."""
    last_attempt = F.max_by(
        F.struct("outcome", "seen_offset"), F.struct("started_at", "attempt_id")
    )
    send_stats = attempts.groupBy(*_SEND_KEYS).agg(
        F.count("*").alias("attempts"), last_attempt.alias("last")
    )
    return (
        send_stats.where(F.col("attempts") > 1)
        .join(parse_valid_entries(journal), BATCH_KEYS, "left")
        .select(
            *_SEND_KEYS,
            "attempts",
            F.col("last.outcome").alias("last_outcome"),
            F.col("last.seen_offset").alias("resumed_offset"),
            (F.col("last.seen_offset") - F.get("bases", "partition_no")).alias(
                "skipped"
            ),
        )
    )
