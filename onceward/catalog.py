"""Registry of the queries and audits that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from onceward.audits import attempts, content, files, journal, placement
from onceward.audits import queries as audits
from onceward.drills import queries as drills
from onceward.functions import queries as functions
from onceward.jobs import queries as jobs
from onceward.operators import queries as operators
from onceward.plans import progress
from onceward.plans import queries as plans
from onceward.plans.history import History
from onceward.profiles import queries as profiles
from onceward.profiles import traffic
from onceward.sources import queries as sources
from onceward.streaming import queries as streaming
from onceward.topics import queries as topics

# Every public function in a ``queries`` module takes a SparkSession and a directory of tables.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        sources,
        functions,
        operators,
        plans,
        topics,
        streaming,
        jobs,
        drills,
        audits,
        profiles,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}

# Equivalents of the same-named queries that run on any delivery history instead of a directory of tables.
AUDITS: dict[str, Callable[..., DataFrame]] = {
    "delivery_report": progress.open_batch_progress,
    "committed_read": progress.committed_records,
    "batch_checksum_audit": content.batch_checksums,
    "reconcile": content.differences,
    "duplicate_deliveries": content.surplus_copies,
    "foreign_record_runs": content.foreign_runs,
    "record_lineage": content.lineage,
    "offset_check": placement.offset_faults,
    "offset_gaps": placement.holes,
    "routing_audit": placement.misrouted,
    "order_audit": placement.out_of_order,
    "journal_health": journal.entry_health,
    "batch_count_audit": journal.count_mismatches,
    "journal_rebuild": journal.rebuilt_bases,
    "rewritten_files": files.changed_after_reading,
    "overlooked_files": files.passed_over,
    "backlog_over_time": traffic.hourly_backlog,
    "approx_payload_sizes": traffic.message_sizes,
}

# Audits that take a job's send log and offset journal.
SEND_AUDITS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "attempt_overlaps": lambda send_log, _: attempts.concurrent_attempts(send_log),
    "retry_report": attempts.retries,
}


def run_audit(name: str, history: History, id_column: str) -> DataFrame:
    """Run the named audit, passing it the ``history`` tables that match its parameter names."""
    inputs = {
        **history._asdict(),
        "id_field": StructField(id_column, history.rows.schema["id"].dataType),
    }
    audit_params = inspect.signature(AUDITS[name]).parameters
    return AUDITS[name](
        **{key: value for key, value in inputs.items() if key in audit_params}
    )
