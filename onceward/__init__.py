"""Exactly-once delivery of Spark tables and streams to partitioned, offset-addressed topics."""

import sys

from pyspark import cloudpickle

from onceward.errors import (
    ConfigError,
    JournalError,
    OffsetMismatch,
    OncewardError,
    UnknownTopic,
    UnsafeResume,
)
from onceward.jobs.checkpoints import read_history
from onceward.jobs.config import JobConfig
from onceward.jobs.ingest import run_job
from onceward.jobs.recovery import recover_job
from onceward.plans.delivery import Encoding, plan_delivery
from onceward.sources.readers import Source
from onceward.streaming.fanout import FanOutSink
from onceward.streaming.journal import OffsetJournal
from onceward.streaming.sink import ExactlyOnceSink, drain, exactly_once
from onceward.topics.base import Topic
from onceward.topics.capture import CapturedTopic
from onceward.topics.kafka import KafkaTopic
from onceward.topics.quarantine import Quarantine
from onceward.topics.send_log import read_send_log
from onceward.topics.store import TopicStore
from onceward.topics.writer import write_batch

__all__ = [
    "CapturedTopic",
    "ConfigError",
    "Encoding",
    "ExactlyOnceSink",
    "FanOutSink",
    "JobConfig",
    "JournalError",
    "KafkaTopic",
    "OffsetJournal",
    "OffsetMismatch",
    "OncewardError",
    "Quarantine",
    "Source",
    "Topic",
    "TopicStore",
    "UnknownTopic",
    "UnsafeResume",
    "drain",
    "exactly_once",
    "plan_delivery",
    "read_history",
    "read_send_log",
    "recover_job",
    "run_job",
    "write_batch",
]

# Pickle the few functions that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
