"""A folder of Parquet tables that describes a set of delivery jobs: sources, topics and state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from onceward.plans.history import History, encode_source_messages
from onceward.topics.records import RECORD_SCHEMA

ID_COLUMN = "record_id"

# Schema of the source files and the message payloads.
DATA_SCHEMA = (
    StructType()
    .add("record_id", LongType())
    .add("account_id", LongType())
    .add("event_time", TimestampType())
    .add("kind", StringType())
    .add("amount", DecimalType(12, 2))
    .add("note", StringType())
)
DATA_COLUMNS = DATA_SCHEMA.names

# Explicit schemas avoid triggering a Spark job to read the Parquet footers when a table is loaded.
_SCHEMAS = {
    "source_rows": StructType(list(DATA_SCHEMA))
    .add("file_id", "long")
    .add("load_date", "date"),
    "source_files": (
        "file_id long, folder string, file_name string, modified_at timestamp, "
        "topic string, batch_id long"
    ),
    "topic_records": RECORD_SCHEMA,
    "offset_journal": "topic string, batch_id long, body string, written_at timestamp",
    "batch_commits": "topic string, batch_id long, committed_at timestamp",
    "send_attempts": (
        "attempt_id long, topic string, batch_id long, partition_no int, worker string, "
        "started_at timestamp, ended_at timestamp, seen_offset long, sent_records long, "
        "sent_bytes long, outcome string"
    ),
    "json_lines": "file_name string, line_no long, raw_text string",
    "csv_lines": "file_name string, line_no long, raw_text string",
    "checkpoint_lines": "topic string, file_path string, line_no long, raw_text string",
    "topics": "topic string, partition_count int, replica_count int",
}


class Tables:
    """Reader for the tables at ``<data_dir>/<name>.parquet``, each a file or a folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        reader = (
            self._spark.read.schema(_SCHEMAS[name])
            if name in _SCHEMAS
            else self._spark.read
        )
        return reader.parquet(f"{self._data_dir}/{name}.parquet")

    def pattern(self, name: str) -> str:
        """Return the table's path as a glob, since file streams reject a plain path to a single file."""
        return f"{self._data_dir}/{{{name}}}.parquet"

    def stream(self, name: str) -> DataFrame:
        return self._spark.readStream.schema(self[name].schema).parquet(
            self.pattern(name)
        )

    def data(self) -> DataFrame:
        """Return the source rows with only the columns stored in the source files."""
        return self["source_rows"].select(*DATA_COLUMNS)

    def messages(self) -> DataFrame:
        """Return the source rows encoded as ``file_id, load_date, id, msg_value``."""
        return encode_source_messages(self["source_rows"], ID_COLUMN, DATA_COLUMNS)

    def history(self) -> History:
        table_names = (
            "source_files",
            "offset_journal",
            "batch_commits",
            "topic_records",
        )
        return History(self.messages(), *(self[name] for name in table_names))
