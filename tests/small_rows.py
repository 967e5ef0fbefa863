"""Helpers for building ``id, label`` test rows and the topic records expected after delivery."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from onceward import Topic
from onceward.runtime.session import create_local_dataframe
from onceward.topics.records import payload_text
from tests.by_hand import compact, expected_topic_records
from tests.comparing import to_tuples

SCHEMA = "id long, label string"

# Null, repeated and extreme ids, exact duplicates, and a hot key that accounts for a third of the rows.
EDGE_CASE_ROWS = [
    *((i, f"row {i}") for i in range(60)),
    *((7, f"update {i % 9}") for i in range(33)),
    *[
        (None, "no id"),
        (None, "no id"),
        (None, None),
        (-(2**63), ""),
        (2**63 - 1, 'é"\n'),
        (3, None),
    ],
]


def make_labelled_rows(ids: Iterable[int]) -> list[tuple]:
    return [(row_id, f"row {row_id}") for row_id in ids]


def make_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, SCHEMA)


def land(source_dir: Path, rows: list[tuple]) -> Path:
    """Write the rows to a new Parquet file in the source directory and return its path."""
    source_dir.mkdir(exist_ok=True)
    path = source_dir / f"file-{len(list(source_dir.iterdir())):03d}.parquet"
    ids, labels = zip(*rows, strict=True)
    pq.write_table(
        pa.table(
            {"id": pa.array(ids, pa.int64()), "label": pa.array(labels, pa.string())}
        ),
        path,
    )
    return path


def expected_records(*batches: list[tuple], width: int) -> list[tuple]:
    """Return the ``(partition_no, log_offset, payload)`` tuples expected after delivering these batches."""
    messages = (
        [(row[0], compact({"id": row[0], "label": row[1]})) for row in batch]
        for batch in batches
    )
    return [
        (partition_no, offset, payload)
        for partition_no, offset, _, payload in expected_topic_records(
            *messages, width=width
        )
    ]


def held(records: Topic | DataFrame) -> list[tuple]:
    """Collect sorted ``(partition_no, log_offset, payload)`` tuples from a topic or planned records."""
    if isinstance(records, Topic):
        records = records.read()
    return sorted(
        to_tuples(records.select("partition_no", "log_offset", payload_text()))
    )


def job_settings(
    base_dir: Path, source_format: str = "parquet", options: dict | None = None
) -> dict:
    """Build job settings that load ``base_dir/source`` into the stored topic ``orders`` under ``base_dir/topics``."""
    return {
        "source-config": {
            "format": source_format,
            "explicit-infer-schema": True,
            "options": {"path": str(base_dir / "source"), **(options or {})},
        },
        "id-column": "id",
        "topic-store": str(base_dir / "topics"),
        "target-topic": "orders",
        "checkpoint-dir": str(base_dir / "checkpoint"),
    }
