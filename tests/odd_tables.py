"""Small edge-case tables for tests. All data, including the corruption, is synthetic.

A third of the source rows share one id, and most of those are exact duplicates. The tables also
contain topic names that are unsafe in paths, dangling foreign keys, overlapping planned offsets,
and every kind of malformed record and journal entry that the readers must distinguish.
"""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.by_hand import nulls_first, payload, route

FIXED_TABLES = ("topics", "job_configs")

TOPICS = {"plain": 3, "Plain": 2, "a.b/c d%*": 12, "007": 1, "": 2, "ünï": 4, "idle": 5}
_SOURCE_FILE_TOPICS = ["plain", "Plain", "a.b/c d%*", "007", "", "ünï", "unlisted"]

_START = datetime(2025, 3, 3, tzinfo=UTC)
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_TEXTS = [
    None,
    "",
    " ",
    "held",
    "Held",
    "held ",
    'q"\\',
    "tab\tline\n\x1f\x7f",
    "é",
    "é",
    "日本",
    "😀",
    "￮",
]
_IDS = [None, -1, -(2**63), 2**63 - 1, 2**53 + 1]

_EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b"ping",
    b"null",
    b"\xff\xfe{}",
    b'{"record_id":7,"note":"\xc3"}',
    b'{"record_id":7',
    b'{"record_id":7} x',
    b'{"record_id":7}{"record_id":8}',
    b'{"record_id":7},{"record_id":8}',
    b'[{"record_id":7}]',
    b"{'record_id':7}",
    b"{}",
    b' { "record_id" : 7 , "other" : [1, {"a": null}] } ',
    b'{"record_id":"7","kind":"held"}',
    b'{"record_id":7.0,"account_id":1e2}',
    b'{"record_id":9223372036854775808,"amount":1.50}',
    b'{"Record_ID":7,"record_id":null}',
]

_MALFORMED_BASE_OFFSETS = [
    {},
    {"1": 4},
    {"0": 1, "2": 1},
    {"0": "1"},
    {"0": 1.0},
    {"0": None},
    {"00": 1},
    {"0": 2**63},
]

_JSON_LINES = [
    '{"record_id":1,"amount":2,"retries":1,"gone":null,"Kind":"a"}',
    ' { "kind" : "\\u00e9\\n" , "record_id" : 2 , "amount" : 2.5 } ',
    '{"record_id":1,"amount":2,"retries":1,"gone":null,"Kind":"a"}',
    '{"record_id":"3","retries":"x","tags":["a",null],"origin":{"site":"s","rack":4}}',
    '{"record_id":4,"urgent":true,"tags":[],"origin":{"site":null,"rack":5},"a.b":1}',
    '{"record_id":5,"amount":"cut',
    '{"record_id":6,"amount":"text"} trailing',
    '[{"record_id":7},{"record_id":8}]',
    "{'record_id':9}",
    "export paused",
    "12",
    "",
    " \t ",
    "{}",
    '{"urgent":1,"event_time":"2025-03-03T00:00:00.000Z"}',
    '{"record_id":2,"Kind":"b","origin":{},"Origin":{ },"list":[{}],"{ }":"{}"}',
    '{"record_id":10,"_corrupt_record":"a member of its own"}',
    '{"_corrupt_record":"its only member"}',
    '{}],"found":[{"record_id":9}',
]

_CSV_LINES = [
    "1;2;03.03.2025 00:01:40;held;1.50;plain",
    "1;2;03.03.2025 00:01:40;held;1.50;plain",
    ";;;;;",
    '"2";"3";"04.03.2025 23:59:59";" a;b ";"-0.10";"say ""hi"" \\"',
    '3;4;;"";7; not trimmed é ',
    "#4;4;;x;1.00;not a comment",
    "",
    "R-5;1;03.03.2025 00:00:00;x;1.00;bad id",
    "9223372036854775808;1;;x;1.00;id too large",
    "6;1;32.13.2025 00:00:00;x;1.00;bad time",
    "6;1;2025-03-03 00:00:00;x;1.00;other time format",
    "7;1;;x;n/a;bad amount",
    "7;1;;x;12345678901.00;amount too large",
    "8;1;;x;1.00",
    "9;1;;x;1.00;one;more",
    "10;1;;x;12,50;decimal comma",
    "10;1;;x;1.005;too many decimals",
    " 10;1;;x;1.00;id after a blank",
    '10;1;;x;1.00;"never closed',
    '10;1;;a"b;1.00;a quote inside',
    "record_id;account_id;event_time;kind;amount;note",
    "   ",
]


def write_tables(output_dir: Path, tables: dict[str, pa.Table]) -> Path:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return output_dir


def build_edge_case_tables(seed: int = 1) -> dict[str, pa.Table]:
    rng = Random(seed)
    files = _files(rng)
    rows = _build_source_rows(rng, files)
    records, journal, commits = _build_faulty_history(rng, files, rows)
    long = pa.int64()
    integer = pa.int32()
    string = pa.string()
    batch_fields = {"topic": string, "batch_id": long}
    return {
        "topics": _table(
            [(name, partition_count, 1) for name, partition_count in TOPICS.items()],
            {"topic": string, "partition_count": integer, "replica_count": integer},
        ),
        "source_files": _table(
            [file.values() for file in files],
            {
                "file_id": long,
                "folder": string,
                "file_name": string,
                "modified_at": _TIMESTAMP_TYPE,
                **batch_fields,
            },
        ),
        "source_rows": _table(
            [row.values() for row in rows],
            {
                "record_id": long,
                "account_id": long,
                "event_time": _TIMESTAMP_TYPE,
                "kind": string,
            }
            | {
                "amount": pa.decimal128(12, 2),
                "note": string,
                "file_id": long,
                "load_date": pa.date32(),
            },
        ),
        "topic_records": _table(
            rng.sample(records, len(records)),
            {"topic": string, "partition_no": integer, "log_offset": long}
            | {
                "msg_key": pa.binary(),
                "msg_value": pa.binary(),
                "sent_at": _TIMESTAMP_TYPE,
            },
        ),
        "offset_journal": _table(
            journal, {**batch_fields, "body": string, "written_at": _TIMESTAMP_TYPE}
        ),
        "batch_commits": _table(
            commits, {**batch_fields, "committed_at": _TIMESTAMP_TYPE}
        ),
        "send_attempts": _build_send_attempts(rng),
        "json_lines": _lines([_JSON_LINES[:1], _JSON_LINES[1:4], _JSON_LINES[4:]]),
        "csv_lines": _lines(
            [
                ["", "id;a;b;c;d;e", *_CSV_LINES[:8]],
                ["0;0;;a header that parses;;", *_CSV_LINES[8:]],
                [""],
            ]
        ),
        "checkpoint_lines": _build_checkpoint_lines(files),
        "typed_rows": _build_typed_rows(rng),
        "job_configs": _build_job_configs(),
        **_build_shared_tables(rng),
    }


def _table(rows, column_types: dict[str, pa.DataType]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows],
        pa.schema(column_types),
    )


def _random_table(
    rng: Random, num_rows: int, columns: dict[str, tuple[pa.DataType, list]]
) -> pa.Table:
    return pa.table(
        {
            name: pa.array(rng.choices(values, k=num_rows), dtype)
            for name, (dtype, values) in columns.items()
        }
    )


def _random_timestamp(rng: Random) -> datetime:
    """Return a random timestamp. Values often tie, or differ by under a millisecond or by whole hours."""
    return _START + timedelta(
        hours=rng.randrange(18, 30), microseconds=rng.choice([0, 0, 1, 999, -1])
    )


def _files(rng: Random) -> list[dict]:
    files = []
    for file_id in range(130):
        topic = rng.choice(["plain", "plain", *_SOURCE_FILE_TOPICS])
        batch_id = (
            None if topic == "ünï" or rng.random() < 0.25 else rng.randrange(12, 20)
        )
        location = {
            "file_id": file_id,
            "folder": f"/in/{topic}",
            "file_name": f"{file_id} é.parquet",
        }
        files.append(
            {
                **location,
                "modified_at": _random_timestamp(rng),
                "topic": topic,
                "batch_id": batch_id,
            }
        )
    return files


def _build_source_rows(rng: Random, files: list[dict]) -> list[dict]:
    def make_row(record_id: int | None) -> dict:
        edge_case_times = [
            None,
            datetime(1969, 12, 31, 23, 59, 59, 999_500, UTC),
            _START - timedelta(days=3),
        ]
        return {
            "record_id": record_id,
            "account_id": rng.choice(
                [None, 5, 5, 5, rng.randrange(300), rng.randrange(300)]
            ),
            "event_time": (
                rng.choice(edge_case_times)
                if rng.random() < 0.15
                else _random_timestamp(rng)
            ),
            "kind": rng.choice(_TEXTS),
            "amount": rng.choice(
                [None, Decimal("0.00"), Decimal("-1.50"), Decimal("9999999999.99")]
            ),
            "note": (
                "long é " * 2500
                if rng.random() < 0.01
                else rng.choice([*_TEXTS, "x" * 900])
            ),
        }

    duplicate_row = {
        **make_row(7),
        "event_time": _START + timedelta(hours=20),
        "note": "copied",
    }
    hot_key_rows = [
        duplicate_row if rng.random() < 0.7 else make_row(7) for _ in range(200)
    ]
    other_rows = [
        make_row(rng.choice(_IDS) if rng.random() < 0.1 else rng.randrange(250))
        for _ in range(400)
    ]
    load_dates = [date(1969, 12, 31), date(2025, 3, 3), date(2025, 3, 9)]
    return [
        {
            **row,
            "file_id": rng.randrange(5, len(files) + 5),
            "load_date": rng.choice(load_dates),
        }
        for row in rng.sample(hot_key_rows + other_rows, 600)
    ]


def _build_faulty_history(
    rng: Random, files: list[dict], rows: list[dict]
) -> tuple[list, list, list]:
    """Simulate batch delivery with injected faults and return the records, journal entries and commits."""
    records, journal, commits = [], [], []
    batch_by_file_id = {
        file["file_id"]: (file["topic"], file["batch_id"]) for file in files
    }
    for topic in _SOURCE_FILE_TOPICS:
        partition_count = TOPICS.get(topic, 2)
        end_offsets = [2**33 if topic == "plain" else 0] * partition_count
        last_batch_id = max(
            (file["batch_id"] or 0 for file in files if file["topic"] == topic),
            default=0,
        )
        for batch_id in range(11, last_batch_id + 1):
            batch_partition_count = max(partition_count - (rng.random() < 0.2), 1)
            bases = {
                str(partition_no): end_offsets[partition_no] - 2 * (rng.random() < 0.04)
                for partition_no in range(batch_partition_count)
            }
            if (body := _random_journal_body(rng, topic, bases)) is not None:
                journal.append((topic, batch_id, body, _random_timestamp(rng)))
            if rng.random() < (0.15 if batch_id == last_batch_id else 0.9):
                commits.append((topic, batch_id, _random_timestamp(rng)))

            batch = [
                row
                for row in rows
                if batch_by_file_id.get(row["file_id"]) == (topic, batch_id)
            ]
            batch.sort(key=lambda row: (nulls_first(row["record_id"]), payload(row)))
            if batch_id == last_batch_id:
                batch = batch[: len(batch) // 2]
            elif rng.random() < 0.2:
                batch.reverse()
            for row in batch:
                partition_no, values = route(row["record_id"], batch_partition_count), [
                    payload(row).encode()
                ]
                if batch_id != last_batch_id and rng.random() < 0.3:
                    partition_no = rng.randrange(batch_partition_count)
                    values = rng.choice(
                        [[], values * 4, rng.choices(_EDGE_CASE_PAYLOADS, k=4)]
                    )
                    end_offsets[partition_no] += rng.choice([0, 0, 0, 1, 70])
                for value in values:
                    key = (
                        rng.choice([b"", b"k", b"\xff"])
                        if rng.random() < 0.05
                        else None
                    )
                    records.append(
                        (
                            topic,
                            partition_no,
                            end_offsets[partition_no],
                            key,
                            value,
                            _random_timestamp(rng),
                        )
                    )
                    end_offsets[partition_no] += 1
    records += [
        ("stray", 99, offset, None, value, _START)
        for offset, value in enumerate(_EDGE_CASE_PAYLOADS * 3)
    ]
    journal.append(("ünï", 0, '{"ünï":{"0":50}}', _START))
    commits.append(("ünï", 0, _START))
    for batch_id, partitions in enumerate(
        [*_MALFORMED_BASE_OFFSETS, '{"0":1}', [0], None]
    ):
        journal.append(("idle", batch_id, json.dumps({"idle": partitions}), _START))
    return records, journal, commits


def _random_journal_body(rng: Random, topic: str, bases: dict[str, int]) -> str | None:
    body = json.dumps(
        {"other": [1], topic: dict(rng.sample(list(bases.items()), len(bases)))}
    )
    if rng.random() < 0.7:
        return body
    return rng.choice(
        [None, None, "", body[:-1], body + "}", json.dumps({topic + "-old": bases})]
    )


def _build_send_attempts(rng: Random) -> pa.Table:
    attempts = []
    for attempt_id in rng.sample(range(1000), 150):
        started_at = _START + timedelta(seconds=rng.randrange(40))
        duration = rng.choice([None, -1, 0, 0.000_5, 1, 1, 2.5, 30])
        ended_at = (
            None if duration is None else started_at + timedelta(seconds=duration)
        )
        send_key = rng.choice(
            [
                ("plain", 13, 0),
                (rng.choice(_SOURCE_FILE_TOPICS), rng.randrange(12, 15), 1),
            ]
        )
        sent_count = 5 if send_key[0] == "007" else rng.choice([None, 1, 20, 300])
        outcome = rng.choice(["ok", "ok", "ok", "OK", "failed", None])
        attempts.append(
            (
                attempt_id,
                *send_key,
                "host",
                started_at,
                ended_at,
                rng.randrange(9),
                sent_count,
                sent_count,
                outcome,
            )
        )
    long, string = pa.int64(), pa.string()
    return _table(
        attempts,
        {
            "attempt_id": long,
            "topic": string,
            "batch_id": long,
            "partition_no": pa.int32(),
            "worker": string,
        }
        | {
            "started_at": _TIMESTAMP_TYPE,
            "ended_at": _TIMESTAMP_TYPE,
            "seen_offset": long,
        }
        | {"sent_records": long, "sent_bytes": long, "outcome": string},
    )


def _lines(files: list[list[str]]) -> pa.Table:
    lines = [
        (f"file {file_no}", 3 * i + 2, line)
        for file_no, file in enumerate(files)
        for i, line in enumerate(file)
    ]
    return _table(
        lines[::-1],
        {"file_name": pa.string(), "line_no": pa.int64(), "raw_text": pa.string()},
    )


def _build_checkpoint_lines(files: list[dict]) -> pa.Table:
    def make_entry(path: object, log_offset: object) -> str:
        return json.dumps({"path": path, "timestamp": 0, "batchId": log_offset})

    # Include batches that span two file listings or none, and some with an invalid file name or last line.
    end_offsets = {
        "0": 12,
        "1": 14,
        "2": 14,
        "3": '"15"',
        "4": "16} x",
        "05": 16,
        ".6.tmp": 16,
        "6\n": 16,
        "7": 17,
        "8": 18,
    }
    common_files = {
        f"offsets/{name}": ["v1", '{"logOffset":19}', f'{{"logOffset":{end}}}']
        for name, end in end_offsets.items()
    }
    common_files |= {
        f"commits/{name}": ["v1", "{}"] for name in ("0", "1", "7", "08", "9" * 19)
    }
    common_files |= {
        "metadata": ['{"id":"q"}'],
        "sources/0/.20.tmp": ["v1", make_entry("file:///hidden", 20)],
    }
    missing_file_entries = [
        make_entry(f"file:///gone/{log_offset}", log_offset)
        for log_offset in (-(2**63), 13, 18, 2**63 - 1)
    ]
    malformed_entries = [
        make_entry(5, 13),
        make_entry(None, 13),
        make_entry("file:///a", 1.0),
        make_entry("file:///b", 2**63),
        missing_file_entries[1][:-1],
    ]

    lines = []
    for topic in _SOURCE_FILE_TOPICS[:5]:
        batched_files = [
            file
            for file in files
            if file["topic"] == topic and file["batch_id"] is not None
        ]
        valid_entries = [
            make_entry(f"file://{file['folder']}/{file['file_name']}", file["batch_id"])
            for file in batched_files
        ]
        source_logs = {
            "sources/0/19.compact": [
                "v1",
                *valid_entries,
                *missing_file_entries,
                *malformed_entries,
            ],
            "sources/0/20": [
                "v1",
                *valid_entries[:2],
                make_entry("file:///gone/13", 20),
            ],
        }
        lines += [
            (topic, name, *line)
            for name, file_lines in (common_files | source_logs).items()
            for line in enumerate(file_lines, 1)
        ]
    string = pa.string()
    return _table(
        lines,
        {
            "topic": string,
            "file_path": string,
            "line_no": pa.int64(),
            "raw_text": string,
        },
    )


def _build_typed_rows(rng: Random) -> pa.Table:
    timestamps = [
        None,
        _START,
        _START + timedelta(microseconds=120_450),
        _START + timedelta(milliseconds=7),
    ]
    doubles = [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        -0.0,
        3.0,
        2.5e7,
        -1.5e-5,
        0.001,
        1 / 3,
    ]
    origin_type = pa.struct([("site", pa.string()), ("rack", pa.int32())])
    return _random_table(
        rng,
        80,
        {
            "row_key": (pa.string(), _TEXTS),
            "sensor_no": (pa.int32(), [None, -(2**31), 4]),
            "counter": (pa.int64(), _IDS),
            "ratio": (pa.float64(), doubles),
            "price": (
                pa.decimal128(18, 4),
                [None, Decimal("0.0000"), Decimal("-99999999999999.9999")],
            ),
            "is_active": (pa.bool_(), [None, True, False]),
            "raw_bytes": (pa.binary(), [None, b"", bytes(range(256))]),
            "due_date": (pa.date32(), [None, date(1969, 12, 31), date(2025, 3, 3)]),
            "seen_at": (_TIMESTAMP_TYPE, timestamps),
            "wall_clock": (pa.timestamp("us"), timestamps),
            "origin": (origin_type, [None, {}, {"site": "é"}, {"site": "", "rack": 2}]),
            "samples": (pa.list_(pa.int32()), [None, [], [None], [1, None, -1]]),
            "attrs": (
                pa.map_(pa.string(), pa.string()),
                [None, [], [("z", None), ("", "é"), ("A", "")]],
            ),
            "remark": (pa.string(), _TEXTS),
        },
    )


def _build_job_configs() -> pa.Table:
    def make_job(
        name,
        topic,
        id_column="record_id",
        source_format="parquet",
        infer_schema=True,
        path="/in/plain",
        max_files="1",
    ):
        return (
            name,
            source_format,
            infer_schema,
            [("path", path), ("maxFilesPerTrigger", max_files)],
            id_column,
            "b:1",
            topic,
            "/c",
        )

    jobs = [
        make_job("b-second-writer", "plain", path="/in/Plain"),
        make_job("a-first-writer", "plain"),
        make_job("a-draft", "plain", id_column="Record_ID"),
        make_job("by-time", "Plain", "event_time", "orc", max_files=None),
        make_job("by-amount", "a.b/c d%*", "amount", infer_schema=False),
        make_job("by-note", "", "note", path="/in/"),
        make_job("no-files", "idle", source_format="orc", path="/in/nothing"),
        make_job("no-path", "007", path=None),
        make_job("no-flag", "007", infer_schema=None),
        make_job("no-topic", None),
        make_job("other-format", "007", source_format="Parquet"),
        make_job("other-topic", "PLAIN"),
    ]
    string = pa.string()
    return _table(
        jobs,
        {
            "job_name": string,
            "source_format": string,
            "explicit_infer_schema": pa.bool_(),
        }
        | {
            "source_options": pa.map_(string, string),
            "id_column": string,
            "bootstrap_servers": string,
        }
        | {"target_topic": string, "checkpoint_dir": string},
    )


def _build_shared_tables(rng: Random) -> dict[str, pa.Table]:
    skewed_key = (pa.int64(), [3] * 20 + list(range(-5, 35)))
    long = (pa.int64(), [None, 0, 2**40])
    string = (pa.string(), _TEXTS)
    double = (pa.float64(), [None, 0.0, 0.04, 17.0, 12345678.9])
    timestamp_ntz = (pa.timestamp("us"), [None, datetime(1995, 1, 1, 2, 3, 4, 567_891)])
    ids = pa.array(range(30), pa.int64())
    event_columns = {
        "event_id": skewed_key,
        "ts": timestamp_ntz,
        "user_id": long,
        "event_type": string,
        "value": double,
        "props": string,
    }
    order_columns = {"o_custkey": long, "o_orderstatus": string, "o_totalprice": double}
    order_columns |= {"o_orderdate": timestamp_ntz, "o_orderpriority": string}
    lineitem_columns = {
        "l_orderkey": skewed_key,
        "l_partkey": long,
        "l_suppkey": long,
        "l_linenumber": (pa.int32(), [None, 1]),
    }
    lineitem_columns |= dict.fromkeys(
        ["l_quantity", "l_extendedprice", "l_discount", "l_tax"], double
    )
    lineitem_columns |= {
        "l_returnflag": string,
        "l_linestatus": string,
        "l_shipdate": timestamp_ntz,
    }
    boundary_size_texts = [
        None,
        "",
        '"' * 8200,
        "é" * 8200,
        *("x" * size for size in range(16360, 16366)),
    ]
    document_columns = {
        "text": (pa.string(), boundary_size_texts),
        "lang": (pa.string(), [None]),
    }
    document_columns |= {
        "source": (pa.string(), [None]),
        "n_chars": (pa.int64(), [None]),
    }
    lineitem = _random_table(rng, 100, lineitem_columns)
    return {
        "events": _random_table(rng, 60, event_columns),
        "orders": _random_table(rng, 30, order_columns).add_column(
            0, "o_orderkey", ids
        ),
        "lineitem": pa.concat_tables([lineitem, lineitem.slice(0, 20)]),
        "documents": _random_table(rng, 30, document_columns).add_column(
            0, "doc_id", ids
        ),
    }
