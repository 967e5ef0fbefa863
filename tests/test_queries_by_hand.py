"""Check queries with no SQL equivalent against Python reference implementations or invariants."""

from __future__ import annotations

import csv
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import chain, filterfalse, groupby

from onceward.drills import queries as drills
from onceward.jobs import queries as jobs
from onceward.profiles import queries as profiles
from onceward.sources.tables import DATA_COLUMNS
from onceward.streaming import queries as streaming
from tests.by_hand import (
    EPOCH,
    compact,
    as_bigint,
    load,
    payload,
    route,
    expected_topic_records,
    whole_object,
)
from tests.comparing import discover_queries, to_tuples

MILLISECOND = timedelta(milliseconds=1)


def test_every_query_without_sql_is_tested_here():
    untested = [
        name
        for name, (_, sql) in discover_queries().items()
        if not sql and f"test_{name}" not in globals()
    ]
    assert untested == []


def test_ingest_json_job(spark, folder):
    messages, corrupt = _parse_json_messages(load(folder, "json_lines"))
    expected = [
        (*record[:3], record[2:] in corrupt, record[3])
        for record in expected_topic_records(messages + corrupt)
    ]
    assert sorted(to_tuples(jobs.ingest_json_job(spark, str(folder)))) == expected


def test_recover_after_schema_drift(spark, folder):
    lines = load(folder, "json_lines")
    first_file = min((line["file_name"] for line in lines), default=None)
    first_lines = [line for line in lines if line["file_name"] == first_file]
    later_lines = [line for line in lines if line["file_name"] != first_file]

    expected = expected_topic_records(
        chain(*_parse_json_messages(first_lines)),
        chain(*_parse_json_messages(later_lines, beside=first_lines)),
    )
    records = to_tuples(
        drills.recover_after_schema_drift(spark, str(folder)).drop("batch_id")
    )
    assert sorted(records) == [
        (partition, offset, text) for partition, offset, _, text in expected
    ]


def _parse_json_messages(
    rows: list[dict], beside: Sequence[dict] = ()
) -> tuple[list[tuple], list[tuple]]:
    """Return ``(id, payload)`` lists for valid and corrupt lines. ``beside`` only affects schema inference."""
    lines = [row["raw_text"] for row in rows if row["raw_text"].strip()]
    objects = [obj for obj in map(whole_object, lines) if obj is not None]
    coerced = _coerce_to_common_type(
        objects + [whole_object(row["raw_text"]) for row in beside]
    )
    messages = [
        (as_bigint(obj.get("record_id")), compact(coerced[i]))
        for i, obj in enumerate(objects)
    ]
    return messages, [
        (None, compact({"_corrupt_record": line}))
        for line in lines
        if whole_object(line) is None
    ]


def _coerce_to_common_type(values: list) -> list:
    """Coerce values to a common type, sorting object fields by name at every nesting level."""
    value_types = {type(value) for value in values if value is not None}
    if value_types == {dict}:
        names = sorted({name for value in values for name in value or {}})
        columns = {
            name: _coerce_to_common_type([(value or {}).get(name) for value in values])
            for name in names
        }
        return [
            value and {name: columns[name][i] for name in names}
            for i, value in enumerate(values)
        ]
    if value_types == {list}:
        elements = iter(
            _coerce_to_common_type(
                [element for value in values for element in value or []]
            )
        )
        return [value and [next(elements) for _ in value] for value in values]
    if len(value_types) <= 1:
        return values
    convert = (
        float
        if value_types == {int, float}
        else lambda value: value if isinstance(value, str) else compact(value)
    )
    return [None if value is None else convert(value) for value in values]


def test_ingest_csv_job(spark, folder, quarantined):
    lines = sorted(
        (row["file_name"], row["line_no"], row["raw_text"])
        for row in load(folder, "csv_lines")
    )
    files = groupby((line for line in lines if line[2]), key=lambda line: line[0])
    data = [text for _, file in files for _, _, text in list(file)[1:]]

    expected = expected_topic_records(
        (row["record_id"], payload(row)) for row in map(_parse_csv_row, data) if row
    )
    assert sorted(to_tuples(jobs.ingest_csv_job(spark, str(folder)))) == [
        (p, o, text) for p, o, _, text in expected
    ]
    assert Counter(row["_corrupt_record"] for row in quarantined()) == Counter(
        filterfalse(_parse_csv_row, data)
    )


def _parse_csv_row(line: str) -> dict | None:
    def parse_bigint(field: str) -> int:
        if field != field.strip() or as_bigint(int(field)) is None:
            raise ValueError(field)
        return int(field)

    def parse_timestamp(field: str) -> datetime:
        return datetime.strptime(field, "%d.%m.%Y %H:%M:%S").replace(tzinfo=UTC)

    def parse_amount(field: str) -> Decimal:
        if not re.fullmatch(r"-?\d{1,10}(\.\d\d?)?", field):
            raise ValueError(field)
        return Decimal(field).quantize(Decimal("0.01")) + 0

    try:
        fields = next(csv.reader([line], delimiter=";", strict=True))
        columns = zip(
            DATA_COLUMNS,
            (parse_bigint, parse_bigint, parse_timestamp, str, parse_amount, str),
            fields,
            strict=True,
        )
        return {
            name: convert(field) if field else None for name, convert, field in columns
        }
    except (ValueError, csv.Error):
        return None


def test_ingest_configured_jobs(spark, folder):
    partition_counts = {
        row["topic"]: row["partition_count"] for row in load(folder, "topics")
    }
    folders = {row["file_id"]: row["folder"] for row in load(folder, "source_files")}
    source_rows = load(folder, "source_rows")
    expected, assigned_topics = Counter(), set()
    for job in sorted(load(folder, "job_configs"), key=lambda job: job["job_name"]):
        path, topic = dict(job["source_options"] or []).get("path"), job["target_topic"]
        is_valid = None not in (path, *job.values()) and job["source_format"] in (
            "parquet",
            "orc",
        )
        if (
            is_valid
            and job["id_column"] in DATA_COLUMNS
            and topic in partition_counts.keys() - assigned_topics
        ):
            assigned_topics.add(topic)
            expected.update(
                (
                    job["job_name"],
                    topic,
                    route(row[job["id_column"]], partition_counts[topic]),
                    payload(row),
                )
                for row in source_rows
                if folders.get(row["file_id"]) == path
            )

    records = to_tuples(jobs.ingest_configured_jobs(spark, str(folder)))
    assert (
        Counter(
            (job, topic, partition, text) for job, topic, partition, _, text in records
        )
        == expected
    )
    _assert_consecutive_offsets((record[1:3], record[3]) for record in records)


def test_rate_limited_batches(spark, folder):
    source_rows = load(folder, "source_rows")
    records = sorted(to_tuples(jobs.rate_limited_batches(spark, str(folder))))

    sent = Counter(
        (partition, record_id, text) for partition, _, _, record_id, text in records
    )
    assert sent == Counter(
        (route(row["record_id"]), row["record_id"], payload(row)) for row in source_rows
    )
    batches = _assert_delivered_in_batches(records)
    assert len(batches) >= (4 if source_rows else 0)
    assert all(batches)


def test_stream_dedup_delivery(spark, folder):
    first_batch_ids = {}
    candidate_payloads = defaultdict(set)
    for batch_id, rows in enumerate(_read_rows_by_load_date(folder)):
        for row in rows:
            if (
                row["record_id"] is not None
                and first_batch_ids.setdefault(row["record_id"], batch_id) == batch_id
            ):
                candidate_payloads[row["record_id"]].add(payload(row))

    records = sorted(to_tuples(streaming.stream_dedup_delivery(spark, str(folder))))
    assert sorted(
        (record_id, batch_id) for _, _, batch_id, record_id, _ in records
    ) == sorted(first_batch_ids.items())
    assert all(text in candidate_payloads[record_id] for *_, record_id, text in records)
    _assert_delivered_in_batches(records)


def test_stream_dedup_within_watermark(spark, folder):
    first_batch_ids = {}
    required_payloads = set()
    max_event_ms = None
    for batch_id, rows in enumerate(_read_rows_by_load_date(folder)):
        events = [
            (payload(row), (row["event_time"] - EPOCH) // MILLISECOND)
            for row in rows
            if row["event_time"]
        ]
        for text, event_ms in events:
            is_late = max_event_ms is not None and event_ms <= max_event_ms - 86_400_000
            if first_batch_ids.setdefault(text, batch_id) == batch_id and not is_late:
                required_payloads.add(text)
        max_event_ms = max(
            [event_ms for _, event_ms in events]
            + [max_event_ms] * (max_event_ms is not None),
            default=None,
        )

    records = sorted(
        to_tuples(streaming.stream_dedup_within_watermark(spark, str(folder)))
    )
    sent = {text: batch_id for _, _, batch_id, text in records}
    assert len(sent) == len(records)
    assert required_payloads <= sent.keys() and sent.items() <= first_batch_ids.items()
    _assert_delivered_in_batches(
        [(*row[:3], whole_object(row[3]).get("record_id"), row[3]) for row in records]
    )


def test_approx_distinct_ids(spark, folder):
    ids = defaultdict(list)
    for record in load(folder, "topic_records"):
        ids[record["topic"]].append(
            as_bigint((whole_object(record["msg_value"]) or {}).get("record_id"))
        )

    result = to_tuples(profiles.approx_distinct_ids(spark, str(folder)))
    assert sorted(row[0] for row in result) == sorted(ids)
    for topic, record_count, id_count, estimate in result:
        non_null_ids = [value for value in ids[topic] if value is not None]
        assert (record_count, id_count) == (len(ids[topic]), len(non_null_ids))
        assert abs(estimate - len(set(non_null_ids))) <= max(
            0.05 * len(set(non_null_ids)), 2
        )


def test_approx_payload_sizes(spark, folder):
    topics = {row["file_id"]: row["topic"] for row in load(folder, "source_files")}
    sizes = defaultdict(list)
    for row in load(folder, "source_rows"):
        if row["file_id"] in topics:
            sizes[topics[row["file_id"]]].append(len(payload(row).encode()))

    result = to_tuples(profiles.approx_payload_sizes(spark, str(folder)))
    assert sorted(row[0] for row in result) == sorted(sizes)
    for topic, count, total_bytes, max_bytes, *percentiles in result:
        assert (count, total_bytes, max_bytes) == (
            len(sizes[topic]),
            sum(sizes[topic]),
            max(sizes[topic]),
        )
        _assert_percentiles(percentiles, sizes[topic])


def test_approx_delivery_latency(spark, folder):
    latencies = defaultdict(list)
    for record in load(folder, "topic_records"):
        if event_time := (whole_object(record["msg_value"]) or {}).get("event_time"):
            latency = record["sent_at"] - datetime.fromisoformat(event_time)
            latencies[record["topic"], record["sent_at"].date()].append(
                latency // MILLISECOND
            )

    result = to_tuples(profiles.approx_delivery_latency(spark, str(folder)))
    assert sorted(row[:2] for row in result) == sorted(latencies)
    for topic, day, count, max_latency, *percentiles in result:
        assert (count, max_latency) == (
            len(latencies[topic, day]),
            max(latencies[topic, day]),
        )
        _assert_percentiles(percentiles, latencies[topic, day])


def test_approx_hot_keys(spark, folder):
    counts = Counter(
        row["account_id"]
        for row in load(folder, "source_rows")
        if row["account_id"] is not None
    )
    hot_keys = [
        (account, count, route(account))
        for account, count in counts.items()
        if count * 100 >= counts.total()
    ]
    assert sorted(to_tuples(profiles.approx_hot_keys(spark, str(folder)))) == sorted(
        hot_keys
    )


def _read_rows_by_load_date(folder) -> list[list[dict]]:
    rows = sorted(load(folder, "source_rows"), key=lambda row: row["load_date"])
    return [list(group) for _, group in groupby(rows, key=lambda row: row["load_date"])]


def _assert_consecutive_offsets(positions) -> None:
    for _, group in groupby(sorted(positions), key=lambda position: position[0]):
        offsets = [offset for _, offset in group]
        assert offsets == list(range(len(offsets)))


def _assert_delivered_in_batches(records: list[tuple]) -> list[list[tuple]]:
    """Group messages by batch ID, check partitions and offsets against the reference, and return the batches."""
    batches = [
        [] for _ in range(max((record[2] for record in records), default=-1) + 1)
    ]
    for _, _, batch_id, id_value, text in records:
        batches[batch_id].append((id_value, text))
    assert [(*record[:2], *record[3:]) for record in records] == expected_topic_records(
        *batches
    )
    return batches


def _assert_percentiles(estimates: list[int], values: list[int]) -> None:
    values = sorted(values)
    assert estimates == sorted(estimates)
    for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99), strict=True):
        ranks = range(
            bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
        )
        assert any(
            abs(rank - quantile * len(values)) <= 0.002 * len(values) + 1
            for rank in ranks
        )
