"""Row-by-row Python reference implementations of routing, encoding and offset assignment for tests."""

from __future__ import annotations

import json
import struct
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from onceward.sources.tables import DATA_COLUMNS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_UINT32_MASK = 0xFFFFFFFF


def load(folder: Path, name: str) -> list[dict]:
    return pq.read_table(folder / f"{name}.parquet").to_pylist()


def murmur3(value) -> int:
    if value is None:
        return 42
    if isinstance(value, datetime):
        value = (value - EPOCH) // timedelta(microseconds=1)
    if isinstance(value, Decimal):
        value = int(value.scaleb(-value.as_tuple().exponent))
    data = value.encode() if isinstance(value, str) else struct.pack("<q", value)
    state = 42
    for word in struct.unpack(f"<{len(data) // 4}i{len(data) % 4}b", data):
        state ^= (
            _rotate_left(word * 0xCC9E2D51 & _UINT32_MASK, 15) * 0x1B873593
            & _UINT32_MASK
        )
        state = (_rotate_left(state, 13) * 5 + 0xE6546B64) & _UINT32_MASK
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & _UINT32_MASK
    return state - (state >> 31 << 32)


def _rotate_left(word: int, bits: int) -> int:
    return (word << bits | word >> 32 - bits) & _UINT32_MASK


def route(value, width: int = 16) -> int:
    return murmur3(value) % width


def compact(value) -> str:
    """Serialize a value to compact JSON, matching Spark's output."""
    if isinstance(value, dict):
        members = (
            f"{compact(name)}:{compact(member)}"
            for name, member in value.items()
            if member is not None
        )
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    if isinstance(value, datetime):
        return f'"{value.astimezone(UTC).replace(tzinfo=None).isoformat(timespec="milliseconds")}Z"'
    if isinstance(value, Decimal):
        return str(value)
    if isinstance(value, str):
        return '"' + "".join(map(_escape_json_char, value)) + '"'
    return json.dumps(value)


def _escape_json_char(character: str) -> str:
    if character < " " and character not in "\b\t\n\f\r":
        return f"\\u{ord(character):04X}"
    return json.dumps(character, ensure_ascii=False)[1:-1]


def payload(row: dict) -> str:
    return compact({name: row[name] for name in DATA_COLUMNS})


def whole_object(text: str | bytes | None) -> dict | None:
    def reject_non_finite(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(
            text.decode() if isinstance(text, bytes) else text,
            parse_constant=reject_non_finite,
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def as_bigint(value) -> int | None:
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def nulls_first(value) -> tuple:
    return (0,) if value is None else (1, value)


def expected_topic_records(*batches: Iterable[tuple], width: int = 16) -> list[tuple]:
    """Return the ``(partition_no, log_offset, id, payload)`` records expected from batches of ``(id, payload)``."""
    end_offsets, records = Counter(), []
    for batch in batches:
        for id_value, text in sorted(
            batch, key=lambda message: (nulls_first(message[0]), message[1])
        ):
            partition_no = route(id_value, width)
            records.append((partition_no, end_offsets[partition_no], id_value, text))
            end_offsets[partition_no] += 1
    return sorted(records)
