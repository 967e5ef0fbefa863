"""Tests for JSON payload serialization and deserialization."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from onceward.functions.payloads import (
    MICROSECOND_TIMESTAMP_OPTIONS,
    decode_records,
    to_payload,
)
from onceward.runtime.session import create_local_dataframe, session_settings
from tests.by_hand import whole_object
from tests.comparing import to_tuples

ALL_TYPE_EXPRESSIONS = [
    "1L AS whole",
    "'é\"\\n' AS text",
    "array(6.55D, 1e7, double('NaN'), -0.0D) AS doubles",
    "1.50 AS exact",
    "binary('ab') AS bytes",
    "DATE '2024-01-02' AS day",
    "TIMESTAMP '2024-01-01 00:00:07.179900Z' AS instant",
    "TIMESTAMP_NTZ '2024-01-01 00:00:07.179900' AS clock",
    "named_struct('a', int(NULL), 'b', array(1, NULL)) AS nested",
    "map('z', NULL, 'a', 'x') AS pairs",
    "string(NULL) AS nothing",
]


def decoded(spark, payloads: list[bytes | None], schema: str) -> list[tuple]:
    records_df = create_local_dataframe(
        spark, [(payload,) for payload in payloads], "msg_value binary"
    )
    return to_tuples(
        decode_records(records_df, StructType.fromDDL(schema)).drop("msg_value")
    )


def test_wire_format_is_independent_of_session_config(spark):
    with session_settings(spark, {"spark.sql.jsonGenerator.ignoreNullFields": "false"}):
        payload = (
            spark.range(1)
            .selectExpr(*ALL_TYPE_EXPRESSIONS)
            .select(to_payload(F.struct("*")))
            .first()[0]
        )
    assert payload == (
        '{"whole":1,"text":"é\\"\\n","doubles":[6.55,1.0E7,"NaN",-0.0],"exact":1.50,"bytes":"YWI=",'
        '"day":"2024-01-02","instant":"2024-01-01T00:00:07.179Z","clock":"2024-01-01T00:00:07.179",'
        '"nested":{"b":[1,null]},"pairs":{"z":null,"a":"x"}}'
    )


def test_all_types_round_trip_with_microsecond_timestamps(spark):
    df = spark.range(1).selectExpr(*ALL_TYPE_EXPRESSIONS)
    records_df = df.select(
        to_payload(F.struct("*"), MICROSECOND_TIMESTAMP_OPTIONS)
        .cast("binary")
        .alias("msg_value")
    )
    assert repr(
        to_tuples(decode_records(records_df, df.schema).select(*df.columns))
    ) == repr(to_tuples(df))


def test_only_single_complete_json_object_is_valid(spark):
    # Use every substring of a synthetic document to cover all truncation points at both ends.
    document = '[{"id":"é\\n"}],"b":[{"id":1,"c":{}},{"id":[2]}] '.encode()
    payloads = [
        document[start:end]
        for end in range(len(document) + 1)
        for start in range(end + 1)
    ]
    payloads += [
        b'{"id":"x","a":"\\q"}',
        b'{"id":01}',
        b'{"id":1,}',
        b'{"id":NaN}',
        b'{"a":"\t"}',
        b"null",
    ]
    payloads += [
        b'{}],"found":[{"id":9}',
        b'{}],"found":[{},{"id":9}',
        b'{},{}],"other":[{}',
    ]

    expected = [
        ("malformed" if whole_object(payload) is None else "ok") for payload in payloads
    ]
    assert [status for status, _ in decoded(spark, payloads, "id long")] == expected


def test_type_mismatch_nulls_only_affected_field(spark):
    payloads = [
        b'{"id":"7","at":"2025-03-03T08:15:00.120Z","amount":1.5}',
        b'{"id":{"id":7},"at":1741000000000,"amount":2}',
        b'{"amount":1e30,"at":"soon","id":-9223372036854775808}',
        b'{"id":9223372036854775808,"ID":7}',
        b'{"id":7.0}',
        b'{"id":7,"amount":1.5',
        None,
    ]
    assert decoded(spark, payloads, "id long, at timestamp, amount decimal(12, 2)") == [
        ("ok", None, datetime(2025, 3, 3, 8, 15, 0, 120_000), Decimal("1.50")),
        ("ok", None, None, Decimal("2.00")),
        ("ok", -(2**63), None, None),
        ("ok", None, None, None),
        ("ok", None, None, None),
        ("malformed", None, None, None),
        ("no_value", None, None, None),
    ]


def test_nested_type_mismatch_is_not_an_error(spark):
    payloads = [
        b'{"pairs":{"a":1,"b":"x","c":3},"list":[1,"x"],"id":7}',
        b'{"pairs":[],"list":{},"id":8}',
    ]
    rows = decoded(spark, payloads, "id long, list array<int>, pairs map<string, int>")
    assert [row[:2] for row in rows] == [("ok", 7), ("ok", 8)]
