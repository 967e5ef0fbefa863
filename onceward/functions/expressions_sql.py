"""DuckDB expressions for partition routing and payload serialization.

The ``*_sql`` modules are Spark-independent reference implementations of the queries, which tests
compare with the Spark results. The library itself never runs them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

_UINT32_MASK = 0xFFFFFFFF


def _chain_expressions(value: str, *steps: str) -> str:
    """Apply each SQL expression in ``steps`` in order, binding ``x`` to the previous result."""
    for step in steps:
        value = f"list_transform([{value}], lambda x: {step})[1]"
    return value


def _multiply_uint32(factor: int) -> str:
    return f"(x * {factor}::UBIGINT) & {_UINT32_MASK}"


def _rotate_left(bits: int) -> str:
    return f"((x << {bits}) | (x >> {32 - bits})) & {_UINT32_MASK}"


def _murmur3(value: str, words: str, length: str) -> str:
    """Build SQL for the signed 32-bit Murmur3 hash (seed 42) of a list of unsigned words."""
    mixed_word = _chain_expressions(
        "word",
        _multiply_uint32(0xCC9E2D51),
        _rotate_left(15),
        _multiply_uint32(0x1B873593),
    )
    mixed_state = _chain_expressions(
        f"xor(state, {mixed_word})",
        _rotate_left(13),
        f"(x * 5 + {0xE6546B64}) & {_UINT32_MASK}",
    )
    final_hash = _chain_expressions(
        f"xor(list_reduce({words}, lambda state, word: {mixed_state}, 42::UBIGINT), ({length})::UBIGINT)",
        "xor(x, x >> 16)",
        _multiply_uint32(0x85EBCA6B),
        "xor(x, x >> 13)",
        _multiply_uint32(0xC2B2AE35),
        "xor(x, x >> 16)::BIGINT",
        f"x - (x >> 31) * {_UINT32_MASK + 1}",
    )
    return f"CASE WHEN {value} IS NULL THEN 42 ELSE {final_hash} END"


def _blob_to_bytes(blob: str) -> str:
    return f"list_transform(regexp_extract_all(hex({blob}), '..'), lambda pair: ('0x' || pair)::UBIGINT)"


def hash_bigint(value: str) -> str:
    words = f"[({value} & {_UINT32_MASK})::UBIGINT, (({value} >> 32) & {_UINT32_MASK})::UBIGINT]"
    return _murmur3(value, words, "8")


def hash_text(value: str) -> str:
    """Build SQL for a string's Murmur3 hash. As in Spark, each tail byte is hashed as a separate signed word."""
    full_word = "x[i] | (x[i + 1] << 8) | (x[i + 2] << 16) | (x[i + 3] << 24)"
    words = _chain_expressions(
        _blob_to_bytes(f"encode({value})"),
        f"list_transform(range(1, len(x) - 2, 4), lambda i: {full_word}) || "
        f"list_transform(x[len(x) // 4 * 4 + 1:], lambda b: b + (b >> 7) * {0xFFFFFF00})",
    )
    return _murmur3(value, words, f"strlen({value})")


def positive_modulo(dividend: str, width: str | int) -> str:
    return f"((({dividend}) % {width} + {width}) % {width})::INTEGER"


def crc32(blob: str) -> str:
    """Build SQL for a blob's IEEE CRC-32. Each set bit XORs in the polynomial, shifted by the byte's remaining bits."""
    polynomial = 0xEDB88320
    step, term = "crc >> 8", polynomial
    for bit in reversed(range(8)):
        step = f"xor({step}, ((xor(crc, byte) >> {bit}) & 1) * {term}::UBIGINT)"
        term = (term >> 1) ^ (term & 1) * polynomial
    return f"xor(list_reduce({_blob_to_bytes(blob)}, lambda crc, byte: {step}, {_UINT32_MASK}::UBIGINT), {_UINT32_MASK})::BIGINT"


def plain(value: str) -> str:
    return f"{value}::VARCHAR"


def text(value: str) -> str:
    return f"CASE WHEN {value} IS NOT NULL THEN to_json({value})::VARCHAR END"


def binary(value: str) -> str:
    return text(f"to_base64({value})")


def zoneless(value: str, fraction: str = "%g") -> str:
    return text(f"strftime({value}, '%Y-%m-%dT%H:%M:%S.{fraction}')")


def instant(value: str, fraction: str = "%g") -> str:
    return zoneless(utc_timestamp(value), f"{fraction}Z")


def double(value: str) -> str:
    """Format a double with the fewest digits, using scientific notation for nonzero magnitudes >= 10^7 or < 0.001."""
    digits = f"trim(regexp_replace(split_part({value}::VARCHAR, 'e', 1), '[-.]', '', 'g'), '0')"
    mantissa = _chain_expressions(
        digits, "x[1] || '.' || coalesce(nullif(x[2:], ''), '0')"
    )
    exponent = f"split_part(printf('%.16e', {value}), 'e', 2)::INTEGER"
    return f"""CASE WHEN isnan({value}) THEN '"NaN"'
        WHEN isinf({value}) THEN if({value} > 0, '"Infinity"', '"-Infinity"')
        WHEN {value} = 0 OR (abs({value}) >= 0.001 AND abs({value}) < 1e7) THEN {value}::VARCHAR
        ELSE if({value} < 0, '-', '') || {mantissa} || 'E' || {exponent} END"""


def json_object(
    field_encoders: Mapping[str, Callable[[str], str]], of: str = ""
) -> str:
    """Serialize the named columns to a compact JSON object using their encoders, omitting null fields."""
    fields = ", ".join(
        f"""'"{name}":' || {encode(of + name)}"""
        for name, encode in field_encoders.items()
    )
    return f"'{{' || concat_ws(',', {fields}) || '}}'"


def utc_timestamp(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def json_object_or_null(value: str) -> str:
    """Build SQL that returns ``value`` if it is exactly one JSON object, and null otherwise."""
    return f"CASE WHEN try(json_type({value})) = 'OBJECT' THEN {value} END"


def json_integer_field(document: str, name: str) -> str:
    is_integer = f"json_type({document}, '$.{name}') IN ('BIGINT', 'UBIGINT')"
    return (
        f"CASE WHEN {is_integer} THEN try_cast({document} ->> '$.{name}' AS BIGINT) END"
    )


DATA_FIELD_ENCODERS = {
    "record_id": plain,
    "account_id": plain,
    "event_time": instant,
    "kind": text,
    "amount": plain,
    "note": text,
}

ORDER_FIELD_ENCODERS = {
    "o_orderkey": plain,
    "o_custkey": plain,
    "o_orderstatus": text,
    "o_totalprice": double,
    "o_orderdate": zoneless,
    "o_orderpriority": text,
}

LINEITEM_FIELD_ENCODERS = {
    **dict.fromkeys(["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber"], plain),
    **dict.fromkeys(["l_quantity", "l_extendedprice", "l_discount", "l_tax"], double),
    **dict.fromkeys(["l_returnflag", "l_linestatus"], text),
    "l_shipdate": zoneless,
}


def typed_payload(fraction: str = "%g") -> str:
    """Serialize a ``typed_rows`` row to JSON. ``fraction`` is ``%g`` for milliseconds or ``%f`` for microseconds."""
    origin = json_object({"site": text, "rack": plain}, of="origin.")
    return json_object(
        {
            "row_key": text,
            "sensor_no": plain,
            "counter": plain,
            "ratio": double,
            "price": plain,
            "is_active": plain,
            "raw_bytes": binary,
            "due_date": text,
            "seen_at": lambda value: instant(value, fraction),
            "wall_clock": lambda value: zoneless(value, fraction),
            "origin": lambda value: f"CASE WHEN {value} IS NOT NULL THEN {origin} END",
            "samples": text,
            "attrs": text,
            "remark": text,
        }
    )
