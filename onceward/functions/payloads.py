"""Serialize rows to JSON messages and deserialize messages to typed rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

from onceward.functions.strict_json import with_json_object

# Pinned so that a replay in another session produces identical bytes.
_JSON_DEFAULTS = {"timeZone": "UTC", "ignoreNullFields": "true"}

# The default timestamp formats truncate to milliseconds; these preserve microseconds.
MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Strict parsing rejects even a quoted "NaN" in a payload, so these types are parsed separately.
_FLOAT_OR_NESTED_TYPES = (FloatType, DoubleType, StructType, ArrayType, MapType)


def to_payload(row: Column | str, options: Mapping[str, str] | None = None) -> Column:
    """Serialize a struct to compact JSON, preserving field order and omitting nulls."""
    return F.to_json(row, {**_JSON_DEFAULTS, **(options or {})})


def from_payload(
    payload: Column | str, schema: DataType, options: Mapping[str, str] | None = None
) -> Column:
    """Deserialize a payload that is known to be well formed. The inverse of ``to_payload``."""
    return F.from_json(payload, schema, {**_JSON_DEFAULTS, **(options or {})})


def digest(value: Column | str) -> Column:
    """Return a message's SHA-256 hash, so comparisons shuffle 32 bytes instead of the full message."""
    return F.unhex(F.sha2(value, 256))


def utf8_text(column_name: str) -> Column:
    """Decode a binary column to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(F.col(column_name).cast("string"))


def decode_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse each topic record's ``msg_value`` into the columns of ``schema`` and add ``status``.

    A topic can contain arbitrary data from any producer, so bad values never raise. The status is
    ``no_value`` for null, ``ok`` for exactly one JSON object in valid UTF-8, and ``malformed`` otherwise.
    A missing or mistyped field becomes null without affecting the other fields.
    """
    text = utf8_text("msg_value")
    parsed = F.col("_object")
    strict_schema, columns = StructType(), {}
    for field in schema:
        if isinstance(field.dataType, _FLOAT_OR_NESTED_TYPES):
            columns[field.name] = from_payload(
                F.when(parsed.isNotNull(), text), StructType([field])
            )[field.name]
        else:
            # Read timestamps as strings, since Spark would interpret any number as epoch seconds.
            strict_schema.add(
                field.name,
                StringType() if field.dataType == TimestampType() else field.dataType,
            )
            columns[field.name] = parsed[field.name].try_cast(field.dataType)
    status = (
        F.when(F.col("msg_value").isNull(), "no_value")
        .when(parsed.isNull(), "malformed")
        .otherwise("ok")
    )
    return (
        with_json_object(records, text, strict_schema, "_object")
        .withColumns({"status": status, **columns})
        .drop("_object")
    )
