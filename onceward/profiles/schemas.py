"""Profile the effects of schema inference and JSON serialization on a source."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from onceward.functions.payloads import from_payload, to_payload
from onceward.functions.strict_json import (
    VARIANT_MAP_TYPE,
    pushdown_barrier,
    with_json_object,
)
from onceward.operators.joins import lookup_join
from onceward.runtime.scratch import materialize_if_needed

# One bit flag per JSON type, so the types of any set of values can be aggregated with a bitwise OR.
_INTEGER, _FRACTION, _BOOLEAN, _ARRAY, _OBJECT, _TEXT = (1 << bit for bit in range(6))

_TYPE_FLAG_BY_VARIANT = {
    "VOID": 0,
    "BIGINT": _INTEGER,
    "DECIMAL": _FRACTION,
    "DOUBLE": _FRACTION,
    "BOOLEAN": _BOOLEAN,
    "ARRAY": _ARRAY,
    "OBJECT": _OBJECT,
    "STRING": _TEXT,
}

# Any other combination of types falls back to string.
_TYPE_NAME_BY_FLAGS = {
    _INTEGER: "bigint",
    _FRACTION: "double",
    _INTEGER | _FRACTION: "double",
    _BOOLEAN: "boolean",
    _ARRAY: "array",
    _OBJECT: "struct",
}


def infer_field_types(lines_df: DataFrame) -> DataFrame:
    """Infer the type of each top-level JSON field, with counts of the lines where it is present and non-null."""
    return _summarize_fields(_explode_json_fields(lines_df), "field_name").select(
        "field_name",
        _type_name("sorts").alias("inferred_type"),
        "present_lines",
        "filled_lines",
    )


def detect_schema_drift(lines_df: DataFrame) -> DataFrame:
    """Return the fields whose inferred type in a single file differs from their type across the directory."""
    file_types_df = materialize_if_needed(
        _summarize_fields(
            _explode_json_fields(lines_df).where(F.col("sort") != 0),
            "file_name",
            "field_name",
        )
    )
    folder_types_df = file_types_df.groupBy("field_name").agg(
        F.bit_or("sorts").alias("all_sorts")
    )
    return (
        lookup_join(file_types_df, folder_types_df, ["field_name"])
        .select(
            "file_name",
            "field_name",
            _type_name("sorts").alias("file_type"),
            _type_name("all_sorts").alias("folder_type"),
            "filled_lines",
        )
        .where(F.col("file_type") != F.col("folder_type"))
    )


def count_round_trip_changes(
    df: DataFrame, json_options: dict[str, str] | None = None
) -> DataFrame:
    """Count each column's non-null values (``filled``) and the values altered by a JSON round trip (``changed``)."""
    round_trip = from_payload(to_payload("sent", json_options), df.schema, json_options)
    comparison_df = df.select(F.struct("*").alias("sent")).withColumn(
        "back", pushdown_barrier(round_trip)
    )
    original, decoded = F.col("sent"), F.col("back")
    counts = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count(original[field.name]).alias("filled"),
            F.count_if(
                ~_null_safe_equals(
                    original[field.name], decoded[field.name], field.dataType
                )
            ).alias("changed"),
        )
        for field in df.schema
    )
    return comparison_df.agg(F.array(*counts).alias("columns")).select(
        F.inline("columns")
    )


def _explode_json_fields(lines_df: DataFrame) -> DataFrame:
    """Return ``file_name, field_name, sort`` (the type flag) per field of each line that is a single JSON object."""
    fields_df = with_json_object(
        lines_df, F.col("raw_text"), VARIANT_MAP_TYPE, "members"
    ).select(
        "file_name",
        F.reverse(F.map_keys("members")).alias("last_first"),
        F.posexplode("members").alias("index", "field_name", "value"),
    )
    # Keep the last value of a duplicate key, matching Spark's JSON reader.
    is_last = F.array_position("last_first", F.col("field_name")) == F.size(
        "last_first"
    ) - F.col("index")
    typed_df = fields_df.where(is_last).withColumn(
        "type", pushdown_barrier(F.schema_of_variant("value"))
    )
    type_flags = (
        F.when(F.col("type").startswith(name), flag)
        for name, flag in _TYPE_FLAG_BY_VARIANT.items()
    )
    return typed_df.select(
        "file_name", "field_name", F.coalesce(*type_flags).alias("sort")
    )


def _summarize_fields(fields_df: DataFrame, *group_cols: str) -> DataFrame:
    return fields_df.groupBy(*group_cols).agg(
        F.bit_or("sort").alias("sorts"),
        F.count("*").alias("present_lines"),
        F.count_if(F.col("sort") != 0).alias("filled_lines"),
    )


def _type_name(flags_col: str) -> Column:
    type_names = (
        F.when(F.col(flags_col) == mask, name)
        for mask, name in _TYPE_NAME_BY_FLAGS.items()
    )
    return F.coalesce(*type_names, F.lit("string"))


def _null_safe_equals(left: Column, right: Column, data_type: DataType) -> Column:
    """Build a recursive null-safe equality check that supports maps, which Spark cannot compare natively."""
    if isinstance(data_type, StructType):
        contents_equal = reduce(
            and_,
            (
                _null_safe_equals(left[f.name], right[f.name], f.dataType)
                for f in data_type
            ),
        )
    elif isinstance(data_type, ArrayType):
        matches = F.zip_with(
            left, right, lambda a, b: _null_safe_equals(a, b, data_type.elementType)
        )
        contents_equal = (F.size(left) == F.size(right)) & ~F.array_contains(
            matches, False
        )
    elif isinstance(data_type, MapType):
        matches = F.map_zip_with(
            left, right, lambda _, a, b: _null_safe_equals(a, b, data_type.valueType)
        )
        same_keys = (F.size(left) == F.size(matches)) & (
            F.size(right) == F.size(matches)
        )
        contents_equal = same_keys & ~F.array_contains(F.map_values(matches), False)
    else:
        return left.eqNullSafe(right)
    return F.when(
        left.isNull() | right.isNull(), left.isNull() & right.isNull()
    ).otherwise(contents_equal)
