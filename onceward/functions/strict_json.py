"""Strict parsing of text that must be exactly one JSON object.

Spark's parser is permissive: it ignores content after the first value and returns partial results
for truncated input. This module provides the strict validation audits need without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from onceward.runtime.sizing import repartition_small_input

VARIANT_MAP_TYPE = MapType(StringType(), VariantType())

_SENTINEL_FIELD = "_onceward_seal"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
    "timeZone": "UTC",
}


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a one-row generator so Catalyst cannot inline it into downstream filters."""
    return F.explode(F.array(value))


def with_json_object(
    df: DataFrame, text: Column, schema: DataType, output_column: str
) -> DataFrame:
    """Add ``text`` parsed with ``schema`` (a struct or map type), or null unless it is exactly one object.

    A mistyped field becomes null without affecting the others. Spark flags both type mismatches and syntax
    errors as corrupt records, so flagged text is reparsed with an empty schema to distinguish them.
    """

    def extract_valid_object(parsed: Column) -> Column:
        elements = parsed["found"]
        start_hash, end_hash = (
            F.get(elements, index)[_SENTINEL_FIELD].try_cast("long") for index in (0, 2)
        )
        sentinels_match = (
            (F.size(elements) == 3)
            & (start_hash == end_hash)
            & (end_hash == F.xxhash64("_text"))
        )
        has_valid_syntax = (
            parsed["broken"].isNull()
            | _parse_with_sentinels("_text", StructType())["broken"].isNull()
        )
        return F.when(sentinels_match & has_valid_syntax, F.get(elements, 1))

    # Same technique as ``pushdown_barrier``; the lambda lets ``extract_valid_object`` reuse one parse result.
    validated = F.explode(
        F.transform(
            F.array(_parse_with_sentinels("_text", schema)), extract_valid_object
        )
    )
    return (
        repartition_small_input(df)
        .withColumn("_text", text)
        .withColumn(output_column, validated)
        .drop("_text")
    )


def _parse_with_sentinels(text_column: str, schema: DataType) -> Column:
    """Parse a three-element array: the text between two sentinel objects containing its hash.

    The end sentinel is the third element only if the text is complete and has no trailing content. The start
    sentinel is lost if the text closes the array and opens another.
    """
    if isinstance(schema, StructType):
        schema = StructType([*schema, StructField(_SENTINEL_FIELD, LongType())])
    sentinel = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":'),
        F.xxhash64(text_column).cast("string"),
        F.lit("}"),
    )
    wrapped = F.concat(
        F.lit('{"found":['),
        sentinel,
        F.lit(","),
        text_column,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    wrapper_schema = (
        StructType().add("found", ArrayType(schema)).add("broken", "string")
    )
    return F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)
