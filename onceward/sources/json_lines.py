"""The ``json-lines`` format: parse each non-blank line into exactly one row.

Spark's built-in JSON reader explodes an array into several rows, ignores text after an object and partially
parses truncated lines. This format requires exactly one complete object per line. Any other line is *corrupt*:
its raw text goes to ``_corrupt_record`` and it is excluded from schema inference. All fields are preserved:
names are case-sensitive, and empty objects are retained.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from onceward.functions.strict_json import with_json_object
from onceward.runtime.session import infer_json_schema

FORMAT = "json-lines"
CORRUPT_COLUMN = "_corrupt_record"

# This option names a field to parse a second time, as the bigint column ``_integer_id``. A single string
# value widens the field's inferred type to string, which would change the routing of every id.
INTEGER_ID_OPTION = "integerId"
INTEGER_ID_COLUMN = "_integer_id"

# Spark's schema inference drops objects that are always empty, so this placeholder is inserted into each empty one.
# It is single-quoted so that the JSON stays valid when the braces are inside a string literal.
_PLACEHOLDER_NAME = "_onceward_lent"
_PLACEHOLDER_FIELD = f"'{_PLACEHOLDER_NAME}':0"


def corrupt_column(options: Mapping[str, str]) -> str:
    """Return the name of the corrupt record column for these reader options."""
    return options.get("columnNameOfCorruptRecord", CORRUPT_COLUMN)


def with_single_object_flag(lines_df: DataFrame) -> DataFrame:
    """Return ``value`` with a ``whole`` flag that is true if the text is exactly one JSON object."""
    parsed_df = with_json_object(
        lines_df.select("value"), F.col("value"), StructType(), "object"
    )
    return parsed_df.select("value", F.col("object").isNotNull().alias("whole"))


def infer_schema(lines_df: DataFrame) -> StructType:
    """Infer a schema from all valid JSON objects in the text column ``value``."""
    with_placeholders = F.regexp_replace(
        "value", r"\{(?=\s*\})", "{" + _PLACEHOLDER_FIELD
    )
    return _drop_placeholder_fields(
        infer_json_schema(
            with_single_object_flag(lines_df).where("whole").select(with_placeholders)
        )
    )


def parse(
    lines_df: DataFrame, schema: StructType, options: Mapping[str, str]
) -> DataFrame:
    """Parse the text column ``value`` into the columns of ``schema``, preserving partition columns."""
    id_field = options.get(INTEGER_ID_OPTION)
    text = F.col("value")
    json_object = F.col("_object")
    parsed_df = with_json_object(
        lines_df.where(text.rlike(r"\S")), text, schema, "_object"
    )
    partition_columns = [column for column in lines_df.columns if column != "value"]
    columns = [
        F.when(json_object.isNull(), text).alias(corrupt_column(options)),
        "_object.*",
        *partition_columns,
    ]
    if id_field is None:
        return parsed_df.select(*columns)
    with_id_df = with_json_object(
        parsed_df, text, StructType().add(id_field, "long"), "_identity"
    )
    return with_id_df.select(
        *columns, F.col("_identity")[id_field].alias(INTEGER_ID_COLUMN)
    )


def _drop_placeholder_fields(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_drop_placeholder_fields(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    field_types = {
        field.name.replace(_PLACEHOLDER_FIELD, ""): field.dataType
        for field in data_type
        if field.name != _PLACEHOLDER_NAME
    }
    return StructType(
        [
            StructField(name, _drop_placeholder_fields(field_types[name]))
            for name in sorted(field_types)
        ]
    )
