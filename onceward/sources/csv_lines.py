"""The ``csv-lines`` format: parse each non-empty, non-header line into exactly one row.

Spark's built-in CSV reader parses ``12,50`` as 1250, rounds excess decimals and skips whitespace-only lines. This
format requires exactly the declared fields, each castable to its type without loss. Any other line is *corrupt*: all
its fields are null and its raw text goes to ``_corrupt_record``. Empty fields are null, whitespace is not trimmed,
and multiline fields are not supported. Fields may be quoted, with embedded quotes escaped by doubling.

The options ``header``, ``sep``, ``quote``, ``timestampFormat``, ``dateFormat``, ``timeZone`` (default UTC) and
``columnNameOfCorruptRecord`` use the same names as Spark's.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StructType,
    TimestampType,
)
from pyspark.sql.streaming import DataStreamReader

from onceward.functions.strict_json import pushdown_barrier
from onceward.sources.json_lines import corrupt_column

FORMAT = "csv-lines"

# Read each line as a single field by using Unicode noncharacters as the separator and quote.
_WHOLE_LINE_OPTIONS = {
    "sep": "\ufffe\uffff",
    "quote": "\uffff",
    "escape": "\uffff",
    "multiLine": True,
    "mode": "FAILFAST",
}


def load(
    reader: DataFrameReader | DataStreamReader,
    schema: StructType,
    options: Mapping[str, str],
) -> DataFrame:
    """Load and parse CSV files. Skipping headers requires Spark's CSV reader, which reads each file in one task."""
    if str(options.get("header")).lower() == "true":
        lines_df = reader.load(
            format="csv", schema="value string", **_WHOLE_LINE_OPTIONS
        )
    else:
        lines_df = reader.load(format="text")
    return parse(lines_df, schema, options)


def parse(
    lines_df: DataFrame, schema: StructType, options: Mapping[str, str]
) -> DataFrame:
    """Parse the text column ``value`` into the columns of ``schema``, preserving partition columns."""
    separator = options.get("sep", ",")
    quote = options.get("quote", '"')
    sep_re, quote_re = (
        rf"\x{{{ord(character):X}}}" for character in (separator, quote)
    )
    field_re = f"({quote_re}(?:[^{quote_re}]++|{quote_re}{quote_re})*+{quote_re}|(?!{quote_re})[^{sep_re}]*+){sep_re}"
    line = F.concat("value", F.lit(separator))
    fields = F.when(
        line.rlike(rf"\A(?:{field_re}){{{len(schema)}}}\z"),
        F.regexp_extract_all(line, F.lit(field_re), 1),
    )

    def unquote(text: Column) -> Column:
        inner = F.replace(
            F.substring(text, 2, F.length(text) - 2), F.lit(2 * quote), F.lit(quote)
        )
        return (
            F.when(text.isin("", 2 * quote), None)
            .when(text.startswith(quote), inner)
            .otherwise(text)
        )

    texts, values = F.col("_texts"), F.col("_values")
    typed = F.struct(
        *(
            _cast_lossless(texts[i], field.dataType, options).alias(field.name)
            for i, field in enumerate(schema)
        )
    )
    cast_checks = (
        texts[i].isNull() | values[name].isNotNull()
        for i, name in enumerate(schema.names)
    )
    parsed_df = (
        lines_df.where(F.col("value") != "")
        .withColumn("_texts", pushdown_barrier(F.transform(fields, unquote)))
        .withColumn("_values", pushdown_barrier(typed))
        .withColumn(
            "_row", F.when(reduce(and_, cast_checks, texts.isNotNull()), values)
        )
    )
    corrupt_record = F.when(F.col("_row").isNull(), F.col("value")).alias(
        corrupt_column(options)
    )
    return parsed_df.select(
        "_row.*",
        corrupt_record,
        *(name for name in lines_df.columns if name != "value"),
    )


def _cast_lossless(
    text: Column, data_type: DataType, options: Mapping[str, str]
) -> Column:
    """Cast ``text`` to ``data_type``, returning null if the value cannot be represented exactly."""
    if isinstance(data_type, IntegralType):
        text = F.when(text.rlike(r"\A[+-]?\d+\z"), text)
    elif isinstance(data_type, DecimalType):
        text = F.when(
            text.rlike(rf"\A[+-]?(?=\.?\d)\d*(\.\d{{0,{data_type.scale}}}0*)?\z"), text
        )
    elif isinstance(data_type, TimestampType):
        pattern = options.get("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        return F.try_to_timestamp(
            F.concat(text, F.lit(f" {options.get('timeZone', 'UTC')}")),
            F.lit(f"{pattern} VV"),
        )
    elif isinstance(data_type, DateType):
        return F.try_to_date(text, options.get("dateFormat", "yyyy-MM-dd"))
    return text.try_cast(data_type)
