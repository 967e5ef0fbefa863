"""Column helpers for input DataFrames with arbitrary column names and null or duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY_COLUMNS = ["id_hash", "text_hash"]


def named(name: str) -> Column:
    """Return the column with exactly this name, even if the name contains dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(text_column: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(named(text_column).cast("string"), F.lit(""))


def row_key(id_column: str, text_column: str) -> dict[str, Column]:
    """Build ``ROW_KEY_COLUMNS``: two non-null hashes that distinguish documents with duplicate or null ids."""
    return {
        "id_hash": F.xxhash64(named(id_column)),
        "text_hash": F.xxhash64(text_or_empty(text_column)),
    }


def nest_input_columns(docs: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``doc`` struct to avoid name collisions with ``temp_columns``."""
    return docs.select(
        F.struct("*").alias("doc"),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def nested_text_or_empty(text_column: str) -> Column:
    """Like ``text_or_empty``, but for a DataFrame returned by ``nest_input_columns``."""
    return F.coalesce(F.col("doc").getField(text_column).cast("string"), F.lit(""))


def unnest_input_columns(rows: DataFrame, /, **outputs: Column) -> DataFrame:
    """Flatten the ``doc`` struct and add ``outputs``. An output replaces any input column of the same name."""
    new_columns = {name.lower(): column.alias(name) for name, column in outputs.items()}
    input_columns = [
        new_columns.pop(name.lower(), F.col("doc")[name].alias(name))
        for name in rows.schema["doc"].dataType.names
    ]
    return rows.select(*input_columns, *new_columns.values())
