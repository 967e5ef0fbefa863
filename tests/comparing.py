"""Helpers for comparing a DataFrame with DuckDB's result over the same tables."""

from __future__ import annotations

import importlib
from collections import Counter
from collections.abc import Callable
from contextlib import redirect_stdout
from functools import cache
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from onceward.catalog import QUERIES


def discover_queries() -> dict[str, tuple[Callable, str | None]]:
    """Map each query name to its function and the reference SQL, if any, from its ``_sql`` module."""
    return {
        name: (
            query,
            getattr(
                importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
            ),
        )
        for name, query in QUERIES.items()
    }


@cache
def run_sql(folder: Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in folder.glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as tuples, with timestamps converted to naive UTC."""
    table = _strip_time_zones(table)
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = _strip_time_zones(actual), _strip_time_zones(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual_values, expected_values = (
        Counter(to_tuples(table.drop_columns(float_columns)))
        for table in (actual, expected)
    )
    extra = list(actual_values - expected_values)
    missing = list(expected_values - actual_values)
    assert not extra and not missing, f"surplus {extra[:3]}, lacking {missing[:3]}"

    sort_keys = [
        (name, "ascending") for name in actual.schema.names if name not in float_columns
    ]
    for name in float_columns:
        actual_values, expected_values = (
            table.sort_by(sort_keys)[name] for table in (actual, expected)
        )
        assert actual_values.is_null() == expected_values.is_null()
        assert actual_values.drop_null().to_pylist() == pytest.approx(
            expected_values.drop_null().to_pylist(), rel=1e-9, abs=1e-6
        )


def _strip_time_zones(table: pa.Table | DataFrame) -> pa.Table:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, table.schema.names)
