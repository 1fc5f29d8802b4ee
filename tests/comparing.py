"""Helpers for comparing a job's output with its reference SQL query, run in DuckDB."""

import math
import tomllib
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillbook.definitions import sql_for


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    conn.sql("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(str(table_path)).create_view(table_path.stem)
    return conn


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, with timestamps converted to naive UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return sorted_rows(zip(*columns))


def sorted_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=_sort_key)


def get_reference_rows(name: str, data_dir: str | Path) -> list[dict]:
    """Run the named reference query on the tables in ``data_dir`` and return its rows."""
    with connect(data_dir) as conn:
        result = conn.sql(sql_for(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_columns(df: DataFrame, name: str, schema_path: Path) -> None:
    """Assert that column names, types and order match the named schema in a TOML file."""
    expected_schema = StructType.fromDDL(tomllib.loads(schema_path.read_text())[name])
    assert df.schema.simpleString() == expected_schema.simpleString()


def assert_matches_reference(df: DataFrame, name: str, data_dir: str | Path) -> None:
    with connect(data_dir) as conn:
        assert_matches(df, conn.sql(sql_for(name)))


def assert_matches(df: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert equal columns and rows, ignoring row order. Only floats are compared approximately."""
    assert df.columns == expected.columns
    actual_rows = rows_of(df)
    expected_rows = sorted_rows(expected.fetchall())
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return value == other
