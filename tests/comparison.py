"""Helpers for comparing Spark results with DuckDB or other Spark results, ignoring row order."""

import datetime
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from skytrace.sources.dataset import TABLE_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files), hive_partitioning=False).create_view(name)
    return connection


def _normalize_value(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.8e}" for value in row if isinstance(value, float)
    ]


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(a)
            and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with timestamps normalized to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(map(_normalize_value, table.to_pylist()), key=_sort_key)


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    assert actual.columns == list(expected.schema.names)
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for row, other in zip(actual_rows, expected_rows):
        assert _close(
            row, other
        ), f"{len(actual_rows)} and {len(expected_rows)} rows:\n{row}\n{other}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    with connect(data_dir) as connection:
        assert_same_rows(actual, connection.sql(statement).to_arrow_table())


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(statement).fetchall()
