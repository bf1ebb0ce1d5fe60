"""Compare Spark results with literal rows or with the result of a SQL definition."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def list_data_files(directory: str) -> set[str]:
    """List data files under ``directory``. Spark never reuses names, so rewrites are detectable."""
    return {str(path) for path in Path(directory).rglob("part-*")}


def connect(data_dir: str):
    """Open a DuckDB connection with a view per table in ``data_dir`` and disk spill disabled."""
    connection = duckdb.connect(config={"temp_directory": "", "memory_limit": "4GB"})
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.read_parquet(str(files)).create_view(table.stem)
    return connection


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, types))
        expected = result.fetchall()
    assert_rows(df, expected)
    return len(expected)


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> list:
    def value_key(value) -> tuple:
        if value is None or value != value:
            return (0, str(value))
        if isinstance(value, float):
            return (1, float(f"{value:.9g}"))
        return (1, str(value) if isinstance(value, list) else value)

    return [value_key(value) for value in row]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
