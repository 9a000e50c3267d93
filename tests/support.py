"""Helpers for building test inputs and comparing results with expected rows or reference SQL."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roastledger.sources.feeds import Feed

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
DUCKDB_TYPES = {
    "array<string>": "VARCHAR[]",
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
}


def _to_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows, padding short rows with nulls."""
    columns = [column.replace("`", "").split() for column in schema.split(",")]
    arrow_schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, schema: str | Feed, rows: Iterable[Sequence]
) -> DataFrame:
    schema = schema.schema if isinstance(schema, Feed) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_parquet_file(path: Path, feed: Feed, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(feed.schema, rows), path)


def add_row_ids(rows: Iterable[Sequence], start: int = 1) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows, start)]


def get_test_data_dir(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-6)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
):
    """Assert that the rows match, ignoring order and allowing for floating-point error."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the result of running `sql` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        actual_schema = [
            (name, DUCKDB_TYPES[dtype]) for name, dtype in result_df.dtypes
        ]
        expected_schema = list(zip(expected.columns, map(str, expected.types)))
        assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
        assert_rows_equal(result_df, expected.fetchall())
