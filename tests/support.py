"""Test helpers for creating small tables, querying them with DuckDB and comparing results."""

from __future__ import annotations

import hashlib
import io
import math
from contextlib import contextmanager, redirect_stdout
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from growthloom.sources.schemas import Table, to_ddl

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``, filling missing columns with null."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def to_dataframe(spark, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows), to_ddl(table.columns))


def write_table(data_dir: Path, table: Table, rows: list[dict]) -> str:
    path = data_dir / f"{table.name}.parquet"
    pq.write_table(to_arrow_table(table, rows), path)
    return str(path)


def load_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


@contextmanager
def setting(spark, key: str, value: object):
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(query)
        names = [column[0] for column in result.description]
        return [dict(zip(names, row)) for row in result.fetchall()]


def hash_to_unit_interval(salt: object, key: object) -> float:
    return int(hashlib.md5(f"{salt}:{key}".encode()).hexdigest()[:8], 16) / 2**32


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], tolerance: float = 1e-8
) -> None:
    """Assert that rows and column names match, ignoring order and comparing floats with relative ``tolerance``."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sort_key = partial(_sort_key, names=list(expected[0]) if expected else [])
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), f"{actual_row} instead of {expected_row}"


def _sort_key(row: dict, names: list[str]) -> tuple:
    """Return non-float values, then floats in column order, so rows sort by keys before computed metrics."""
    values = [row[name] for name in names]
    exact_values = [repr(value) for value in values if not isinstance(value, float)]
    return exact_values, [value for value in values if isinstance(value, float)]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1e4
        )
    return type(actual) is type(expected) and actual == expected
