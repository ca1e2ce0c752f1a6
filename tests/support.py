"""Helpers for writing test tables, reading results and comparing rows."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthline.schemas import TABLES


def _to_arrow_table(name, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(TABLES[name])))


def write_tables(folder, **tables):
    """Write each input table as a single Parquet file, empty unless rows are given, and return the directory path."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def append_table_file(folder, name, rows):
    """Append a Parquet part file to a table directory to simulate a streaming source."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(folder)


@cache
def load_tables(folder):
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in TABLES
    }


def run_sql(folder, statement):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_rows(df):
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected):
    """Assert that rows match as multisets, with the same column order and a 1e-9 relative tolerance for floats."""

    def sort_key(row):
        return [str(value) for value in row.values() if not isinstance(value, float)]

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert actual_row == {
            name: pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for name, value in expected_row.items()
        }
    assert len(actual) == len(expected)


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(action, cases):
    """Run an action per case in threads that share the Spark session, as in a scheduler. Return a future per case."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(action, case) for case in cases}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
