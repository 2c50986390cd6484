"""Test helpers for building DataFrames and files, and for comparing results."""

import gzip
import math
import os
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error, spark_partition_id, when
from pyspark.sql.types import StructType

from stridebeat.operators.frames import create_literal_df
from stridebeat.sources.datasets import DATASETS

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "FLOAT": "float",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(data_path: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input dataset in `data_path`."""
    connection = duckdb.connect()
    for name in DATASETS:
        path = Path(data_path, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def make_df(spark: SparkSession, schema: StructType, *records: dict) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    assert all(set(record) <= set(schema.names) for record in records)
    return create_literal_df(
        spark, [[r.get(name) for name in schema.names] for r in records], schema
    )


def sorted_rows(rows) -> list[tuple]:
    """Convert a DataFrame or an iterable of rows to sorted tuples, with nulls first."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-10)
    return a == b


def assert_matches_sql(df: DataFrame, sql: str, data_path: str) -> None:
    """Assert that `df` has the same schema and rows as running `sql` in DuckDB on `data_path`."""
    with connect_duckdb(data_path) as connection:
        expected = connection.sql(sql)
        expected_types = [SPARK_TYPES[str(data_type)] for data_type in expected.types]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(df, expected.fetchall())


def sql_rows(sql: str, data_path: str) -> list[tuple]:
    with connect_duckdb(data_path) as connection:
        return connection.sql(sql).fetchall()


def write_files(root: Path, files: dict[str, str]) -> str:
    """Write text files under `root`, compressing those that end in .gz."""
    root.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(root)


@contextmanager
def settings(spark: SparkSession, **values):
    """Temporarily override `spark.sql.*` settings. Underscores in keyword names become dots."""
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in values.items()
    }
    original_values = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def unregister_tables(spark: SparkSession, database: str) -> None:
    """Drop catalog entries but keep data files, simulating a new session without a metastore."""
    for table in spark.catalog.listTables(database):
        if not table.isTemporary:
            object_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
            spark.sql(f"DROP {object_type} {database}.{table.name}")


def get_input_files(df: DataFrame) -> set[Path]:
    return {Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()}


def expect_task_failure():
    """Return a context manager that expects the error injected by `inject_task_failure`."""
    return pytest.raises(Exception, match="broken on purpose")


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Wrap `df` so that evaluating it raises an error inside a Spark task."""
    error_expr = when(spark_partition_id() >= 0, raise_error("broken on purpose"))
    return df.repartition(2).filter(error_expr.cast("boolean"))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def query_name(parameter) -> str:
    """Return the pytest ID for one element of a (query, SQL) parameter pair."""
    return getattr(parameter, "__name__", "sql")
