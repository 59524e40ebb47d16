"""Shared test helpers for building small DataFrames, comparing results, and running SQL on DuckDB."""

import io
import itertools
import math
import os
import statistics
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock
from urllib.parse import urlsplit

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotlake.feeds import FEEDS
from lotlake.sources.tables import Layer
from lotlake.sql_specs import get_query_sql, with_shared_steps

TABLES = [*(feed.raw_table for feed in FEEDS), "landing_lines"]

_SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int"}


def data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(root) / scale)


def at(text: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids a Python worker on every action."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted((tuple(map(_with_timezone, row)) for row in rows), key=_sort_key)


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple] | DataFrame) -> None:
    """Assert that rows match in any order, including duplicate counts. Doubles are compared with a tolerance."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame)
        else sort_rows(expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``tables_dir``."""
    conn = duckdb.connect(config={"threads": 2})
    conn.execute("SET TimeZone = 'UTC'")
    for table_path in Path(tables_dir).glob("*.parquet"):
        conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return conn


def run_clean_layer_sql(tables_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared clean-layer CTEs and return its sorted rows."""
    return sort_rows(
        connect_duckdb(tables_dir)
        .sql(with_shared_steps(f"-- uses: shared_clean\n{sql}"))
        .fetchall()
    )


def assert_matches_sql(spark: SparkSession, query: Callable, tables_dir: str) -> None:
    """Assert that the query returns the same columns, types and rows as its reference SQL."""
    actual_df = query(spark, tables_dir)
    expected = connect_duckdb(tables_dir).sql(get_query_sql(query))
    expected_types = [
        _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert actual_df.dtypes == list(
        zip(expected.columns, expected_types)
    ), f"{actual_df.dtypes} != {expected.columns} {expected_types}"
    assert_rows_equal(actual_df, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def get_max_and_median_task_rows(df: DataFrame) -> tuple[int, float]:
    """Return the maximum and median row counts across non-empty tasks in the final stage of ``df``."""
    row_counts = [
        count
        for _, count in collect_sorted_rows(
            df.withColumn("task", spark_partition_id()).groupBy("task").count()
        )
    ]
    return max(row_counts), statistics.median(row_counts)


def list_data_files(table_path: str) -> set[str]:
    """Return the data file paths of a local table, relative to ``table_path``."""
    root = Path(urlsplit(table_path).path)
    return {str(path.relative_to(root)) for path in root.rglob("part-*")}


@contextmanager
def unreadable(directory: str) -> Iterator[None]:
    """Temporarily zero out the data files under a local directory so that reading them fails."""
    original_contents = {
        path: path.read_bytes()
        for path in Path(urlsplit(directory).path).rglob("part-*")
    }
    assert original_contents, f"no data files under {directory}"
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)


def write_landing_files(landing_dir: Path, files: dict[str, str]) -> None:
    """Write ``files``, a mapping of relative path to text content, to the landing directory."""
    for relative_path, text in files.items():
        (landing_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / relative_path).write_bytes(text.encode())


@contextmanager
def crash_once_after(
    layer: Layer, method: str, table: str | None = None
) -> Iterator[None]:
    """Temporarily patch ``method`` to raise a ``staged crash`` error after its first write (to ``table``, if given)."""
    original_write = getattr(layer, method)
    call_counter = itertools.count()

    def write_then_crash(target_table: str, *args: object, **kwargs: object) -> None:
        original_write(target_table, *args, **kwargs)
        if table in (None, target_table) and next(call_counter) == 0:
            raise RuntimeError("staged crash")

    with mock.patch.object(layer, method, write_then_crash):
        yield


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Override Spark session configuration and restore it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _with_timezone(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row: tuple) -> list[tuple]:
    """Build a sort key that compares doubles last, so rounding cannot reorder rows that differ in other columns."""
    exact_keys = [
        (value is not None, value)
        for value in (None if isinstance(value, float) else value for value in row)
    ]
    doubles = [value if isinstance(value, float) else None for value in row]
    return exact_keys + [
        (0, 0) if value is None else (2, 0) if math.isnan(value) else (1, value)
        for value in doubles
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-7, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
