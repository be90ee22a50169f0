"""Helpers for building small DataFrames and comparing results regardless of row order."""

import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from colsight.operators.joins import BROADCAST_SETTING
from colsight.sources.portal import SCHEMAS

NO_BROADCASTS = {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow so that later actions do not need a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def values_frame(spark: SparkSession, values: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with a single `cell_value` column."""
    return frame(spark, [(value,) for value in values], "cell_value string")


def extracts_frame(
    spark: SparkSession, columns: Mapping[str, Iterable[tuple]]
) -> DataFrame:
    """Create a value-count DataFrame for dataset 'd' from each column's (value, freq) pairs."""
    rows = [("d", name, *pair) for name, pairs in columns.items() for pair in pairs]
    return frame(spark, rows, SCHEMAS["column_values"])


def write_tree(root: Path, files: Mapping[str, str]) -> None:
    """Write text files under `root`, preserving their line endings."""
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())


def snapshot(directory: Path) -> dict[str, tuple[int, int]]:
    """Return each file's inode and modification time, for detecting rewrites."""
    return {
        path.name: (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in directory.iterdir()
    }


def data_folder(name: str) -> str:
    """Return the path of the named data directory under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in `data_dir` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as plain tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""
    actual_rows, expected_rows = (
        sorted(rows, key=_row_sort_key)
        for rows in (collect_rows(actual), map(tuple, expected))
    )
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{actual_rows[len(expected_rows):][:3]} != {expected_rows[len(actual_rows):][:3]}"


def assert_matches_sql(actual: pa.Table, query: str, data_dir: str) -> None:
    """Assert that `actual` has the same columns and rows as the result of a DuckDB query."""
    columns, rows = run_sql(query, data_dir)
    assert actual.column_names == columns
    assert_rows(actual, rows)


def run_selected_concurrently(
    request: pytest.FixtureRequest, param_name: str, job: Callable[[str], DataFrame]
) -> dict[str, Future]:
    """Run `job` in a thread pool for each value of `param_name` among the selected tests.

    Query planning dominates runtime on small inputs, so running jobs concurrently is much faster.
    """
    test_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    names = [params[param_name] for params in test_params if param_name in params]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(lambda job_name: job(job_name).toArrow(), name)
            for name in names
        }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _row_sort_key(row: tuple) -> tuple:
    normalized = [int(field) if isinstance(field, Decimal) else field for field in row]
    non_float_keys = [
        repr(field) for field in normalized if not isinstance(field, float)
    ]
    return non_float_keys, [f"{field:.6e}" for field in row if isinstance(field, float)]


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
