"""Helpers for comparing Spark results with DuckDB results on the same Parquet tables."""

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB. Tables are preloaded because Parquet predicate pushdown uses statistics that omit NaN."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{path.stem}\b", sql):
                connection.from_arrow(pq.read_table(path)).create(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(item) for item in value]
    if value is None or value != value:
        return int(value is None), 0
    return 2, float(f"{value:.10e}") if isinstance(value, float) else value


def _values_equal(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return (math.isnan(left) and math.isnan(right)) or math.isclose(
            left, right, rel_tol=1e-9, abs_tol=1e-12
        )
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order. NaN equals NaN, and doubles are compared with a tolerance."""
    actual = actual.collect() if isinstance(actual, DataFrame) else list(actual)
    expected = expected.collect() if isinstance(expected, DataFrame) else list(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_equal(left, right), f"{left} is not {right}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    expected = expected.select(actual.column_names)
    for left, right in zip(actual.schema, expected.schema):
        assert (
            left.type.id == right.type.id
        ), f"{left.name} is {left.type}, not {right.type}"
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )
