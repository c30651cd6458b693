"""Helpers for comparing job results with reference SQL run by DuckDB over the same files."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each Parquet table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(result: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset, for comparisons that ignore order but count duplicates."""
    return Counter(to_tuples(result))


def assert_same_result(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, with a small tolerance for floating-point values."""
    actual = actual_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    exact_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not all(actual[name].equals(expected[name]) for name in exact_cols):
        actual_values = to_multiset(actual.select(exact_cols))
        expected_values = to_multiset(expected.select(exact_cols))
        raise AssertionError(
            f"unexpected rows: {list(actual_values - expected_values)[:3]}; missing rows: {list(expected_values - actual_values)[:3]}"
        )
    for name in set(actual.column_names) - set(exact_cols):
        for actual_values, expected_values in zip(
            actual[name].to_pylist(), expected[name].to_pylist()
        ):
            assert actual_values == expected_values or math.isclose(
                actual_values, expected_values, rel_tol=1e-9, abs_tol=1e-12
            ), name
