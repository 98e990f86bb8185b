"""Helpers for comparing Spark query results with DuckDB reference results."""

import math
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rentloom.catalog import all_queries

QUERIES = all_queries()


def get_reference_sql(name: str) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    module = import_module(QUERIES[name].__module__.replace(".queries", ".sql"))
    return getattr(module, name.upper(), None)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def plan_of(df: DataFrame) -> str:
    """Return the physical plan, including AQE changes if the DataFrame has been executed."""
    return df._jdf.queryExecution().executedPlan().toString()


def sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by a key that tolerates floating-point rounding error."""

    def sort_key(row: tuple) -> list[str]:
        exact_values = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return exact_values + [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def _values_match(got: object, expected: object) -> bool:
    if isinstance(got, float) and isinstance(expected, float):
        both_nan = math.isnan(got) and math.isnan(expected)
        return both_nan or math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-9)
    return got == expected and type(got) is type(expected)


def assert_same_rows(df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order."""
    assert df.columns == expected.column_names
    actual_rows = sorted_rows(df.toArrow())
    expected_rows = sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)
