"""Helpers for running reference SQL and comparing results regardless of row order."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB with each table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, optionally selecting only `columns`."""
    if isinstance(table, DataFrame):
        table = (table.select(*columns) if columns else table).toArrow()
    elif columns:
        table = table.select(columns)
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows_equal(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    """Assert rows match, including duplicates. Doubles use a tolerance, and NaN equals NaN."""
    actual_rows = (
        sorted(actual, key=_sort_key) if isinstance(actual, list) else rows(actual)
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        is_match = left == right or (
            len(left) == len(right) and all(map(_is_close, left, right))
        )
        assert is_match, f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str, inexact_columns: Sequence[str] = ()
) -> None:
    """Assert columns, types and rows match the SQL. `inexact_columns` need only be non-null."""
    result = actual.toArrow()
    expected_table = run_sql(sql, data_dir)
    assert result.select(inexact_columns).to_pandas().notna().all(axis=None)
    actual_table = result.drop_columns(inexact_columns)
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.schema.types == expected_table.schema.types
    assert_rows_equal(rows(actual_table), rows(expected_table))


def remove_last_commit(checkpoint_path: str) -> None:
    """Delete each stream's latest commit to simulate a crash just after writing its last batch."""
    for commits_dir in Path(checkpoint_path).rglob("commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right


def _sort_key(row: tuple) -> list:
    def value_sort_key(value) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, round(value, 6))
        return (1, value)

    return [value_sort_key(value) for value in row]
