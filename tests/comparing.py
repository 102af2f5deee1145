"""Helpers for comparing Spark results with DuckDB reference queries and inspecting query plans."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sensorlake.schemas import DATASETS


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in DATASETS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the SQL result, ignoring row order and float rounding."""
    actual = _normalize_and_sort(result_df.toArrow())
    expected = _normalize_and_sort(run_sql(sql, data_dir))
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _normalize_and_sort(table: pa.Table) -> pa.Table:
    """Drop time zones and sort the rows, using floating-point columns as the last sort keys."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    table = pa.table(columns, table.column_names)
    sort_keys = {}
    for name in sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    ):
        column = table[name]
        sort_keys[name] = (
            pc.list_value_length(column) if pa.types.is_list(column.type) else column
        )
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"lengths differ in {name}"
        _assert_same_values(name, actual.flatten(), expected.flatten())
        return
    assert actual.type == expected.type, f"types differ in {name}"
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.drop_null(),
            expected.drop_null(),
            1e-9,
            1e-9,
            equal_nan=False,
            err_msg=name,
        )
    else:
        assert actual.equals(expected), f"{name} differs:{actual.diff(expected)[:500]}"
