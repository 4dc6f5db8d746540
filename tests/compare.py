"""Helpers for comparing Spark results with DuckDB results or with each other."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barsignals.sources.tables import SCHEMAS


def run_duckdb_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return pa.table(connection.sql(sql))


def assert_same_table(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert equal columns, types and rows, ignoring row order; floats match within tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert _column_types(actual) == _column_types(expected)
    assert len(actual) == len(expected)
    for name in expected.column_names:
        left, right = actual[name].combine_chunks(), expected[name].combine_chunks()
        if pa.types.is_list(right.type):
            assert (
                left.value_lengths().to_pylist() == right.value_lengths().to_pylist()
            ), name
            left, right = left.flatten(), right.flatten()
        if pa.types.is_floating(right.type):
            assert left.is_null().equals(right.is_null()), name
            left, right = (
                pc.fill_null(array, 0.0).to_numpy() for array in (left, right)
            )
            np.testing.assert_allclose(left, right, tolerance, tolerance, False, name)
        else:
            mismatches = [
                p for p in zip(left.to_pylist(), right.to_pylist()) if p[0] != p[1]
            ]
            assert (
                not mismatches
            ), f"{name}: {len(mismatches)} differ, such as {mismatches[:3]}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-float columns first so that floating-point error cannot reorder rows."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
