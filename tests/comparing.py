"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = [
        tuple(
            value.timestamp() if isinstance(value, datetime) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    ]
    non_float_mask = [not pa.types.is_floating(field.type) for field in table.schema]
    return sorted(
        rows,
        key=lambda row: (
            repr([value for value, keep in zip(row, non_float_mask) if keep]),
            repr(row),
        ),
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        if pa.types.is_primitive(expected_field.type) and not pa.types.is_timestamp(
            expected_field.type
        ):
            assert actual_field.type == expected_field.type, actual_field.name
    assert actual.num_rows == expected.num_rows
    row_pairs = zip(_sorted_rows(actual), _sorted_rows(expected))
    mismatches = [
        (left, right)
        for left, right in row_pairs
        if not all(map(_values_equal, left, right))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:2]}"


def assert_same_rows(actual, expected) -> None:
    """Compare two DataFrames using ``assert_same_table``."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def values(df, *columns: str) -> list:
    """Collect ``df`` as sorted tuples of ``columns``, or as sorted scalars for a single column."""
    rows = sorted(
        df.select(*(columns or df.columns)).collect(),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def list_parquet_files(folder: str) -> set[str]:
    """List the committed Parquet files under ``folder``. Spark generates new file names on every write."""
    paths = (path.relative_to(folder) for path in Path(folder).rglob("*.parquet"))
    return {
        str(path) for path in paths if not {"_staged", "_retired"} & set(path.parts)
    }
