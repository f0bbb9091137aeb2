"""Compare Spark and DuckDB results as multisets of rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(query))


def to_sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return sorted rows, casting temporal values to epoch offsets to avoid zones and year limits."""
    columns = []
    for column in _to_arrow(table).columns:
        is_temporal = pa.types.is_temporal(column.type)
        normalized = (
            column.cast(f"int{column.type.bit_width}") if is_temporal else column
        )
        columns.append(normalized.to_pylist())
    return sorted(zip(*columns, strict=True), key=_sort_key)


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that the rows match in any order, including duplicates, within a float tolerance."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for got, wanted in zip(actual_rows, expected_rows, strict=False):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    actual: pa.Table | DataFrame, query: str, data_dir: str | Path
) -> None:
    """Assert that ``actual`` has the same schema and rows as the DuckDB query result."""
    actual = _to_arrow(actual)
    expected = run_sql(query, data_dir)
    assert _schema_signature(actual) == _schema_signature(expected)
    assert_same_rows(actual, expected)


def _to_arrow(table: pa.Table | DataFrame) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
