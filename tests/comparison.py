"""Helpers for getting expected results and comparing tables regardless of row order."""

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa

from vacancyflow.sources.tables import TABLES, table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(table_path(data_dir, table))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def read_documented_columns() -> dict[str, list[str]]:
    """Return each query's columns as listed in docs/queries.md."""
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    rows = re.findall(r"^\| `(\w+)` \|.*\| (.*) \|$", markdown, re.MULTILINE)
    return {name: columns.split(", ") for name, columns in rows}


def _drop_timezone(table: pa.Table) -> pa.Table:
    naive_fields = [
        pa.field(
            f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        )
        for f in table.schema
    ]
    return table.cast(pa.schema(naive_fields))


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_key,
        [f"{value:.7g}" for value in row if isinstance(value, float)],
        repr(row),
    )


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def to_sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows in a deterministic order, with timestamps in UTC."""
    return sorted(
        zip(*(column.to_pylist() for column in _drop_timezone(table).columns)),
        key=_row_sort_key,
    )


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    schemas = [
        [(field.name, field.type) for field in _drop_timezone(table).schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_same_rows(to_sorted_rows(actual), to_sorted_rows(expected))
