"""Helpers to read and write the standard tables without Spark and to compare results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from marketlens.schemas import TABLE_SCHEMAS
from marketlens.sources.tables import table_path


def write_file(path: Path | str, table: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table])), path
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for table, rows in tables.items():
        write_file(table_path(str(folder), table), table, rows)
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert the rows are equal, ignoring order and floating-point rounding error."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        rows_match = row.keys() == expected_row.keys() and all(
            _values_match(row[c], expected_row[c]) for c in row
        )
        assert rows_match, f"got {row}, expected {expected_row}"


def _row_sort_key(row: dict) -> tuple:
    exact_fields = [
        (c, repr(v))
        for c, v in sorted(row.items())
        if not isinstance(v, float | dict | list)
    ]
    return exact_fields, [v for _, v in sorted(row.items()) if isinstance(v, float)]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-280) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
