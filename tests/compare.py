"""Helpers for comparing Spark results with DuckDB results or plain Python rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the DuckDB query result."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        columns = [(name, _DUCKDB_TYPES[dtype]) for name, dtype in actual.dtypes]
        assert columns == list(
            zip(expected.columns, map(str, expected.types), strict=True)
        )
        assert_same_rows(actual, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_same_value, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _same_value(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def assert_referential_integrity(
    before: dict[str, list[Row]], after: dict[str, list[Row]]
) -> None:
    """Assert that no rows are lost and that new rows have valid primary and foreign keys.

    New IDs must be unique and greater than all existing IDs. Foreign keys must reference the first row for their
    natural key.
    """
    inserted = {}
    for table_name, rows in after.items():
        old_ids, ids = {row.id for row in before[table_name]}, {row.id for row in rows}
        inserted[table_name] = [row for row in rows if row.id not in old_ids]
        assert old_ids <= ids and len(ids) == len(rows)
        assert min(ids - old_ids, default=math.inf) > max(old_ids, default=0)

    first_id_by_brand = {
        row.brand: row.id for row in sorted(after["brands"], reverse=True)
    }
    first_id_by_sku = {
        row.sku_id: row.id for row in sorted(after["skus"], reverse=True)
    }
    assert {row.fk_brand_id for row in inserted["skus"]} <= set(
        first_id_by_brand.values()
    )
    for row in (
        inserted["sku_prices"] + inserted["sku_ratings"] + inserted["sku_history"]
    ):
        assert row.fk_sku_id == first_id_by_sku[row.sku_id]
