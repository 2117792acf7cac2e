"""Helpers for comparing Spark results with equivalent SQL queries."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillbook.schemas import (
    CUSTOMER_INTAKE,
    ITEM_ENTRIES,
    ITEM_INTAKE,
    ORDER_UPDATES,
    SHOP_TABLES,
)

ALL_TABLES = (*SHOP_TABLES, ORDER_UPDATES, CUSTOMER_INTAKE, ITEM_INTAKE, ITEM_ENTRIES)


def run_duckdb_sql(query: str, source_dir: str) -> pa.Table:
    """Run a query in DuckDB with the tables in ``source_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in ALL_TABLES:
            connection.read_parquet(f"{source_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and small floating-point errors."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"

    floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in floats_last:
        matches = _values_match(
            actual[field.name], expected[field.name].cast(field.type)
        )
        for index in np.flatnonzero(~matches)[:1]:
            actual_row, expected_row = (
                t.slice(index, 1).to_pylist() for t in (actual, expected)
            )
            raise AssertionError(f"{field.name} differs:\n{actual_row}\n{expected_row}")


def _values_match(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    both_null = pc.and_(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        return both_null | np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-10, atol=1e-10
        )
    return both_null | pc.equal(actual, expected).fill_null(False).to_numpy()
