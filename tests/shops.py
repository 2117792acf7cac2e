"""Helpers for building small shop datasets. Rows specify only the columns relevant to a test."""

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.comparing import ALL_TABLES
from tillbook.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    RETURNS,
    SHOP_TABLES,
    Table,
)
from tillbook.sources.tables import Shop

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(4,2)": pa.decimal128(4, 2),
}

_DEFAULT_SALE = {
    "customer_id": 1,
    "product_id": "P1",
    "order_date": date(2024, 6, 1),
    "cost_price": 0,
    "quantity": 1,
    "unit_price": 10,
    "discount": 0,
}


def create_arrow_table(table: Table, rows: Sequence[Mapping]) -> pa.Table:
    def build_column(name: str, data_type: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, _ARROW_TYPES[data_type])

    return pa.table(
        {field.name: build_column(field.name, field.type) for field in table.fields}
    )


def create_df(spark: SparkSession, table: Table, rows: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def write_tables(source_dir: Path, tables: Mapping[Table, Sequence[Mapping]]) -> str:
    """Write all source tables as Parquet files. Omitted tables are written with no rows."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])),
            source_dir / f"{table.name}.parquet",
        )
    return str(source_dir)


def build_tables(
    sales: Sequence[Mapping], returns: Sequence[Mapping] = ()
) -> dict[Table, list[dict]]:
    """Build the five shop tables from denormalized sales, with one order per sale by default."""
    items = [
        {"item_id": i, "order_id": f"O{i}", **_DEFAULT_SALE, **sale}
        for i, sale in enumerate(sales, start=1)
    ]
    for item in items:
        item.setdefault("customer_name", f"Customer {item['customer_id']}")
        item.setdefault("product_name", f"Product {item['product_id']}")

    def build_parent_rows(table: Table) -> list[dict]:
        first_item_by_key = {item[table.key]: item for item in reversed(items)}
        return [item for key, item in first_item_by_key.items() if key is not None]

    return {
        **{table: build_parent_rows(table) for table in (CUSTOMERS, PRODUCTS, ORDERS)},
        ITEMS: items,
        RETURNS: [{"return_id": i, **row} for i, row in enumerate(returns, start=1)],
    }


def build_shop(
    spark: SparkSession, sales: Sequence[Mapping], returns: Sequence[Mapping] = ()
) -> Shop:
    tables = build_tables(sales, returns)
    return Shop(*(create_df(spark, table, tables[table]) for table in SHOP_TABLES))


def values(df: DataFrame, *columns: str, by: str | None = None) -> list:
    """Collect ``columns`` as scalars or tuples, sorted on ``by`` if given, else on ``columns``."""
    rows = df.orderBy(*([by] if by else columns)).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]
