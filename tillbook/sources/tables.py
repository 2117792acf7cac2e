"""Read the shop's source tables from a folder of ``<table name>.parquet`` datasets."""

from __future__ import annotations

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.files import read_parquet
from tillbook.operators.joins import get_distinct_keys
from tillbook.schemas import SHOP_TABLES, Table
from tillbook.session import SKEW_JOIN_SETTINGS, run_concurrently, set_defaults
from tillbook.workspace import stage


class Shop(NamedTuple):
    """The five source tables. Queries assume that the first column of each is a unique key."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    items: DataFrame
    returns: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.items.sparkSession

    def rows_of(self, table: Table) -> DataFrame:
        return self[SHOP_TABLES.index(table)]

    def with_orders_up_to(self, cutoff_date: date) -> Shop:
        """Return a copy that excludes orders whose date is null or after ``cutoff_date``."""
        return self._replace(
            orders=self.orders.filter(F.col("order_date") <= cutoff_date)
        )

    def behind(self, items: DataFrame) -> Shop:
        """Return a ``Shop`` restricted to the given materialized line items and related rows.

        Each table is scanned once, and the filtered result is staged for downstream joins.
        """
        order_ids = get_distinct_keys(items, "order_id")
        product_ids = get_distinct_keys(items, "product_id")
        pairs = (
            (self.orders, order_ids),
            (self.returns, order_ids),
            (self.products, product_ids),
        )
        steps = [partial(_filter_by_keys, *pair) for pair in pairs]
        orders, returns, products = run_concurrently(self.spark, steps)
        customers = _filter_by_keys(
            self.customers, get_distinct_keys(orders, "customer_id")
        )
        return Shop(customers, products, orders, items, returns)


def _filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return stage(rows.join(keys, keys.columns, "left_semi"))


def table_path(source_path: str, table: Table) -> str:
    return f"{source_path}/{table.name}.parquet"


def read_table(spark: SparkSession, source_path: str, table: Table) -> DataFrame:
    """Read one table with its declared schema.

    These tables may be skewed on any order, customer or product key, so this also applies the
    skew join settings, without overriding any that are already set on the session.
    """
    set_defaults(spark, SKEW_JOIN_SETTINGS)
    return read_parquet(spark, table.schema, table_path(source_path, table))


def read_shop(spark: SparkSession, source_path: str) -> Shop:
    """Read the five source tables with their declared schemas."""
    return Shop(*(read_table(spark, source_path, table) for table in SHOP_TABLES))
