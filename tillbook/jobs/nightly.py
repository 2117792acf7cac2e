"""Nightly job: apply the three pending feeds to the stored tables, then refresh the marts.

Applying a feed is idempotent, so an interrupted run can be recovered by rerunning the job.
"""

import logging
from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.jobs.intake import IngestionTable, validate_forms, validate_lines
from tillbook.jobs.orders import OrderTable
from tillbook.jobs.refresh import EXPORT_FOLDER, refresh, reported_exports
from tillbook.operators.frames import union_all
from tillbook.plans.customers import RECENCY_DATE
from tillbook.schemas import (
    CUSTOMER_INTAKE,
    CUSTOMERS,
    ITEM_INTAKE,
    ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PRODUCTS,
    RETURNS,
    SHOP_TABLES,
    Table,
)
from tillbook.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    run_concurrently,
    temporary_defaults,
)
from tillbook.sources.snapshots import SnapshotFolder
from tillbook.sources.stored import AppendTable
from tillbook.sources.tables import Shop, read_shop, read_table
from tillbook.workspace import resolve_output_folder, short_lived_scratch

log = logging.getLogger(__name__)

FEBRUARY_RUN = date(2025, 2, 28)


class StoredShop:
    """Stored copies of the five shop tables, updated incrementally from the feeds."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.customers = IngestionTable(spark, folder, CUSTOMERS, CUSTOMER_INTAKE)
        self.items = IngestionTable(spark, folder, ITEMS, ITEM_INTAKE)
        self._orders = OrderTable(spark, f"{folder}/{ORDERS.name}")
        self._products = AppendTable(
            spark, f"{folder}/{PRODUCTS.name}", PRODUCTS.schema
        )
        self._returns = AppendTable(spark, f"{folder}/{RETURNS.name}", RETURNS.schema)

    def start_from(self, shop: Shop) -> None:
        """Write each table's initial rows, skipping tables that are already initialised."""
        steps = [
            lambda: self.customers.start_from(shop.customers),
            lambda: self._products.append(shop.products, batch=0),
            lambda: self._orders.start_from(shop.orders),
            lambda: self.items.start_from(shop.items),
            lambda: self._returns.append(shop.returns, batch=0),
        ]
        run_concurrently(self._spark, steps)

    def apply_feeds(self, source: str) -> Iterator[Table]:
        """Apply each feed, then yield it. New lines are validated against the updated orders."""
        self.customers.load(
            validate_forms(read_table(self._spark, source, CUSTOMER_INTAKE))
        )
        yield CUSTOMER_INTAKE
        self._orders.merge(read_table(self._spark, source, ORDER_UPDATES))
        yield ORDER_UPDATES
        shop = self.read()
        lines = read_table(self._spark, source, ITEM_INTAKE)
        self.items.load(validate_lines(lines, shop.orders, shop.products))
        yield ITEM_INTAKE

    def read(self) -> Shop:
        tables = (
            self.customers.table,
            self._products,
            self._orders,
            self.items.table,
            self._returns,
        )
        pairs = zip(tables, SHOP_TABLES, strict=True)
        return Shop(*(stored.read().select(*table.columns) for stored, table in pairs))


def nightly_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_date: date = FEBRUARY_RUN,
    as_of: date = RECENCY_DATE,
) -> DataFrame:
    """Apply sign-ups, order changes and new lines, export a snapshot, and return row counts."""
    folder = resolve_output_folder(spark, output)
    stored_shop = StoredShop(spark, f"{folder}/tables")
    stored_shop.start_from(read_shop(spark, source))
    with temporary_defaults(spark, SHUFFLE_CLEANUP_SETTINGS):
        with short_lived_scratch():
            for feed in stored_shop.apply_feeds(source):
                log.info("applied %s", feed.name)
        shop = stored_shop.read()
        snapshots = SnapshotFolder(spark, f"{folder}/{EXPORT_FOLDER}")
        refresh(shop, snapshots, run_date, as_of)

    table_counts = union_all(
        shop.rows_of(table).agg(
            F.lit(table.name).alias("name"), F.count("*").alias("n_rows")
        )
        for table in SHOP_TABLES
    )
    mart_counts = reported_exports(snapshots, run_date).withColumnRenamed(
        "mart", "name"
    )
    counts = {"table": table_counts, "mart": mart_counts.drop("file_name")}
    return union_all(
        df.select(F.lit(kind).alias("kind"), "*") for kind, df in counts.items()
    )
