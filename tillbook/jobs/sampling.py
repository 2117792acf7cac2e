"""Extract a small, self-contained sample of the shop tables for desktop tools and development."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.schemas import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, RETURNS, Table
from tillbook.sources.tables import Shop, read_shop, table_path
from tillbook.workspace import resolve_output_folder, store


def sample_shop(shop: Shop, folder: str, fraction: float, seed: int = 0) -> Shop:
    """Write a sample of customers and all their related rows in the source folder layout.

    Selection depends only on a hash of the customer id and the seed, so it is deterministic
    across runs and task retries, and independent of other rows.
    """

    def write_table(df: DataFrame, table: Table) -> DataFrame:
        return store(df.select(*table.columns), table_path(folder, table))

    normalised_hash = F.xxhash64(F.lit(seed), "customer_id") / 2.0**64 + 0.5
    customers = write_table(
        shop.customers.filter(normalised_hash < fraction), CUSTOMERS
    )
    orders = write_table(
        shop.orders.join(customers, "customer_id", "left_semi"), ORDERS
    )
    items = write_table(shop.items.join(orders, "order_id", "left_semi"), ITEMS)
    returns = write_table(shop.returns.join(orders, "order_id", "left_semi"), RETURNS)
    product_ids = items.select("product_id").distinct()
    products = write_table(
        shop.products.join(product_ids, "product_id", "left_semi"), PRODUCTS
    )
    return Shop(customers, products, orders, items, returns)


def count_rows_per_customer(shop: Shop) -> DataFrame:
    """Count the orders, order lines and returns for each customer."""
    line_counts = shop.items.groupBy("order_id").agg(F.count("*").alias("n_lines"))
    return_counts = shop.returns.groupBy("order_id").agg(
        F.count("*").alias("n_returns")
    )
    counts = (
        shop.orders.join(line_counts, "order_id", "left")
        .join(return_counts, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_orders"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_returns").alias("n_returns"),
        )
    )
    customers = shop.customers.select("customer_id", "segment")
    return customers.join(counts, "customer_id", "left").fillna(0, counts.columns[1:])


def customer_sample_extract(
    spark: SparkSession, source: str, output: str | None = None, fraction: float = 0.1
) -> DataFrame:
    """Write a deterministic customer-level sample, and return the row counts per customer."""
    folder = f"{resolve_output_folder(spark, output)}/sample"
    return count_rows_per_customer(
        sample_shop(read_shop(spark, source), folder, fraction)
    )
