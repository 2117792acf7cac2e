"""The raw sales fact table: order lines with their order, customer, product and return status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_name
from tillbook.functions.money import (
    profit_amount,
    markup_pct,
    net_amount,
    net_price,
    to_money,
)
from tillbook.operators.frames import keys_with_salt, union_all
from tillbook.sources.tables import Shop, read_shop

RETURNED, COMPLETED = "Returned", "Completed"

# Fact table columns, in the order expected by downstream consumers.
FACT_COLUMNS = """
    order_id order_date ship_date ship_mode region
    order_year order_month month_name order_quarter shipping_days
    customer_id customer_name gender age city state segment
    product_id product_name category sub_category brand cost_price
    quantity selling_price discount net_price revenue total_cost profit profit_margin_pct
    order_status
""".split()


def join_order_lines(shop: Shop) -> DataFrame:
    """Join order lines to their product, order and customer, dropping unmatched lines.

    Customers are joined to orders first to save a shuffle of the lines. Consecutive joins never
    share a key, so each shuffles both sides and Spark can split skewed partitions in any of them.
    """
    order_headers = shop.orders.join(shop.customers, "customer_id")
    products = shop.products.drop("selling_price")
    lines = shop.items.join(products, keys_with_salt(products, "product_id"))
    return lines.join(order_headers, "order_id")


def order_date_parts(orders: DataFrame) -> DataFrame:
    """Add the order's year, month and quarter, and its shipping time in days."""
    return orders.withColumns(
        {
            "order_year": F.year("order_date"),
            "order_month": F.month("order_date"),
            "month_name": month_name("order_date"),
            "order_quarter": F.quarter("order_date"),
            "shipping_days": F.datediff("ship_date", "order_date"),
        }
    )


def line_economics(lines: DataFrame) -> DataFrame:
    """Add each line's price, revenue, cost, profit and margin. Each value is rounded only once."""
    return lines.withColumns(
        {
            "selling_price": F.col("unit_price"),
            "net_price": to_money(net_price()),
            "revenue": to_money(net_amount()),
            "total_cost": to_money(F.col("quantity") * F.col("cost_price")),
            "profit": to_money(profit_amount()),
            "profit_margin_pct": markup_pct(),
        }
    )


def build_fact_rows(shop: Shop) -> DataFrame:
    """Return all columns of the joined tables, plus date parts and line-level financial metrics."""
    return join_order_lines(shop).transform(order_date_parts).transform(line_economics)


def join_returns_to_orders(shop: Shop) -> Shop:
    """Add ``order_status`` to orders, with one row per ``return_id`` for returned orders.

    This left join is written as the union of an inner join and an anti join: Spark cannot handle
    skew on the right side of a left join, and one order may have a large share of all returns.
    """
    returns = shop.returns.select("order_id", "return_id")
    returned = shop.orders.join(returns, "order_id").withColumn(
        "order_status", F.lit(RETURNED)
    )
    completed = shop.orders.join(
        returns.select("order_id").distinct(), "order_id", "left_anti"
    )
    orders = union_all(
        [returned, completed.withColumn("order_status", F.lit(COMPLETED))]
    )
    return shop._replace(orders=orders)


def build_raw_fact(shop: Shop) -> DataFrame:
    """Build the raw fact table. Lines of an order with multiple returns appear once per return."""
    return build_fact_rows(join_returns_to_orders(shop)).select(*FACT_COLUMNS)


def sales_fact(spark: SparkSession, source: str) -> DataFrame:
    """Extract the raw line-level fact table with date parts, financial metrics and return status."""
    return build_raw_fact(read_shop(spark, source))


def sales_fact_brief(spark: SparkSession, source: str) -> DataFrame:
    """Extract the fact table with only the main order, customer, product and sales columns."""
    return sales_fact(spark, source).select(
        "order_id",
        "order_date",
        "ship_mode",
        "region",
        "customer_name",
        "segment",
        "city",
        "product_name",
        "category",
        "brand",
        "quantity",
        "revenue",
        "profit",
    )
