"""Sales aggregates by month, region, category and product, computed from the raw tables.

Each extract joins only the tables it needs, so it may include line items that another drops.
Amounts are summed at full precision and rounded once. Line items are pre-aggregated by order
before joining to orders, which reduces the join input, removes skew from hot order keys and
replaces distinct counts with plain counts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_name
from tillbook.functions.money import (
    profit_amount,
    money_ratio,
    money_sum,
    net_amount,
    to_money,
)
from tillbook.operators.frames import repartition_unless_skewed
from tillbook.sources.tables import Shop, read_shop


def sales_by_order(
    items: DataFrame, products: DataFrame, *group_cols: str
) -> DataFrame:
    """Sum unrounded ``units``, ``net`` and ``gain`` per order for items with a matching product."""
    return _aggregate_lines(items.join(products, "product_id"), *group_cols)


def _aggregate_lines(line_items: DataFrame, *group_cols: str) -> DataFrame:
    return line_items.groupBy("order_id", *group_cols).agg(
        F.sum("quantity").alias("units"),
        F.sum(net_amount()).alias("net"),
        F.sum(profit_amount()).alias("gain"),
    )


def _revenue_and_profit() -> list[Column]:
    return [
        money_sum("net").alias("total_revenue"),
        money_sum("gain").alias("total_profit"),
    ]


def sales_by_month(shop: Shop) -> DataFrame:
    """Return one row per month with sales, plus one with null date parts for undated orders."""
    monthly_sales = (
        sales_by_order(shop.items, shop.products)
        .join(shop.orders, "order_id")
        .groupBy(F.trunc("order_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("total_orders"),
            F.sum("units").alias("total_units_sold"),
            *_revenue_and_profit(),
        )
    )
    return monthly_sales.select(
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        month_name("month_start").alias("month_name"),
        *monthly_sales.columns[1:],
    )


def sales_by_region(shop: Shop) -> DataFrame:
    """Aggregate sales by delivery region and customer state, without normalizing either."""
    return (
        sales_by_order(shop.items, shop.products)
        .join(shop.orders.join(shop.customers, "customer_id"), "order_id")
        .groupBy("region", "state")
        .agg(F.count("*").alias("total_orders"), *_revenue_and_profit())
    )


def sales_by_category(shop: Shop) -> DataFrame:
    """Aggregate sales by category.

    The revenue share denominator includes unmatched line items, so shares may not sum to 100.
    """
    overall_revenue = shop.items.agg(F.sum(net_amount())).scalar()
    line_items = shop.items.join(shop.products, "product_id")
    return (
        _aggregate_lines(
            repartition_unless_skewed(line_items, "order_id", like=shop.items),
            "category",
        )
        .join(shop.orders, "order_id", "left_semi")
        .groupBy("category")
        .agg(
            F.count("*").alias("total_orders"),
            F.sum("units").alias("total_units"),
            *_revenue_and_profit(),
            F.sum("net").alias("net"),
        )
        .withColumn(
            "revenue_share_pct", money_ratio(100 * F.col("net"), overall_revenue)
        )
        .drop("net")
    )


def sales_by_product(shop: Shop) -> DataFrame:
    """Aggregate sales by product. Margin is profit / revenue, whereas line margin is profit / cost.

    Unit cost is constant per product, so line items are aggregated before the join, which reduces
    each hot product key to a single row.
    """
    product_sales = shop.items.groupBy("product_id").agg(
        F.sum("quantity").alias("total_units_sold"),
        F.sum(net_amount()).alias("net"),
        F.sum(F.when(net_amount().isNotNull(), F.col("quantity"))).alias(
            "priced_units"
        ),
    )
    revenue = F.col("net")
    profit = revenue - F.col("priced_units") * F.col("cost_price")
    return product_sales.join(shop.products, "product_id").select(
        "product_id",
        "product_name",
        "category",
        "sub_category",
        "brand",
        "total_units_sold",
        to_money(revenue).alias("total_revenue"),
        to_money(profit).alias("total_profit"),
        money_ratio(100 * profit, revenue).alias("profit_margin_pct"),
    )


def monthly_trend(spark: SparkSession, source: str) -> DataFrame:
    """Extract orders, units, revenue and profit for each month."""
    return sales_by_month(read_shop(spark, source))


def regional_performance(spark: SparkSession, source: str) -> DataFrame:
    """Extract orders, revenue and profit for each delivery region and customer state."""
    return sales_by_region(read_shop(spark, source))


def category_revenue_share(spark: SparkSession, source: str) -> DataFrame:
    """Extract orders, units, revenue, profit and revenue share for each category."""
    return sales_by_category(read_shop(spark, source))


def product_performance(spark: SparkSession, source: str) -> DataFrame:
    """Extract units, revenue, profit and margin for each product."""
    return sales_by_product(read_shop(spark, source))
