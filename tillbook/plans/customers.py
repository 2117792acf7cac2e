"""Per-customer extracts: lifetime value (CLV) and recency, frequency and monetary value (RFM).

These read the raw tables, so duplicate, negative and returned lines are all included, and they
round once at the end. Their totals therefore differ slightly from the cleaned fact table's.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import gross_amount, money_ratio, net_amount, to_money
from tillbook.sources.tables import Shop, read_shop

# Default reference date for recency.
RECENCY_DATE = date(2024, 12, 31)

PROFILE_COLUMNS = [
    "customer_id",
    "customer_name",
    "segment",
    "city",
    "state",
    "gender",
    "age",
]


def compute_order_totals(items: DataFrame, amount: Column | None = None) -> DataFrame:
    """Return each order's exact ``amount`` (net by default) and non-null count, ``priced_lines``."""
    amount = net_amount() if amount is None else amount
    return items.groupBy("order_id").agg(
        F.sum(amount).alias("amount"), F.count(amount).alias("priced_lines")
    )


def with_profile(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer profile columns, dropping totals with no matching customer."""
    return totals.join(customers.select(*PROFILE_COLUMNS), "customer_id")


def _aggregate_orders(orders: DataFrame, *keys: str) -> DataFrame:
    return orders.groupBy(*keys).agg(
        F.count("*").alias("total_orders"),
        F.sum("amount").alias("amount"),
        F.sum("priced_lines").alias("priced_lines"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def merge_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Merge partial aggregates computed over disjoint sets of orders."""
    return totals.groupBy(*keys).agg(
        *(
            F.sum(name).alias(name)
            for name in ("total_orders", "amount", "priced_lines")
        ),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    )


def compute_customer_totals(shop: Shop, amount: Column | None = None) -> DataFrame:
    """Return each buyer's profile and unrounded totals, the input to all customer marts.

    Lines are aggregated per order and orders per customer before each join, so both joins are
    one-to-one regardless of order or account size, and no distinct count is needed.
    """
    orders = compute_order_totals(shop.items, amount).join(shop.orders, "order_id")
    return with_profile(_aggregate_orders(orders, "customer_id"), shop.customers)


def compute_customer_totals_as_of(shop: Shop, dates: Sequence[date]) -> DataFrame:
    """Snapshot :func:`compute_customer_totals` at each ``as_of`` date in one scan of the lines.

    Orders are aggregated under the first snapshot date that includes them, and only those partial
    aggregates are replicated for later dates. Orders with a null date are excluded.
    """
    dates = sorted(set(dates))
    first_snapshot_date = F.coalesce(
        *(F.when(F.col("order_date") <= day, F.lit(day)) for day in dates)
    )
    orders = (
        compute_order_totals(shop.items)
        .join(shop.with_orders_up_to(dates[-1]).orders, "order_id")
        .withColumn("counts_from", first_snapshot_date)
    )
    partial_totals = (
        _aggregate_orders(orders, "customer_id", "counts_from")
        .repartition("customer_id")
        .withColumn("as_of", F.explode(F.lit(dates)))
        .filter(F.col("as_of") >= F.col("counts_from"))
    )
    return with_profile(
        merge_totals(partial_totals, "customer_id", "as_of"), shop.customers
    )


def compute_lifetime_values(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the CLV mart. ``avg_order_value`` is revenue per line; ``clv_estimate`` is per order."""
    amount = F.col("amount")
    return totals.select(
        *by,
        *PROFILE_COLUMNS,
        "total_orders",
        to_money(amount).alias("total_revenue"),
        money_ratio(amount, F.col("priced_lines")).alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        F.datediff("last_order_date", "first_order_date").alias(
            "customer_lifespan_days"
        ),
        money_ratio(amount, F.col("total_orders")).alias("clv_estimate"),
    )


def compute_rfm_values(
    totals: DataFrame, as_of: date | Column = RECENCY_DATE, by: Sequence[str] = ()
) -> DataFrame:
    """Compute RFM metrics. Recency is negative if the last order is after ``as_of``."""
    return totals.select(
        *by,
        "customer_id",
        "customer_name",
        "segment",
        F.datediff(F.lit(as_of), "last_order_date").alias("recency_days"),
        F.col("total_orders").alias("frequency"),
        to_money(F.col("amount")).alias("monetary"),
    )


def get_top_customers(totals: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by revenue, breaking ties by lowest ID (oldest account)."""
    return (
        compute_lifetime_values(totals)
        .orderBy(F.desc("total_revenue"), "customer_id")
        .limit(n)
        .select("customer_name", "segment", "city", "total_orders", "total_revenue")
    )


def customer_clv(spark: SparkSession, source: str) -> DataFrame:
    """Extract each buyer's order count, revenue, lifespan and estimated lifetime value."""
    return compute_lifetime_values(compute_customer_totals(read_shop(spark, source)))


def customer_lifetime_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Extract lifetime value defined as total revenue per customer."""
    return customer_clv(spark, source).select(
        "customer_id",
        "customer_name",
        "total_orders",
        F.col("total_revenue").alias("clv_estimate"),
    )


def rfm_base(spark: SparkSession, source: str, as_of: date = RECENCY_DATE) -> DataFrame:
    """Extract recency, frequency and monetary value for each customer."""
    return compute_rfm_values(compute_customer_totals(read_shop(spark, source)), as_of)


def rfm_base_gross(
    spark: SparkSession, source: str, as_of: date = RECENCY_DATE
) -> DataFrame:
    """Extract RFM metrics, with monetary value calculated before discounts."""
    totals = compute_customer_totals(read_shop(spark, source), gross_amount())
    return compute_rfm_values(totals, as_of).drop("customer_name", "segment")


def top_customers(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    """List the top customers by revenue."""
    return get_top_customers(compute_customer_totals(read_shop(spark, source)), n)
