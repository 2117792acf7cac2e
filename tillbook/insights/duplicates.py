"""Entity resolution for duplicate customer accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.text import match_key
from tillbook.operators.components import connected_components
from tillbook.operators.frames import union_all
from tillbook.operators.joins import join_aggregate
from tillbook.plans.customers import (
    compute_customer_totals,
    compute_lifetime_values,
    merge_totals,
    with_profile,
)
from tillbook.schemas import CUSTOMERS
from tillbook.sources.tables import Shop, read_shop, read_table

# Two accounts are linked if all columns of any one of these keys are equal and non-null.
MATCH_KEYS = (["email"], ["customer_name", "city", "age"])


def group_linked_accounts(customers: DataFrame) -> DataFrame:
    """Label each account with the minimum customer ID and size of its connected component."""
    normalized = customers.withColumns(
        {name: match_key(F.col(name)) for name in ("email", "customer_name", "city")}
    )
    components = connected_components(
        union_all(_build_account_edges(normalized, key) for key in MATCH_KEYS)
    )
    components = components.toDF("customer_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    account_groups = customers.join(components, "customer_id", "left").select(
        "customer_id", F.coalesce("group_id", "customer_id").alias("group_id")
    )
    return (
        join_aggregate(account_groups, group_sizes, "group_id", "left")
        .fillna({"group_size": 1})
        .select("customer_id", "group_id", "group_size")
    )


def _build_account_edges(customers: DataFrame, key_columns: list[str]) -> DataFrame:
    """Link each account to the oldest with the same match key, avoiding an edge for every pair."""
    account_keys = customers.select("customer_id", *key_columns).dropna()
    duplicate_keys = (
        account_keys.groupBy(*key_columns)
        .agg(F.min("customer_id").alias("oldest"), F.count("*").alias("accounts"))
        .filter(F.col("accounts") > 1)
    )
    return join_aggregate(account_keys, duplicate_keys, key_columns).select(
        "customer_id", "oldest"
    )


def compute_value_per_person(shop: Shop) -> DataFrame:
    """Build the CLV mart with linked accounts merged into the oldest, adding ``n_accounts``."""
    account_totals = (
        compute_customer_totals(shop)
        .join(group_linked_accounts(shop.customers), "customer_id")
        .withColumn("customer_id", F.col("group_id"))
        .withColumnRenamed("group_size", "n_accounts")
    )
    person_totals = with_profile(
        merge_totals(account_totals, "customer_id", "n_accounts"), shop.customers
    )
    clv = compute_lifetime_values(person_totals, by=["n_accounts"])
    return clv.select(*clv.columns[1:], "n_accounts")


def duplicate_customer_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group duplicate accounts so that a person's lifetime value is not split across them."""
    return group_linked_accounts(read_table(spark, source, CUSTOMERS))


def person_clv(spark: SparkSession, source: str) -> DataFrame:
    """Compute customer lifetime value per person instead of per account."""
    return compute_value_per_person(read_shop(spark, source))
