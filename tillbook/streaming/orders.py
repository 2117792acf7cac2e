"""Streaming jobs that maintain customer RFM metrics and match returns to orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import EXACT_AMOUNT, to_money
from tillbook.operators.frames import union_all
from tillbook.operators.joins import get_distinct_keys
from tillbook.plans.customers import RECENCY_DATE, compute_order_totals
from tillbook.schemas import ORDERS, RETURNS
from tillbook.sources.tables import Shop, read_shop
from tillbook.streaming.job import StreamingJob
from tillbook.workspace import resolve_output_folder, stage, store

RETURN_WINDOW_DAYS = 30
UNMATCHED = "unmatched"


class StreamingRfmBase(StreamingJob):
    """Incrementally updates each customer's last order date, order count and total spend.

    The state is one row of exact totals per customer. Recency depends on the as-of date, so
    it is computed at read time and rows for inactive customers never need to be rewritten.
    """

    inputs = (ORDERS,)

    _SCHEMA = f"customer_id bigint, last_order_date date, frequency bigint, amount {EXACT_AMOUNT}"

    def __init__(
        self, spark: SparkSession, folder: str, shop: Shop, as_of: date = RECENCY_DATE
    ):
        super().__init__(spark, folder)
        self._shop, self._as_of = shop, as_of
        self._customers = self.keyed_table("customers", self._SCHEMA, "customer_id")

    def transform(self, orders: DataFrame) -> DataFrame:
        last_order_date = F.col("order_date").alias("last_order_date")
        return orders.select("order_id", "customer_id", last_order_date)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        shop = self._shop
        items = shop.items.join(
            get_distinct_keys(batch_df, "order_id"), "order_id", "left_semi"
        )
        known_customers = shop.customers.join(
            get_distinct_keys(batch_df, "customer_id"), "customer_id", "left_semi"
        )
        orders = batch_df.join(compute_order_totals(items), "order_id").withColumn(
            "frequency", F.lit(1)
        )
        totals = (
            union_all([self._customers.lookup(batch_df), orders])
            .groupBy("customer_id")
            .agg(
                F.max("last_order_date").alias("last_order_date"),
                *(F.sum(column).alias(column) for column in ("frequency", "amount")),
            )
        )
        self._customers.upsert(
            totals.join(known_customers, "customer_id", "left_semi"), batch_id
        )

    def result(self) -> DataFrame:
        recency = F.datediff(F.lit(self._as_of), "last_order_date").alias(
            "recency_days"
        )
        monetary = to_money(F.col("amount")).alias("monetary")
        return self._customers.read().select(
            "customer_id", "last_order_date", recency, "frequency", monetary
        )


class StreamingReturnMatcher(StreamingJob):
    """Matches returns to orders, regardless of arrival order or delay.

    Without a time bound, a stream-stream join could never emit an unmatched return, and it would
    send all returns for an order to a single task. Both sides are persisted to tables instead:
    each return is written immediately, as unmatched if necessary, and updated when its order
    arrives. Early returns are also keyed by order, so each batch looks up only its own order IDs.
    """

    inputs = (ORDERS, RETURNS)

    _RETURN = ["return_id", "order_id", "return_date"]
    _ORDER = ["order_id", "order_date", "customer_id"]
    _MATCH_SCHEMA = """
        return_id bigint, order_id string, return_date date, order_date date, customer_id bigint,
        days_to_return int, status string"""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        order_schema = "order_id string, order_date date, customer_id bigint"
        return_schema = "return_id bigint, order_id string, return_date date"
        self._orders = self.keyed_table("orders_seen", order_schema, "order_id")
        self._early = self.keyed_table(
            "early_returns", return_schema, "order_id", "return_id"
        )
        self._matches = self.keyed_table("matches", self._MATCH_SCHEMA, "return_id")

    def transform(self, orders: DataFrame, returns: DataFrame) -> DataFrame:
        return union_all([orders.select(*self._ORDER), returns.select(*self._RETURN)])

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_order = F.col("return_id").isNull()
        self._orders.upsert(batch_df.filter(is_order), batch_id)

        early_returns = self._early.lookup(batch_df.filter(is_order).select("order_id"))
        returns = stage(
            union_all([batch_df.filter(~is_order), early_returns]).select(*self._RETURN)
        )
        matches = stage(match_returns(returns, stage(self._orders.lookup(returns))))
        self._early.upsert(matches.filter(F.col("status") == UNMATCHED), batch_id)
        self._matches.upsert(matches, batch_id)

    def result(self) -> DataFrame:
        return self._matches.read()

    def waiting(self) -> DataFrame:
        """Select the unmatched returns, whose orders have not arrived yet."""
        return self.result().filter(F.col("status") == UNMATCHED).select(*self._RETURN)


def match_returns(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join returns to orders and add the ``days_to_return`` and ``status`` columns."""
    days_to_return = F.datediff("return_date", "order_date")
    status = (
        F.when(F.col("has_order").isNull(), UNMATCHED)
        .when(days_to_return.isNull(), "undated")
        .when(days_to_return < 0, "before_order")
        .when(days_to_return <= RETURN_WINDOW_DAYS, "in_window")
        .otherwise("late")
    )
    joined_df = returns.join(
        orders.withColumn("has_order", F.lit(True)), "order_id", "left"
    )
    return joined_df.withColumns(
        {"days_to_return": days_to_return, "status": status}
    ).drop("has_order")


def stream_rfm_base(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = RECENCY_DATE,
) -> DataFrame:
    """Stream orders into per-customer recency, frequency and monetary (RFM) metrics."""
    folder = f"{resolve_output_folder(spark, output)}/live_rfm_base"
    return StreamingRfmBase(spark, folder, read_shop(spark, source), as_of).backfill(
        source
    )


def stream_returns_match(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream orders and returns, and flag returns that are unmatched, misdated or late.

    Returns that are still unmatched at the end of the run are also written to a separate dataset.
    """
    matcher = StreamingReturnMatcher(
        spark, f"{resolve_output_folder(spark, output)}/live_returns"
    )
    matches = matcher.backfill(source)
    store(matcher.waiting(), f"{matcher.folder}/still_waiting")
    return matches
