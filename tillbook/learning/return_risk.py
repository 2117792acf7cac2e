"""Predict the probability that an order is returned, using features known at shipping time."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.money import null_to_zero
from tillbook.learning.quality import evaluate_classification, write_quality_metrics
from tillbook.learning.regression import predict, train
from tillbook.operators.frames import union_all
from tillbook.operators.joins import join_aggregate
from tillbook.plans.cleaning import build_report_fact, repartition_lines_by_product
from tillbook.report.calendar import REPORT_CALENDAR
from tillbook.sources.tables import read_shop
from tillbook.workspace import resolve_output_folder, stage, store

# Categories are hashed into this many binary features, so unseen ones need no retraining.
CATEGORY_FLAGS = 128

# Smooths a customer's return odds with a prior of this many non-returned orders and one return.
NON_RETURNED_ORDERS_PRIOR = 10


def build_order_features(fact: DataFrame, returns: DataFrame) -> DataFrame:
    """Build one row per dated order with its return flag, ``categories`` and numeric features."""
    orders = stage(
        fact.dropna(subset="order_date")
        .groupBy(
            "order_id", "order_date", "customer_id", "shipping_days", "is_returned"
        )
        .agg(
            F.collect_set("category").alias("categories"),
            F.max("discount").cast("double").alias("discount"),
        )
    )
    return_history = _compute_return_history(orders, returns)
    return join_aggregate(
        orders, return_history, ["customer_id", "order_date"]
    ).withColumns(_build_features())


def _compute_return_history(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """For each customer and date, count the orders placed and returned before that date.

    A return takes effect on the later of its return date and its order date. This prevents an
    order's own return from leaking into its features, even when the return is misdated.
    """
    first_returns = returns.groupBy("order_id").agg(
        F.min("return_date").alias("return_date")
    )
    order_events = orders.select("customer_id", "order_date", F.lit(1).alias("placed"))
    return_events = orders.join(first_returns.dropna(), "order_id").select(
        "customer_id",
        F.greatest("return_date", "order_date").alias("order_date"),
        F.lit(1).alias("returned"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    preceding_days = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    event_cols = ("placed", "returned")
    return (
        union_all([order_events, return_events])
        .groupBy("customer_id", "order_date")
        .agg(*(F.sum(name).alias(name) for name in event_cols))
        .withColumns(
            {
                name: null_to_zero(F.sum(name).over(preceding_days))
                for name in event_cols
            }
        )
    )


def _build_features() -> dict[str, Column]:
    shipping_days = F.col("shipping_days")
    n_returned = F.col("returned")
    n_not_returned = F.col("placed") - n_returned
    discount = F.col("discount")
    return {
        "log_days_to_ship": F.when(
            shipping_days >= 0, F.log1p(shipping_days)
        ).otherwise(0),
        "shipping_unknown": (shipping_days.isNull() | (shipping_days < 0)).cast("int"),
        "deepest_discount": F.when(discount.between(0, 1), discount).otherwise(0),
        "discount_impossible": (~discount.between(0, 1)).cast("int"),
        "return_habit": F.log(
            (n_returned + 1) / (n_not_returned + NON_RETURNED_ORDERS_PRIOR)
        ),
        "has_returned": (n_returned > 0).cast("int"),
        "little_history": 1 / F.sqrt(F.col("placed") + 1),
    }


def score_return_risk(
    fact: DataFrame, returns: DataFrame, model_path: str, year: int
) -> DataFrame:
    """Train and save a logistic model on orders before ``year``, then score that year's orders."""
    orders = stage(build_order_features(fact, returns))
    order_year = F.year("order_date")
    numeric_cols = list(_build_features())
    examples = orders.filter(order_year < year).select(
        *numeric_cols, "categories", F.col("is_returned").alias("label")
    )
    category_encoder = HashingTF(
        inputCol="categories",
        outputCol="category_flags",
        numFeatures=CATEGORY_FLAGS,
        binary=True,
    )
    train(
        examples,
        [*numeric_cols, "category_flags"],
        "binomial",
        model_path,
        encoders=[category_encoder],
    )
    return predict(orders.filter(order_year == year), model_path).select(
        "order_id", "is_returned", F.col("prediction").alias("return_probability")
    )


def return_risk_scores(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    year: int = REPORT_CALENDAR.last_year,
) -> DataFrame:
    """Predict the return probability of each order in ``year``, alongside the actual outcome."""
    shop = read_shop(spark, source)
    folder = f"{resolve_output_folder(spark, output)}/return_risk"
    fact = build_report_fact(repartition_lines_by_product(shop))
    scores = score_return_risk(fact, shop.returns, f"{folder}/model", year)
    scores = store(scores, f"{folder}/scores")
    write_quality_metrics(
        evaluate_classification(scores, "is_returned", "return_probability"), folder
    )
    return scores
