"""Predict each customer's churn and revenue over the next six months.

Both models are trained on earlier cut-offs whose labels were known by the scoring cut-off, and
evaluated on the held-out six months that follow it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import money_sum, null_to_zero
from tillbook.learning.quality import (
    evaluate_regression,
    evaluate_classification,
    write_quality_metrics,
)
from tillbook.learning.regression import predict, train
from tillbook.operators.frames import union_all
from tillbook.plans.cleaning import read_report_fact
from tillbook.schemas import SEGMENTS
from tillbook.workspace import resolve_output_folder, stage, store

CUT_OFF = date(2024, 6, 30)
HORIZON_MONTHS = 6

# Prior weight, in orders, for shrinking a customer's mean order value towards the global mean.
ORDER_VALUE_PRIOR = 3


def stage_orders(fact: DataFrame) -> DataFrame:
    """Aggregate revenue per dated order, and stage the result for reuse across cut-offs."""
    orders = fact.dropna(subset="order_date").groupBy(
        "order_id", "order_date", "customer_id", "segment"
    )
    return stage(orders.agg(money_sum("revenue").alias("revenue")).drop("order_id"))


def summarise_customers_as_of(
    orders: DataFrame, cut_off: date, months_earlier: int = 0
) -> DataFrame:
    """Compute each buyer's features as of a cut-off, with later outcomes in ``next_`` columns."""
    # Shift months from the day after the cut-off to preserve month-end alignment.
    horizon_start = F.add_months(F.date_add(F.lit(cut_off), 1), -months_earlier)
    days_ago = F.datediff(horizon_start, "order_date")
    is_past = days_ago > 0
    return (
        orders.filter(F.col("order_date") < F.add_months(horizon_start, HORIZON_MONTHS))
        .groupBy("customer_id", "segment")
        .agg(
            F.count_if(is_past).alias("past_orders"),
            *(
                F.count_if(is_past & (days_ago <= n)).alias(f"orders_{n}d")
                for n in (90, 365)
            ),
            money_sum(F.when(is_past, F.col("revenue"))).alias("past_revenue"),
            F.min(F.when(is_past, days_ago)).alias("recency"),
            F.max(F.when(is_past, days_ago)).alias("tenure"),
            F.count_if(~is_past).alias("next_orders"),
            null_to_zero(money_sum(F.when(~is_past, F.col("revenue")))).alias(
                "next_revenue"
            ),
        )
        .filter(F.col("past_orders") > 0)
        .withColumn("other_season", F.lit(int(months_earlier % 12 != 0)))
        .withColumns(_build_features())
    )


def _build_features() -> dict[str, Column]:
    """Build features that saturate with order count, to avoid extrapolating for large accounts."""
    n_orders = F.col("past_orders")
    recency = F.col("recency")
    tenure = F.col("tenure")
    orders_missed = recency * n_orders / (tenure - recency + 180)
    return {
        "log_recency": F.log(recency),
        "years_idle": recency / 365,
        "log_tenure": F.log(tenure),
        "overdue": F.log1p(F.least(orders_missed, recency)),
        "few_orders": 1 / F.sqrt(n_orders),
        "few_orders_365d": 1 / F.sqrt(F.col("orders_365d") + 1),
        "few_orders_90d": 1 / F.sqrt(F.col("orders_90d") + 1),
        "slow_pace": 1 / F.sqrt(1 + _smoothed_order_rate()),
        "other_season": F.col("other_season"),
        **{
            f"segment_{index}": F.col("segment").eqNullSafe(segment).cast("int")
            for index, segment in enumerate(SEGMENTS)
        },
    }


def _smoothed_order_rate() -> Column:
    """Return orders per six months, padding tenure by six months to smooth new customers' rates."""
    return 182 * F.col("past_orders") / (F.col("tenure") + 182)


def _build_training_set(orders: DataFrame, cut_off: date) -> DataFrame:
    """Build training rows from the last six months and the prediction period a year earlier."""
    history = orders.filter(F.col("order_date") <= cut_off)
    return union_all(
        summarise_customers_as_of(history, cut_off, months)
        for months in (HORIZON_MONTHS, 12)
    )


def score_churn(fact: DataFrame, model_path: str, cut_off: date = CUT_OFF) -> DataFrame:
    """Train and save a logistic churn model, and score customers as of the cut-off."""
    orders = stage_orders(fact)
    features = list(_build_features())
    churned = (F.col("next_orders") == 0).cast("int")
    training_set = _build_training_set(orders, cut_off).select(
        *features, churned.alias("label")
    )
    train(training_set, features, "binomial", model_path)
    return predict(summarise_customers_as_of(orders, cut_off), model_path).select(
        "customer_id",
        churned.alias("churned"),
        F.col("prediction").alias("churn_probability"),
    )


def score_future_value(
    fact: DataFrame, model_path: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Predict revenue as the expected order count times the expected order value.

    Order count is modelled by Poisson regression, with the customer's log order rate as the offset.
    """
    orders = stage_orders(fact)
    features = list(_build_features())
    offset = F.log(_smoothed_order_rate()).alias("offset")
    label = F.col("next_orders").alias("label")
    training_set = _build_training_set(orders, cut_off).select(*features, offset, label)
    train(training_set, features, "poisson", model_path)

    global_mean = orders.filter(F.col("order_date") <= cut_off).agg(
        F.avg("revenue").cast("double")
    )
    order_value = (F.col("past_revenue") + ORDER_VALUE_PRIOR * global_mean.scalar()) / (
        F.col("past_orders") + ORDER_VALUE_PRIOR
    )
    return predict(
        summarise_customers_as_of(orders, cut_off).select("*", offset), model_path
    ).select(
        "customer_id",
        "past_revenue",
        F.col("next_revenue").alias("actual_revenue"),
        (F.col("prediction") * order_value).alias("predicted_revenue"),
    )


def churn_scores(
    spark: SparkSession, source: str, output: str | None = None, cut_off: date = CUT_OFF
) -> DataFrame:
    """Write predicted and actual churn (no orders in the six months after the cut-off)."""
    folder = f"{resolve_output_folder(spark, output)}/churn"
    scores = score_churn(read_report_fact(spark, source), f"{folder}/model", cut_off)
    scores = store(scores, f"{folder}/scores")
    write_quality_metrics(
        evaluate_classification(scores, "churned", "churn_probability"), folder
    )
    return scores


def future_value_model(
    spark: SparkSession, source: str, output: str | None = None, cut_off: date = CUT_OFF
) -> DataFrame:
    """Write each customer's predicted and actual revenue for the six months after the cut-off."""
    folder = f"{resolve_output_folder(spark, output)}/future_value"
    scores = score_future_value(
        read_report_fact(spark, source), f"{folder}/model", cut_off
    )
    scores = store(scores, f"{folder}/scores")
    write_quality_metrics(
        evaluate_regression(scores, "actual_revenue", "predicted_revenue"), folder
    )
    return scores
