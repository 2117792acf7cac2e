"""Exact evaluation metrics for predictions, and the quality report written by model jobs."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ranges import RangeWindow
from tillbook.workspace import store

log = logging.getLogger(__name__)


def with_mean_rank(df: DataFrame, column: str) -> DataFrame:
    """Add a 1-based ``<column>_rank``, assigning tied values the mean of their ranks."""
    window = RangeWindow(order_by=[column])
    value_counts = window.split(df.groupBy(column).agg(F.count("*").alias("tied")))
    mean_rank = F.col("through") - (F.col("tied") - 1) / 2
    ranks = window.running_sums(value_counts, {"through": F.col("tied")})
    return df.join(ranks.select(column, mean_rank.alias(f"{column}_rank")), column)


def evaluate_classification(
    scores: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Compute ROC AUC and calibration metrics for predicted probabilities of a 0/1 label."""
    label = F.col(label_col).cast("double")
    positives = F.sum(label)
    negatives = F.sum(1 - label)
    positive_rate = F.avg(label)
    rank_sum = F.sum(label * F.col(f"{probability_col}_rank"))
    mann_whitney_u = rank_sum - positives * (positives + 1) / 2
    return with_mean_rank(scores, probability_col).agg(
        F.count("*").alias("n_rows"),
        F.try_divide(mann_whitney_u, positives * negatives).alias("auc"),
        F.avg((F.col(probability_col) - label) ** 2).alias("brier_score"),
        (positive_rate * (1 - positive_rate)).alias("outcome_variance"),
        F.avg(probability_col).alias("mean_probability"),
        positive_rate.alias("outcome_rate"),
    )


def evaluate_regression(
    scores: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute the Spearman rank correlation and the totals of predicted and actual values."""
    return with_mean_rank(with_mean_rank(scores, label_col), prediction_col).agg(
        F.count("*").alias("n_rows"),
        F.try_divide(
            F.covar_pop(f"{label_col}_rank", f"{prediction_col}_rank"),
            F.stddev_pop(f"{label_col}_rank") * F.stddev_pop(f"{prediction_col}_rank"),
        ).alias("rank_correlation"),
        F.sum(prediction_col).alias("predicted_total"),
        F.sum(label_col).cast("double").alias("actual_total"),
    )


def write_quality_metrics(metrics: DataFrame, folder: str) -> None:
    """Write a model's evaluation metrics to its output folder, and log the first 20 rows."""
    path = f"{folder}/quality"
    for row in store(metrics, path).take(20):
        log.info("%s: %s", path, row.asDict())
