"""Test models for holdout accuracy, data leakage and edge-case handling."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import run_duckdb_sql
from tests.shops import build_shop, values
from tillbook.learning.clusters import ClusterModel, fit_clusters, rfm_clusters
from tillbook.learning.forecast import forecast_revenue, revenue_forecast
from tillbook.learning.outlook import (
    CUT_OFF,
    churn_scores,
    future_value_model,
    score_churn,
    score_future_value,
)
from tillbook.learning.recommendations import (
    HALF_LIFE_DAYS,
    PURCHASE_POINTS,
    AFFINITY_PRIOR,
    product_recommendations,
)
from tillbook.learning.regression import predict, train
from tillbook.learning.return_risk import build_order_features, return_risk_scores
from tillbook.plans.cleaning import read_report_fact, build_report_fact
from tillbook.statements import load_statement

FEATURE_COLUMNS = ["z_recency", "z_frequency", "z_monetary"]
RFM_SCHEMA = "customer_id long, recency_days int, frequency long, monetary int"


def load_dated_fact(source):
    fact_pdf = run_duckdb_sql(load_statement("clean_sales_fact"), source).to_pandas()
    return fact_pdf.dropna(subset="order_date").astype({"revenue": float})


def split_at_cut_off(source):
    fact_pdf = load_dated_fact(source)
    return (
        fact_pdf[fact_pdf.order_date <= CUT_OFF],
        fact_pdf[fact_pdf.order_date > CUT_OFF],
    )


def table(df, index):
    return df.toArrow().to_pandas().set_index(index).sort_index()


def read_quality_metrics(spark, folder, model_name):
    return spark.read.parquet(f"{folder}/{model_name}/quality").first()


def area_under_roc(labels, scores):
    positives = scores[labels == 1].values
    negatives = scores[labels == 0].values
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_churn_accuracy_on_six_month_holdout(spark, medium_source, folder):
    scores = table(churn_scores(spark, medium_source, folder), "customer_id")
    history, holdout = split_at_cut_off(medium_source)
    assert set(scores.index) == set(history.customer_id)
    is_retained = scores.index.isin(holdout.query("order_year == 2024").customer_id)
    assert (scores.churned == ~is_retained).all()

    auc = area_under_roc(scores.churned, scores.churn_probability)
    assert auc >= 0.8
    assert (
        (scores.churn_probability - scores.churned) ** 2
    ).mean() <= 0.8 * scores.churned.var()
    assert read_quality_metrics(spark, folder, "churn")["auc"] == pytest.approx(auc)


def test_future_value_accuracy_on_six_month_holdout(spark, medium_source, folder):
    scores = table(
        future_value_model(spark, medium_source, folder), "customer_id"
    ).astype(float)
    history, holdout = split_at_cut_off(medium_source)
    holdout_revenue = (
        holdout.query("order_year == 2024").groupby("customer_id").revenue.sum()
    )
    assert np.allclose(
        scores.past_revenue, history.groupby("customer_id").revenue.sum()
    )
    assert np.allclose(
        scores.actual_revenue, holdout_revenue.reindex(scores.index, fill_value=0)
    )

    correlation = scores.predicted_revenue.rank().corr(scores.actual_revenue.rank())
    assert correlation >= 0.5
    assert scores.predicted_revenue.sum() == pytest.approx(
        scores.actual_revenue.sum(), rel=0.25
    )
    assert read_quality_metrics(spark, folder, "future_value")[
        "rank_correlation"
    ] == pytest.approx(correlation)


def test_return_risk_accuracy_on_one_year_holdout(spark, medium_source):
    scores = table(return_risk_scores(spark, medium_source), "order_id")
    flags = (
        load_dated_fact(medium_source)
        .query("order_year == 2024")
        .groupby("order_id")
        .is_returned
    )
    assert scores.is_returned.equals(flags.max())
    assert area_under_roc(scores.is_returned, scores.return_probability) >= 0.7
    assert scores.return_probability.mean() == pytest.approx(
        scores.is_returned.mean(), abs=0.02
    )


def test_order_features_use_only_prior_returns_of_other_orders(spark):
    sales = [
        {"order_id": o, "order_date": date(2024, n, 1)} for n, o in enumerate("ABCD", 1)
    ]
    return_dates = {"A": date(2024, 3, 1), "B": date(2023, 1, 1), "C": None}
    returns = [
        {"order_id": order, "return_date": day} for order, day in return_dates.items()
    ]
    shop = build_shop(spark, sales, returns)
    features_df = build_order_features(build_report_fact(shop), shop.returns)
    assert values(features_df, "placed", "returned", by="order_id") == [
        (0, 0),
        (1, 0),
        (2, 1),
        (3, 2),
    ]


def test_shipping_time_and_discount_features_are_not_capped(spark):
    cases = [(date(2024, 6, 15), 0.5), (date(2024, 7, 31), 0.9)]
    shop = build_shop(
        spark, [{"ship_date": day, "discount": discount} for day, discount in cases]
    )
    features_df = build_order_features(build_report_fact(shop), shop.returns)
    actual = values(features_df, "log_days_to_ship", "deepest_discount")
    assert np.allclose(actual, [(np.log(15), 0.5), (np.log(61), 0.9)])


@pytest.mark.parametrize(
    ("labels", "rate"), [([], 0.5), ([0, 0], 0), ([1], 1), ([0, 0, 0, 1], 0.25)]
)
def test_model_depends_only_on_supplied_training_data(spark, folder, labels, rate):
    train_df = spark.createDataFrame(
        [(0.0, label) for label in labels], "x double, label int"
    )
    train(train_df, ["x"], "binomial", folder)
    predictions_df = predict(spark.createDataFrame([(0.0,)], "x double"), folder)
    assert values(predictions_df, "prediction") == [pytest.approx(rate, abs=0.001)]


def test_forecast_outperforms_prior_quarter_mean(spark, medium_source):
    forecast_df = revenue_forecast(spark, medium_source)
    daily_pdf = table(forecast_df, ["category", "forecast_date"]).astype(float)
    fact_pdf = load_dated_fact(medium_source).dropna(subset="category")
    assert (
        daily_pdf.groupby("category").size().tolist()
        == [92] * fact_pdf.category.nunique()
    )
    quarterly_revenue = (
        fact_pdf.query("order_year == 2024").groupby("order_quarter").revenue.sum()
    )
    assert daily_pdf.baseline_revenue.sum() == pytest.approx(quarterly_revenue[3])
    assert daily_pdf.actual_revenue.sum() == pytest.approx(quarterly_revenue[4])

    mse = daily_pdf.sub(daily_pdf.actual_revenue, axis=0).pow(2).mean()
    assert mse.forecast_revenue < mse.baseline_revenue


@pytest.mark.parametrize(
    ("score", "key", "last_known_day"),
    [
        (score_churn, "customer_id", CUT_OFF),
        (score_future_value, "customer_id", CUT_OFF),
        (
            lambda fact_df, _: forecast_revenue(fact_df),
            ["category", "forecast_date"],
            date(2024, 9, 30),
        ),
    ],
)
def test_edge_case_predictions_do_not_leak_future_data(
    spark, odd_source, folder, score, key, last_known_day
):
    fact_df = read_report_fact(spark, odd_source)
    with_future, without_future = (
        table(score(df, folder), key).iloc[:, -1]
        for df in (fact_df, fact_df.where(F.col("order_date") <= last_known_day))
    )
    assert np.isfinite(with_future).all() and (with_future >= 0).all()
    pd.testing.assert_series_equal(with_future, without_future, rtol=1e-6)


def test_return_risk_handles_edge_cases(spark, odd_source):
    scores = table(return_risk_scores(spark, odd_source), "order_id")
    assert set(scores.index) == set(
        load_dated_fact(odd_source).query("order_year == 2024").order_id
    )
    assert scores.return_probability.between(0, 1).all()


def test_recommendations_match_brute_force_scoring(spark, odd_source, as_on_a_cluster):
    history = split_at_cut_off(odd_source)[0].fillna({"category": "(none)"})
    purchases = history.groupby(
        ["customer_id", "product_id", "category"], as_index=False
    ).order_date.max()
    half_lives = (
        np.array([(CUT_OFF - day).days for day in purchases.order_date])
        / HALF_LIFE_DAYS
    )
    purchases["weight"] = np.floor(PURCHASE_POINTS * 0.5**half_lives).clip(1)
    products = purchases.groupby(
        ["product_id", "category"], as_index=False
    ).weight.sum()
    share_of_category = products.weight / products.groupby("category").weight.transform(
        "sum"
    )

    recommendations = table(
        product_recommendations(spark, odd_source), ["customer_id", "rank"]
    )
    for customer, customer_purchases in purchases.groupby("customer_id"):
        affinity = products.category.map(
            customer_purchases.category.value_counts()
        ).fillna(0)
        scores = (
            affinity * share_of_category
            + AFFINITY_PRIOR * products.weight / products.weight.sum()
        )
        expected = scores[
            ~products.product_id.isin(customer_purchases.product_id)
        ].nlargest(10)
        actual = recommendations[
            recommendations.index.get_level_values("customer_id") == customer
        ]
        assert actual.score.tolist() == pytest.approx(expected.tolist())
        assert (
            actual.product_id.is_unique
            and not actual.product_id.isin(customer_purchases.product_id).any()
        )


def test_recommendations_outperform_popularity_baseline(spark, medium_source, folder):
    recommendations = (
        product_recommendations(spark, medium_source, folder).toArrow().to_pandas()
    )
    history, holdout = split_at_cut_off(medium_source)
    holdout_pairs = set(zip(holdout.customer_id, holdout.product_id))
    recommended_pairs = zip(recommendations.customer_id, recommendations.product_id)
    assert recommendations.bought_later.tolist() == [
        pair in holdout_pairs for pair in recommended_pairs
    ]
    assert len(recommendations) == 10 * history.customer_id.nunique()

    buyer_counts = history.groupby("product_id").customer_id.nunique()
    best_sellers = buyer_counts.sort_values(ascending=False, kind="stable").index
    baseline_hits = sum(
        (customer, product) in holdout_pairs
        for customer, purchased_ids in history.groupby("customer_id").product_id
        for product in best_sellers[~best_sellers.isin(purchased_ids)][:10]
    )
    hits = recommendations.bought_later.sum()
    assert hits >= 1.05 * baseline_hits
    assert tuple(read_quality_metrics(spark, folder, "recommendations")) == (
        hits,
        baseline_hits,
    )


def test_clusters_are_compact_and_saved_model_scores_new_customers(
    spark, medium_source, folder
):
    customers = table(rfm_clusters(spark, medium_source, folder), "customer_id")
    points = customers[FEATURE_COLUMNS]
    assert np.allclose(points.mean(), 0) and np.allclose(points.std(ddof=0), 1)

    centroids = points.groupby(customers.cluster).mean()
    assert (
        centroids.index.tolist() == [1, 2, 3, 4, 5]
        and centroids.z_monetary.is_monotonic_increasing
    )
    distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == customers.cluster).mean() >= 0.98
    assert distances[range(len(points)), customers.cluster - 1].mean() <= 0.9

    model = ClusterModel.load(spark, f"{folder}/rfm_clusters/model.json")
    assert values(
        model.assign(spark.createDataFrame([(1, 0, 50, 500_000)], RFM_SCHEMA)),
        "cluster",
    ) == [5]


def test_one_cluster_per_distinct_point_when_fewer_than_k(spark):
    rows = [(1, 7, 3, 90), (2, 7, 3, 10), (3, 7, 3, 90), (4, None, 3, 5), (5, 7, 3, 0)]
    rfm_df = spark.createDataFrame(rows, RFM_SCHEMA)
    assigned_df = fit_clusters(rfm_df).assign(rfm_df)
    actual = values(
        assigned_df, "z_recency", "z_frequency", "cluster", by="customer_id"
    )
    assert actual == [(0, 0, 2), (0, 0, 1), (0, 0, 2)]
