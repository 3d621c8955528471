"""Tests for the accuracy of ML models and approximate aggregations, and for handling of minimal or empty input."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.helpers import row_multiset, index_by_key, create_df, run_sql
from tillhouse.categories import reports
from tillhouse.categories.queries import approx_category_reach
from tillhouse.customers.cohorts import COHORT_KEY, REVENUE_PERCENTILES
from tillhouse.customers.queries import approx_revenue_percentiles
from tillhouse.learning import churn, demand, queries, segments, sentiment
from tillhouse.plain_sql import load_plain_sql
from tillhouse.plans.shop import Shop

REFERENCE_SQL = load_plain_sql()


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    labels = labels.astype(bool)
    num_positive = labels.sum()
    num_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )


def sql_rows(query: str, model_name: str, data_dir: str) -> set[tuple]:
    table = run_sql(f"WITH model AS ({REFERENCE_SQL[model_name]}) {query}", data_dir)
    return set(zip(*(column.to_pylist() for column in table.columns)))


def test_churn_model_matches_recency_auc_and_beats_constant_baseline(spark, sample_dir):
    predictions = queries.churn_prediction(spark, sample_dir).toPandas()
    assert set(
        zip(predictions.customer_id, predictions.recency_days, predictions.churned)
    ) == sql_rows(
        """SELECT customer_id, DATE '2025-04-02' - max(order_date) FILTER (order_date < '2025-04-02'),
            max(order_date) < '2025-04-02' FROM model GROUP BY 1 HAVING min(order_date) < '2025-04-02'""",
        "stg_orders",
        sample_dir,
    )
    recency_auc = area_under_curve(predictions.recency_days, predictions.churned)
    assert (
        area_under_curve(predictions.churn_probability, predictions.churned)
        > recency_auc - 0.02
    )
    assert (
        (predictions.churn_probability - predictions.churned) ** 2
    ).mean() < predictions.churned.var(ddof=0)


def test_churn_model_has_no_leakage_from_holdout_orders(spark, sample_dir):
    shop = Shop(spark, sample_dir)
    train_df = shop.read("stg_orders").where("order_date < '2025-04-02'")
    with_holdout, without_holdout = (
        index_by_key(
            shop.apply(churn.churn_prediction, **inputs),
            "customer_id",
            "churn_probability",
        )
        for inputs in ({}, {"stg_orders": train_df})
    )
    assert with_holdout == pytest.approx(without_holdout, abs=1e-6)


def test_clusters_are_compact_and_numbered_by_revenue(spark, sample_dir):
    customers = queries.customer_rfm_clusters(spark, sample_dir).toPandas()
    features = customers[list(segments.MEASURES)].astype(float)
    log_features = np.log1p(features.clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.cluster_id).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert customers.customer_id.is_unique and list(centroids.index) == [1, 2, 3, 4, 5]
    assert (
        features.lifetime_revenue.groupby(customers.cluster_id)
        .mean()
        .is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) + 1 == customers.cluster_id).mean() >= 0.97
    assert (
        squared_distances[customers.index, customers.cluster_id - 1].sum()
        <= 0.35 * scaled_features.size
    )


@pytest.mark.parametrize(
    ("revenues", "clusters"),
    [
        ([7, 7, 7], [1, 1, 1]),
        ([90, 1, 90, 8], [3, 1, 3, 2]),
        ([*[1000] * 50, 1001, 1002, 1003, 1], [*[2] * 50, 3, 4, 5, 1]),
    ],
)
def test_few_distinct_points_each_get_a_cluster(spark, revenues, clusters):
    customers_df = create_df(
        spark, customer_id=range(len(revenues)), lifetime_revenue=revenues
    ).selectExpr("*", "-customer_id AS days_since_last_order", "3 AS total_orders")
    assert index_by_key(
        segments.customer_rfm_clusters(customers_df), "customer_id", "cluster_id"
    ) == dict(enumerate(clusters))


def test_splitting_clusters_keeps_identical_points_together(spark):
    revenues = [9, 1, 9, 5]
    points_df = create_df(
        spark,
        id=range(4),
        lifetime_revenue=revenues,
        point=[[revenue / 3] for revenue in revenues],
    )
    clustered_df = segments.assign_cluster_ids(
        points_df.selectExpr("*", "0 AS cluster"), wanted=5
    )
    assert index_by_key(clustered_df, "id", "cluster_id") == {0: 3, 1: 1, 2: 3, 3: 2}


def test_sentiment_model_is_accurate_and_uses_only_text_features(spark, sample_dir):
    reviews_df = Shop(spark, sample_dir).read("stg_reviews")
    # Synthetic reviews: two whose text differs only in case, and two with null or empty text.
    synthetic_df = create_df(
        spark,
        review_id=[-1, -2, -3, -4],
        rating=[1, 5, 9, None],
        review_title=["Sent it back", "SENT IT BACK", None, ""],
        review_text=["too thin", "Too Thin", "", None],
    )
    predictions = sentiment.review_sentiment_model(
        reviews_df.unionByName(synthetic_df, True), date(2025, 1, 1)
    ).toPandas()
    holdout = predictions[predictions.is_positive.notna()]
    probabilities = (
        predictions[predictions.review_id < 0]
        .set_index("review_id")
        .positive_probability
    )

    assert (
        len(predictions)
        == 4
        + reviews_df.where(
            "NOT review_date < '2025-01-01' OR review_date IS NULL"
        ).count()
    )
    assert area_under_curve(holdout.positive_probability, holdout.is_positive) >= 0.85
    assert (
        probabilities[-1] == probabilities[-2] < probabilities[-3] == probabilities[-4]
    )


def test_demand_model_beats_moving_average_baseline(spark, sample_dir):
    forecast = queries.demand_forecast_model(spark, sample_dir).toPandas()
    assert set(
        zip(
            forecast.product_id,
            forecast.week_start,
            forecast.actual_units,
            forecast.baseline_units,
        )
    ) == sql_rows(
        """SELECT product_id, DATE '2025-06-02' + ahead::INT AS monday,
            sum(if(order_date - DATE '2025-06-02' - ahead BETWEEN 0 AND 6, quantity, 0))::BIGINT,
            sum(if(DATE '2025-06-02' - order_date BETWEEN 1 AND 28, quantity, 0)) / 4
        FROM model, range(0, 28, 7) AS days(ahead) GROUP BY 1, 2 HAVING min(order_date) < '2025-06-02'""",
        "fct_order_items",
        sample_dir,
    )
    errors = (
        np.log1p(forecast[["predicted_units", "baseline_units"]]).sub(
            np.log1p(forecast.actual_units), axis=0
        )
        ** 2
    )
    assert errors.predicted_units.mean() < errors.baseline_units.mean()


def test_demand_model_has_no_leakage_from_holdout_weeks(spark, sample_dir):
    shop = Shop(spark, sample_dir)
    train_df = shop.read("fct_order_items").where("order_date < '2025-06-02'")
    with_holdout, without_holdout = (
        shop.apply(demand.demand_forecast_model, **inputs)
        .orderBy("product_id", "week_start")
        .toPandas()
        for inputs in ({}, {"fct_order_items": train_df})
    )
    assert list(with_holdout.predicted_units) == pytest.approx(
        list(without_holdout.predicted_units), abs=1e-6
    )


@pytest.mark.parametrize(
    ("job", "is_sane"),
    [
        (queries.churn_prediction, "churn_probability BETWEEN 0 AND 1"),
        (queries.review_sentiment_model, "positive_probability BETWEEN 0 AND 1"),
        (queries.customer_rfm_clusters, "cluster_id BETWEEN 1 AND 5"),
        (queries.demand_forecast_model, "predicted_units BETWEEN 0 AND 1e9"),
    ],
)
def test_models_handle_edge_case_single_row_and_empty_inputs(
    spark, awkward_dir, one_row_dir, empty_dir, job, is_sane
):
    for data_dir in (awkward_dir, one_row_dir):
        assert job(spark, data_dir).where(f"({is_sane}) IS NOT TRUE").isEmpty()
    assert job(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("shop", ["sample_dir", "awkward_dir"])
def test_approx_percentiles_are_within_one_percent_rank_error(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    revenues = {}
    for customer in run_sql(REFERENCE_SQL["dim_customers"], data_dir).to_pylist():
        revenues.setdefault(tuple(customer[key] for key in COHORT_KEY), []).append(
            customer["lifetime_revenue"]
        )
    cohorts = approx_revenue_percentiles(spark, data_dir).collect()
    assert len(cohorts) == len(revenues)
    for cohort in cohorts:
        values = sorted(revenues[cohort[:4]])
        assert cohort.row_count == len(values)
        for name, percentile in REVENUE_PERCENTILES.items():
            min_rank = max(math.floor((percentile - 1) / 100 * len(values)), 1)
            max_rank = min(
                math.ceil((percentile + 1) / 100 * len(values)) + 1, len(values)
            )
            assert values[min_rank - 1] <= cohort[name] <= values[max_rank - 1]


@pytest.mark.parametrize("shop", ["sample_dir", "awkward_dir"])
def test_approx_reach_is_within_three_percent(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    exact = sql_rows(
        """SELECT product_category, date_trunc('month', order_date)::DATE AS month, count(*),
            count(DISTINCT customer_id), count(DISTINCT order_id)
        FROM model WHERE is_completed GROUP BY product_category, ROLLUP (month)""",
        "fct_order_items",
        data_dir,
    )
    estimated = {
        row[:2]: row[2:] for row in approx_category_reach(spark, data_dir).collect()
    }
    assert len(estimated) == len(exact)
    for category, month, line_count, *distinct_counts in exact:
        assert estimated[category, month][0] == line_count
        assert estimated[category, month][1:] == pytest.approx(
            distinct_counts, rel=0.03, abs=1
        )


def test_approx_reach_ignores_duplicates_and_row_order(spark):
    order_items_df = spark.range(0, 40_000, 1, 1).selectExpr(
        "id AS order_id",
        "id % 9000 AS customer_id",
        "true AS is_completed",
        "CAST(floor(log2(id + 1)) AS STRING) AS product_category",
        "add_months(DATE '2025-01-01', CAST(id % 3 AS INT)) AS order_date",
    )
    without_duplicates, with_duplicates = (
        row_multiset(reports.approx_category_reach(df).drop("line_count"))
        for df in (
            order_items_df,
            order_items_df.unionByName(order_items_df).repartition(5),
        )
    )
    assert without_duplicates == with_duplicates
