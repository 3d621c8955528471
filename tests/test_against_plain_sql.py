"""Tests that every job with a deterministic result matches its reference SQL in DuckDB."""

import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.helpers import assert_matches_sql
from tillhouse.jobs import JOBS
from tillhouse.plain_sql import load_plain_sql
from tillhouse.run import RunConfig

REFERENCE_SQL = load_plain_sql()


@pytest.fixture(scope="module")
def comparisons(spark, request) -> dict[tuple[str, str], Future]:
    """Run the selected comparisons concurrently, since query planning dominates runtime on such small inputs."""

    def compare(shop: str, job: str, data_dir: str) -> None:
        result_df = JOBS[job](
            spark, data_dir, RunConfig(database_prefix=f"{shop}_{job}_")
        )
        assert_matches_sql(result_df, REFERENCE_SQL[job], data_dir)

    selected = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    selected = [
        case
        for case in selected
        if case["shop"] != "sample_dir" or "TEST_DATA_DIR" in os.environ
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (case["shop"], case["job"]): pool.submit(
                compare, **case, data_dir=request.getfixturevalue(case["shop"])
            )
            for case in selected
        }


@pytest.mark.parametrize("job", [name for name in JOBS if name in REFERENCE_SQL])
@pytest.mark.parametrize("shop", ["sample_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(request, comparisons, shop, job):
    request.getfixturevalue(shop)
    comparisons[shop, job].result()


def test_only_approximate_ml_and_change_log_jobs_lack_reference_sql():
    assert set(JOBS) - set(REFERENCE_SQL) == {
        "approx_revenue_percentiles",
        "approx_category_reach",
        "churn_prediction",
        "customer_rfm_clusters",
        "review_sentiment_model",
        "demand_forecast_model",
        "inventory_change_log",
    }
