"""Machine learning jobs. Each reads a data directory and returns scored rows."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import churn, demand, segments, sentiment
from tillhouse.plans.shop import Shop
from tillhouse.run import RunConfig


def churn_prediction(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return each buyer's churn probability as of 90 days before the run date, with the actual outcome."""
    return Shop(spark, data_dir, run).apply(churn.churn_prediction)


def customer_rfm_clusters(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return Shop(spark, data_dir, run).apply(segments.customer_rfm_clusters)


def review_sentiment_model(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Score the sentiment of the last six months of reviews with a text model trained on earlier reviews."""
    return Shop(spark, data_dir, run).apply(
        sentiment.review_sentiment_model, cutoff=run.months_back(6)
    )


def demand_forecast_model(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Backtest each product's demand forecast against actual sales over the last four weeks."""
    return Shop(spark, data_dir, run).apply(demand.demand_forecast_model)
