"""Marketing job entry points. Each reads from a data directory and returns a DataFrame."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marketing import attribution, returns
from tillhouse.plans.shop import Shop
from tillhouse.run import RunConfig


def stg_marketing_campaigns(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Publish the silver view of cleaned campaigns, with their rates, unit costs and status."""
    return Shop(spark, data_dir, run).refresh("stg_marketing_campaigns")


def marketing_spend_vs_revenue(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Compare monthly campaign spend with revenue from completed orders."""
    return Shop(spark, data_dir, run).apply(returns.marketing_spend_vs_revenue)


def campaign_roas(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    channel_types: Mapping[str, str] = returns.CHANNEL_CAMPAIGN_TYPES,
) -> DataFrame:
    """Compute return on ad spend (ROAS) per campaign, attributing orders by channel and date."""
    return Shop(spark, data_dir, run).apply(
        returns.campaign_roas, channel_types=channel_types
    )


def campaign_last_touch(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Compute each campaign's reach and last-touch orders and revenue, using a one-week lookback window."""
    return Shop(spark, data_dir, run).apply(attribution.campaign_last_touch)
