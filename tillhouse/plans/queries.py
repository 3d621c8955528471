"""Build jobs. Each reads a data directory and returns a report on the models it published."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import builds
from tillhouse.plans.shop import Shop
from tillhouse.run import RunConfig


def run_models(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Publish the ten core models and report each one's row count and control total."""
    return builds.run_models(Shop(spark, data_dir, run))


def category_mart_build(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Build and validate the category models, from raw categories to the sales report table."""
    return builds.build_area(Shop(spark, data_dir, run), "categories")


def review_mart_build(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Build and validate the review models, from raw reviews to the product and reviewer report tables."""
    return builds.build_area(Shop(spark, data_dir, run), "reviews")


def inventory_mart_build(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    full_refresh: bool = False,
) -> DataFrame:
    """Build and validate the inventory and supplier models.

    The movement fact is fully loaded on the first run, then merged incrementally unless ``full_refresh`` is set.
    """
    return builds.build_area(
        Shop(spark, data_dir, run), "inventory", full_refresh=full_refresh
    )
