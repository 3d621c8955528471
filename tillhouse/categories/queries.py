"""Category job entry points. Each reads from a data directory and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.categories import reports, tree
from tillhouse.plans.shop import Shop
from tillhouse.run import RunConfig


def stg_categories(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Publish the silver view of cleaned categories."""
    return Shop(spark, data_dir, run).refresh("stg_categories")


def dim_categories(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Publish the cleaned categories and materialize their dimension, with the slug used to join to products."""
    return Shop(spark, data_dir, run).refresh("stg_categories", "dim_categories")


def category_hierarchy(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return each category's root, depth and path, flagging orphans and cycles."""
    return Shop(spark, data_dir, run).apply(tree.category_hierarchy)


def rpt_sales_by_category(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Materialize the report of orders, units, revenue and revenue rank per category."""
    return Shop(spark, data_dir, run).refresh("rpt_sales_by_category")


def rpt_category_sales_by_month(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Materialize the report of orders, units and revenue per category and month."""
    return Shop(spark, data_dir, run).refresh("rpt_category_sales_by_month")


def category_subtree_sales(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Roll up sales so that each category includes all of its descendants."""
    return Shop(spark, data_dir, run).apply(reports.category_subtree_sales)


def approx_category_reach(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Estimate distinct customers and orders per category, by month and over all time."""
    return Shop(spark, data_dir, run).apply(reports.approx_category_reach)
