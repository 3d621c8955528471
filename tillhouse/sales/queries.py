"""Sales job entry points. Each reads from a data directory and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_first

from tillhouse.plans.shop import Shop
from tillhouse.quality.declared import PRODUCT_CHECKS
from tillhouse.quality.suite import enforce_checks
from tillhouse.run import RunConfig
from tillhouse.sales import baskets, orders, products


def stg_orders(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Publish the silver view of cleaned order headers."""
    return Shop(spark, data_dir, run).refresh("stg_orders")


def stg_order_items(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Publish the silver view of cleaned order lines."""
    return Shop(spark, data_dir, run).refresh("stg_order_items")


def stg_products(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Publish the silver view of active, priced products."""
    return Shop(spark, data_dir, run).refresh("stg_products")


def current_products(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return the latest version of each product, if that version is active and valid."""
    return Shop(spark, data_dir, run).read("current_products")


def fct_orders(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Write the order fact table, with customer attributes, amounts and basket metrics."""
    return Shop(spark, data_dir, run).refresh("fct_orders")


def fct_order_items(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Write the order line fact table, with product, order and customer attributes, profit and price variance."""
    return Shop(spark, data_dir, run).refresh("fct_order_items")


def dim_products(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Write the product dimension, with total sales and average discount, and validate its primary key."""
    shop = Shop(spark, data_dir, run)
    dimension = shop.refresh("dim_products")
    enforce_checks(shop.read, PRODUCT_CHECKS)
    return dimension


def rpt_product_performance(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Write the product performance report and return it sorted by net revenue descending, unsold products first."""
    shop = Shop(spark, data_dir, run)
    shop.substitute(
        "fct_order_items", shop.read("fct_order_items").filter("is_completed")
    )
    shop.compute_once("fct_order_items", products.PERFORMANCE_INPUTS)
    return shop.refresh("rpt_product_performance").orderBy(
        desc_nulls_first("net_revenue")
    )


def rpt_monthly_sales(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Write the report of monthly order count, revenue and average order value."""
    return Shop(spark, data_dir, run).refresh("rpt_monthly_sales")


def sales_velocity(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return average daily units sold per product over the last 30 days."""
    return Shop(spark, data_dir, run).read("sales_velocity")


def product_rank_trends(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Rank products by monthly net revenue, with month-over-month rank and revenue changes."""
    return Shop(spark, data_dir, run).apply(products.product_rank_trends)


def order_reconciliation(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Reconcile order headers and lines to find orphaned lines, empty orders, duplicates and subtotal mismatches."""
    return Shop(spark, data_dir, run).apply(orders.order_reconciliation)


def duplicate_order_impact(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Measure how much duplicate orders overstate each month's revenue."""
    return Shop(spark, data_dir, run).apply(orders.duplicate_order_impact)


def products_bought_together(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    min_orders: int = 3,
) -> DataFrame:
    """Return frequent product pairs from completed orders, with support, confidence and lift."""
    return Shop(spark, data_dir, run).apply(
        baskets.products_bought_together, min_orders=min_orders
    )
