"""Product sales metrics. Order lines are aggregated before any join to avoid skew from best-selling products."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillhouse.functions import (
    classify,
    flag,
    literal,
    mean,
    money,
    money_mean,
    money_or_zero,
    money_sum,
    month_start,
    named,
    percentage,
)
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import with_rank

# Lookback window for the daily sales rate.
VELOCITY_DAYS = 30

# Order line fact columns used by the product report. It scans the table twice, so write or materialize it first.
PERFORMANCE_INPUTS = (
    "order_item_id",
    "order_id",
    "product_id",
    "customer_id",
    "quantity",
    "unit_price",
    "line_total",
    "discount_applied",
    "line_total_after_discount",
    "discount_percentage",
    "estimated_cost",
    "estimated_profit",
    "estimated_profit_margin_pct",
    "is_completed",
    "has_discount",
    "is_bulk_purchase",
)

# Performance tiers by net revenue in dollars.
PERFORMANCE_TIER = classify(
    {
        "top_performer": "net_revenue >= 10000",
        "strong_performer": "net_revenue >= 5000",
        "moderate_performer": "net_revenue >= 1000",
    },
    otherwise="low_performer",
)

# Tiers by average margin percentage. Comparing the sum with a multiple of the count avoids rounding the average.
MARGIN_TIER = classify(
    {
        "high_margin": "margin_sum >= 40 * lines",
        "medium_margin": "margin_sum >= 20 * lines",
    },
    otherwise="low_margin",
)


def rpt_product_performance(
    fct_order_items: DataFrame, stg_products: DataFrame
) -> DataFrame:
    """Compute sales, profit, discount usage and tiers per product from completed orders, including unsold products.

    Order lines are counted once per product row with the same attributes, so duplicate product rows inflate
    sums but do not affect averages or distinct counts.
    """
    attributes = stg_products.selectExpr(
        "product_id",
        "product_name",
        "product_category",
        "product_subcategory",
        "brand",
        "price_category",
        "price AS current_price",
        "cost AS current_cost",
        "profit_margin_pct AS current_profit_margin_pct",
    )
    products = attributes.groupBy(attributes.columns).agg(*named(copies="count(*)"))
    report = skew_join(
        products, _aggregate_completed_sales(fct_order_items), "product_id", "left"
    )
    return report.selectExpr("*", f"{money('net * copies')} AS net_revenue").selectExpr(
        *attributes.columns,
        "coalesce(orders, 0) AS orders_containing_product",
        "coalesce(customers, 0) AS unique_customers",
        "units * copies AS total_units_sold",
        f"{money('gross * copies')} AS gross_revenue",
        f"{money('discounts * copies')} AS total_discounts_given",
        "net_revenue",
        f"{money('cost * copies')} AS total_estimated_cost",
        f"{money('profit * copies')} AS total_estimated_profit",
        "avg_selling_price",
        "avg_line_value",
        "avg_quantity_per_order",
        "avg_profit_margin_pct",
        "coalesce(discounted_lines, 0) AS discounted_line_items",
        "avg_discount_percentage",
        "coalesce(discounted_share, 0) AS pct_sales_with_discount",
        f"{PERFORMANCE_TIER} AS performance_tier",
        f"{MARGIN_TIER} AS margin_tier",
        f"{flag('has_bulk_line')} AS has_bulk_purchases",
    )


def _aggregate_completed_sales(fct_order_items: DataFrame) -> DataFrame:
    """Aggregate completed order lines by product.

    Distinct counts are computed separately. Each one shuffles roughly one row per order line, and those rows
    would otherwise carry an aggregation buffer for every other measure.
    """
    by_product = fct_order_items.filter("is_completed").groupBy("product_id")
    distinct_counts = by_product.agg(
        *named(
            orders="count(DISTINCT order_id)",
            customers="count(DISTINCT customer_id)",
            discounted_lines="count(DISTINCT IF(has_discount, order_item_id, NULL))",
        )
    )
    totals = by_product.agg(
        *named(
            lines="count(*)",
            units="sum(quantity)",
            gross=money_sum("line_total"),
            discounts=money_sum("discount_applied"),
            net=money_sum("line_total_after_discount"),
            cost=money_sum("estimated_cost"),
            profit=money_sum("estimated_profit"),
            margin_sum=money_sum("estimated_profit_margin_pct"),
            avg_selling_price=money_mean("unit_price"),
            avg_line_value=money_mean("line_total_after_discount"),
            avg_quantity_per_order=mean("quantity"),
            avg_profit_margin_pct=money_mean("estimated_profit_margin_pct"),
            avg_discount_percentage=money_mean("discount_percentage"),
            discounted_share=percentage("count_if(has_discount)", "count(*)"),
            has_bulk_line="bool_or(is_bulk_purchase)",
        )
    )
    return totals.join(distinct_counts, "product_id", "left")


def dim_products(current_products: DataFrame, fct_order_items: DataFrame) -> DataFrame:
    """Build the active product dimension with units sold, net sales and average discount across all order statuses."""
    sales = fct_order_items.groupBy("product_id").agg(
        *named(
            units="sum(quantity)",
            net=money_sum("line_total_after_discount"),
            discount=money_mean("discount_percentage"),
        )
    )
    return current_products.join(sales, "product_id", "left").selectExpr(
        "product_id",
        "product_name",
        "product_category",
        "product_subcategory",
        "brand",
        "sku",
        "price",
        "cost",
        "price_category",
        "coalesce(units, 0) AS total_units_sold",
        f"{money_or_zero('net')} AS total_sales",
        "discount AS avg_discount_percentage",
    )


def sales_velocity(fct_order_items: DataFrame, as_of: date) -> DataFrame:
    """Compute average daily units sold per product, for orders dated from 30 days before the run date onward."""
    recent_lines = fct_order_items.filter(
        f"order_date >= {literal(as_of - timedelta(VELOCITY_DAYS))}"
    )
    return recent_lines.groupBy("product_id").agg(
        *named(
            total_sold="sum(quantity)",
            days_with_sales="count(DISTINCT order_date)",
            avg_daily_units=f"sum(quantity) / {VELOCITY_DAYS}",
        )
    )


def product_rank_trends(fct_order_items: DataFrame) -> DataFrame:
    """Rank products by monthly revenue from completed orders, with month-over-month rank and revenue changes."""
    monthly_revenue = (
        fct_order_items.filter("is_completed")
        .groupBy("product_id", *named(month_start=month_start("order_date")))
        .agg(*named(net_revenue=money_or_zero(money_sum("line_total_after_discount"))))
    )
    previous_row_expr = (
        "lag(struct(*)) OVER (PARTITION BY product_id ORDER BY month_start)"
    )
    is_consecutive_month = "add_months(before.month_start, 1) = month_start"
    return (
        with_rank(
            monthly_revenue, "revenue_rank", "net_revenue", within=["month_start"]
        )
        .selectExpr("*", f"{previous_row_expr} AS before")
        .selectExpr(
            "* EXCEPT (before)",
            f"IF({is_consecutive_month}, before.revenue_rank - revenue_rank, NULL) AS rank_change",
            f"IF({is_consecutive_month}, {money('net_revenue - before.net_revenue')}, NULL) AS revenue_change",
        )
    )
