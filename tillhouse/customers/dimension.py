"""Customer dimension: one row per customer with aggregated order history."""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions import (
    classify,
    days_until,
    money_or_zero,
    money_sum,
    named,
    ratio,
)
from tillhouse.operators.joins import skew_join

FULL_NAME = "concat(first_name, ' ', last_name) AS full_name"

# RFM segments by order count, revenue in dollars and days since the last order.
CUSTOMER_SEGMENT = classify(
    {
        "never_purchased": "total_orders = 0",
        "one_time": "total_orders = 1",
        "occasional": "total_orders <= 5",
        "regular": "total_orders <= 10",
    },
    otherwise="champion",
)
VALUE_TIER = classify(
    {
        "no_value": "lifetime_revenue = 0",
        "low_value": "lifetime_revenue < 100",
        "medium_value": "lifetime_revenue < 500",
        "high_value": "lifetime_revenue < 1000",
    },
    otherwise="vip",
)
ACTIVITY_STATUS = classify(
    {
        "never_ordered": "days_since_last_order IS NULL",
        "active": "days_since_last_order <= 30",
        "at_risk": "days_since_last_order <= 90",
    },
    otherwise="churned",
)

# Coarser revenue tiers, with thresholds independent of VALUE_TIER.
CUSTOMER_TIER = classify(
    {"vip": "revenue > 1000", "high_value": "revenue > 500"}, otherwise="standard"
)


def dim_customers(
    stg_customers: DataFrame, stg_orders: DataFrame, as_of: date
) -> DataFrame:
    """Enrich each account with order metrics (all order statuses) and frequency, value and recency segments."""
    profiles_df = skew_join(
        stg_customers, _aggregate_customer_orders(stg_orders), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "email",
        "first_name",
        "last_name",
        FULL_NAME,
        "phone_clean AS phone",
        "date_of_birth",
        "customer_age",
        "acquisition_channel",
        "created_at AS account_created_at",
        "days_since_signup AS customer_tenure_days",
        "coalesce(orders, 0) AS total_orders",
        "coalesce(completed, 0) AS completed_orders",
        "coalesce(cancelled, 0) AS cancelled_orders",
        f"{money_or_zero('revenue')} AS lifetime_revenue",
        f"coalesce({ratio('revenue', 'order_rows', places=6, precision=22)}, 0) AS avg_order_value",
        "first_date AS first_order_date",
        "last_date AS most_recent_order_date",
        f"{days_until('last_date', as_of)} AS days_since_last_order",
        "coalesce(discounted_rows, 0) AS orders_with_discount",
        f"{money_or_zero('discounts')} AS total_discounts_received",
    )
    return profiles_df.selectExpr(
        "*",
        f"{CUSTOMER_SEGMENT} AS customer_segment",
        f"{VALUE_TIER} AS value_tier",
        f"{ACTIVITY_STATUS} AS activity_status",
        "total_orders > 0 AS has_purchased",
        "cancelled_orders > 0 AS has_cancelled_order",
        "orders_with_discount > 0 AS uses_discounts",
    )


def _aggregate_customer_orders(stg_orders: DataFrame) -> DataFrame:
    """Aggregate order metrics per customer.

    Grouping by order first spreads skewed customer keys across tasks. It also replaces three distinct counts,
    which would make Spark expand every row four times, with plain counts.
    """
    per_order_df = stg_orders.groupBy("customer_id", "order_id").agg(
        *named(
            is_completed="bool_or(is_completed)",
            is_cancelled="bool_or(is_cancelled)",
            order_rows="count(*)",
            discounted_rows="count_if(has_discount)",
            revenue=money_sum("total_amount"),
            discounts=money_sum("discount_amount"),
            first_date="min(order_date)",
            last_date="max(order_date)",
        )
    )
    return per_order_df.groupBy("customer_id").agg(
        *named(
            orders="count(*)",
            completed="count_if(is_completed)",
            cancelled="count_if(is_cancelled)",
            order_rows="sum(order_rows)",
            discounted_rows="sum(discounted_rows)",
            revenue=money_sum("revenue"),
            discounts=money_sum("discounts"),
            first_date="min(first_date)",
            last_date="max(last_date)",
        )
    )


def customer_tiers(current_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Return order count, revenue and a three-level tier per customer. Revenue is null if there are no orders."""
    totals_df = stg_orders.groupBy("customer_id").agg(
        *named(orders="count(*)", revenue=money_sum("total_amount"))
    )
    return current_customers.join(totals_df, "customer_id", "left").selectExpr(
        "customer_id",
        FULL_NAME,
        "coalesce(orders, 0) AS total_orders",
        "revenue AS lifetime_revenue",
        f"{CUSTOMER_TIER} AS customer_tier",
    )
