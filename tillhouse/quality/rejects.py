"""Identify the raw rows rejected during cleaning and the reason for each rejection."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.customers.staging import CUSTOMER_RULES
from tillhouse.functions import all_of, classify, flag
from tillhouse.marketing.staging import CAMPAIGN_RULES
from tillhouse.sales.staging import ORDER_ITEM_RULES, ORDER_RULES, PRODUCT_RULES

# Reuse the silver models' filter rules, so that valid and rejected row counts add up to the raw row count.
CLEANING_RULES = {
    "raw_customers": CUSTOMER_RULES,
    "raw_orders": ORDER_RULES,
    "raw_order_items": ORDER_ITEM_RULES,
    "raw_products": PRODUCT_RULES,
    "raw_marketing_campaigns": CAMPAIGN_RULES,
}


def get_rejected_rows(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return the rows that fail a rule, adding the first ``failed_column`` and a ``reason`` of missing or invalid."""
    failed_column_expr = classify(
        {column: f"NOT {flag(rule)}" for column, rule in rules.items()}
    )
    is_missing_expr = " OR ".join(
        f"failed_column = '{column}' AND {column} IS NULL" for column in rules
    )
    return (
        df.filter(f"NOT {flag(all_of(rules.values()))}")
        .selectExpr("*", f"{failed_column_expr} AS failed_column")
        .selectExpr("*", f"IF({is_missing_expr}, 'missing', 'invalid') AS reason")
    )
