"""Order and order line fact tables. Inputs are not deduplicated, so duplicate join keys cause fan-out.

When customers and products are too large to broadcast, each fact table is shuffled twice. Derived columns are
therefore recomputed after the joins, which lets Spark prune them from the shuffles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import (
    classify,
    flag,
    if_positive,
    money,
    money_share,
    named,
    ratio,
)
from tillhouse.operators.joins import skew_join
from tillhouse.sales.staging import (
    HAS_LINE_DISCOUNT,
    HAS_ORDER_DISCOUNT,
    ORDER_CALENDAR,
    subtotal,
)

# Inclusive thresholds for the order and line flags, in dollars, products or units.
LARGE_ORDER_TOTAL = 100
MULTI_PRODUCT_COUNT = 5
BULK_QUANTITY = 3
HIGH_VALUE_LINE = 100

LINE_PROFIT = money("line_total_after_discount - quantity * cost")
PRICE_VS_CURRENT = classify(
    {
        "higher_than_current": "unit_price > price",
        "lower_than_current": "unit_price < price",
    },
    otherwise="same_as_current",
)


def _with_expressions(rows: DataFrame, **expressions: str) -> DataFrame:
    return rows.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def _with_customer(orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    customers = stg_customers.selectExpr(
        "customer_id",
        "first_name AS customer_first_name",
        "last_name AS customer_last_name",
        "acquisition_channel AS customer_acquisition_channel",
        "customer_age",
        "days_since_signup",
    )
    return skew_join(orders, customers, "customer_id", "left")


def fct_orders(
    stg_orders: DataFrame, stg_customers: DataFrame, stg_order_items: DataFrame
) -> DataFrame:
    """Build the order fact table with customer attributes, amounts and basket size.

    The two ``_at_order`` columns hold age and tenure as of the run date. ``net_revenue`` subtracts the discount
    from the total, even though the total is already net of the discount.
    """
    basket_sizes = stg_order_items.groupBy("order_id").agg(
        *named(products="count(DISTINCT product_id)", units="sum(quantity)")
    )
    orders = _with_expressions(
        _with_customer(
            skew_join(stg_orders, basket_sizes, "order_id", "left"), stg_customers
        ),
        **ORDER_CALENDAR,
        subtotal_amount=subtotal(
            "total_amount", "shipping_cost", "tax_amount", "discount_amount"
        ),
        has_discount=HAS_ORDER_DISCOUNT,
    )
    return orders.selectExpr(
        "order_id",
        "customer_id",
        "customer_first_name",
        "customer_last_name",
        "customer_acquisition_channel",
        "order_date",
        "order_status",
        "payment_method",
        "order_year",
        "order_month",
        "order_quarter",
        "order_year_month",
        "order_day_of_week",
        "subtotal_amount",
        "shipping_cost",
        "tax_amount",
        "discount_amount",
        "total_amount",
        f"{money_share('discount_amount', 'total_amount')} AS discount_percentage",
        f"{money('total_amount - discount_amount')} AS net_revenue",
        "coalesce(products, 0) AS unique_products_count",
        "coalesce(units, 0) AS total_items_quantity",
        f"{if_positive('units', ratio('subtotal_amount', 'units'))} AS avg_item_value",
        "is_completed",
        "is_cancelled",
        "has_discount",
        f"total_amount >= {LARGE_ORDER_TOTAL} AS is_large_order",
        f"{flag(f'products >= {MULTI_PRODUCT_COUNT}')} AS is_multi_product_order",
        "customer_age AS customer_age_at_order",
        "days_since_signup AS customer_tenure_at_order",
        "shipping_address",
        "created_at AS order_created_at",
    )


def fct_order_items(
    stg_order_items: DataFrame,
    stg_orders: DataFrame,
    stg_products: DataFrame,
    stg_customers: DataFrame,
) -> DataFrame:
    """Build the order line fact table for known orders and active products, estimating profit at current cost.

    Customers are joined to orders first to avoid an extra shuffle of order lines, the largest table.
    """
    orders = _with_customer(
        stg_orders.drop("created_at", "has_discount"), stg_customers
    )
    net_total_col = "line_total_after_discount"
    order_lines = _with_expressions(
        skew_join(
            skew_join(stg_order_items, orders, "order_id"),
            stg_products.drop("created_at"),
            "product_id",
        ),
        **ORDER_CALENDAR,
        discount_percentage=money_share(
            "discount_applied", money(f"{net_total_col} + discount_applied")
        ),
        has_discount=HAS_LINE_DISCOUNT,
    )
    return order_lines.selectExpr(
        "order_item_id",
        "order_id",
        "product_id",
        "customer_id",
        "product_name",
        "product_category",
        "product_subcategory",
        "brand",
        "customer_first_name",
        "customer_last_name",
        "customer_acquisition_channel",
        "order_date",
        "order_status",
        "order_year",
        "order_month",
        "order_quarter",
        "quantity",
        "unit_price",
        "line_total",
        "discount_applied",
        net_total_col,
        "discount_percentage",
        f"{money('quantity * cost')} AS estimated_cost",
        f"{LINE_PROFIT} AS estimated_profit",
        f"{money_share(LINE_PROFIT, net_total_col)} AS estimated_profit_margin_pct",
        f"{money('unit_price - price')} AS price_difference_from_current",
        f"{PRICE_VS_CURRENT} AS price_vs_current",
        "is_completed",
        "is_cancelled",
        "has_discount",
        f"quantity >= {BULK_QUANTITY} AS is_bulk_purchase",
        f"{flag(f'{net_total_col} >= {HIGH_VALUE_LINE}')} AS is_high_value_line",
        "created_at AS line_item_created_at",
    )
