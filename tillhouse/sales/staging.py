"""Silver models for orders, order lines and products."""

from datetime import date

from tillhouse.functions import (
    classify,
    days_until,
    flag,
    money,
    money_or_zero,
    money_share,
    normalized,
    one_of,
    percentage,
    slug,
    title_case,
)
from tillhouse.operators.relations import Relation, SqlModel, select_sql
from tillhouse.operators.versions import deduplicate

# Valid order statuses.
ORDER_STATUSES = (
    "pending",
    "processing",
    "shipped",
    "delivered",
    "cancelled",
    "returned",
)

# Validation rules keyed by column, in schema order. Raw rows that fail any rule are dropped.
ORDER_RULES = {
    "order_id": "order_id IS NOT NULL",
    "customer_id": "customer_id IS NOT NULL",
    "order_date": "order_date IS NOT NULL",
    "order_status": one_of(normalized("order_status"), ORDER_STATUSES),
    "total_amount": "total_amount IS NULL OR total_amount >= 0",
    "created_at": "created_at IS NOT NULL",
}
ORDER_ITEM_RULES = {
    "order_item_id": "order_item_id IS NOT NULL",
    "order_id": "order_id IS NOT NULL",
    "product_id": "product_id IS NOT NULL",
    "quantity": "quantity > 0",
    "unit_price": "unit_price IS NULL OR unit_price >= 0",
    "line_total": "line_total IS NULL OR line_total >= 0",
}
PRODUCT_RULES = {
    "product_id": "product_id IS NOT NULL",
    "price": "price > 0",
    "cost": "cost IS NOT NULL",
    "is_active": "is_active",
}

# Derived column expressions for cleaned orders and order lines.
ORDER_CALENDAR = {
    "order_year": "year(order_date)",
    "order_month": "month(order_date)",
    "order_quarter": "quarter(order_date)",
    "order_year_month": "date_format(order_date, 'yyyy-MM')",
    "order_day_of_week": "dayname(order_date)",
}
HAS_ORDER_DISCOUNT = flag("discount_amount > 0")
HAS_LINE_DISCOUNT = flag("discount_applied > 0")

# Price bands, in dollars.
PRICE_CATEGORY = classify(
    {"budget": "price < 50", "mid_range": "price <= 150"}, otherwise="premium"
)


def subtotal(total: str, shipping: str, tax: str, discount: str) -> str:
    """Return a SQL expression for the order subtotal before shipping, tax and discount."""
    return money(f"{total} - {shipping} - {tax} + {discount}")


@SqlModel
def stg_orders(raw_orders: Relation) -> str:
    """Stage valid order headers with a subtotal, date parts and flags. Duplicate rows and IDs are retained.

    Status flags are derived from the raw, unnormalized status: ``DELIVERED`` is output as ``delivered``
    but is not flagged as completed.
    """
    total, shipping, tax, discount = map(
        money_or_zero,
        ["total_amount", "shipping_cost", "tax_amount", "discount_amount"],
    )
    columns = [
        "order_id",
        "customer_id",
        "order_date",
        f"{normalized('order_status')} AS order_status",
        f"{total} AS total_amount",
        f"{shipping} AS shipping_cost",
        f"{tax} AS tax_amount",
        f"{discount} AS discount_amount",
        f"{subtotal(total, shipping, tax, discount)} AS subtotal_amount",
        f"{normalized('payment_method')} AS payment_method",
        "trim(shipping_address) AS shipping_address",
        "created_at",
        *(f"{expr} AS {name}" for name, expr in ORDER_CALENDAR.items()),
        "order_status <=> 'delivered' AS is_completed",
        "order_status <=> 'cancelled' AS is_cancelled",
        f"{HAS_ORDER_DISCOUNT} AS has_discount",
    ]
    return select_sql(raw_orders, columns, ORDER_RULES.values())


@SqlModel
def stg_order_items(raw_order_items: Relation) -> str:
    """Stage valid order lines with a discounted total and discount percentage. Duplicate rows and IDs are retained.

    A null line total is output as 0, but discount calculations fall back to quantity times unit price.
    """
    gross_total = f"coalesce(line_total, {money('quantity * unit_price')})"
    discount = money_or_zero("discount_applied")
    columns = [
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        f"{money_or_zero('unit_price')} AS unit_price",
        f"{money_or_zero('line_total')} AS line_total",
        f"{discount} AS discount_applied",
        f"{money_or_zero('quantity * unit_price')} AS calculated_line_total",
        f"{money(f'{gross_total} - {discount}')} AS line_total_after_discount",
        f"{money_share(discount, gross_total)} AS discount_percentage",
        f"{HAS_LINE_DISCOUNT} AS has_discount",
        "created_at",
    ]
    return select_sql(raw_order_items, columns, ORDER_ITEM_RULES.values())


def _product_columns(as_of: date) -> list[str]:
    return [
        "product_id",
        f"{title_case('product_name')} AS product_name",
        f"{slug('product_category')} AS product_category",
        f"{slug('product_subcategory')} AS product_subcategory",
        f"{title_case('brand')} AS brand",
        "sku",
        "price",
        "cost",
        f"{percentage('price - cost', 'price')} AS profit_margin_pct",
        f"{money('price - cost')} AS profit_amount",
        f"{PRICE_CATEGORY} AS price_category",
        "created_at",
        "updated_at",
        "is_active",
        f"{days_until('created_at', as_of)} AS days_since_created",
    ]


@SqlModel
def stg_products(raw_products: Relation, as_of: date) -> str:
    """Stage active, priced products with normalized labels, margin and price band. Duplicates are retained."""
    return select_sql(raw_products, _product_columns(as_of), PRODUCT_RULES.values())


@SqlModel
def current_products(raw_products: Relation, as_of: date) -> str:
    """Select and clean the latest version of each product, if that version is active and valid."""
    latest_versions_sql = deduplicate.sql(raw_products, ["product_id"], ["updated_at"])
    return select_sql(
        f"({latest_versions_sql})",
        [*_product_columns(as_of), "version_count"],
        PRODUCT_RULES.values(),
    )
