"""Data quality check definitions for the warehouse tables."""

from datetime import date

from tillhouse.inventory.ledger import TRANSACTION_TYPES
from tillhouse.marketing.staging import CAMPAIGN_TYPES
from tillhouse.quality.suite import (
    Check,
    accepted_values,
    expression,
    not_null,
    primary_key,
    recency,
    relationships,
    single_primary,
)
from tillhouse.reviews.facts import RATINGS
from tillhouse.sales.staging import ORDER_STATUSES

# Labels that consumers of the gold tables rely on. They are deliberately defined separately from the models,
# so that changing a model's labels fails a check.
CUSTOMER_SEGMENTS = ("never_purchased", "one_time", "occasional", "regular", "champion")
VALUE_TIERS = ("no_value", "low_value", "medium_value", "high_value", "vip")
ACTIVITY_STATUSES = ("never_ordered", "active", "at_risk", "churned")
PERFORMANCE_TIERS = (
    "top_performer",
    "strong_performer",
    "moderate_performer",
    "low_performer",
)
MARGIN_TIERS = ("high_margin", "medium_margin", "low_margin")
CLASS_LABELS = {
    ("stg_suppliers", "lead_time_category"): ("fast", "medium", "slow"),
    ("stg_inventory_snapshots", "inventory_health"): (
        "critical",
        "low",
        "healthy",
        "overstocked",
    ),
    ("dim_suppliers", "supplier_tier"): ("platinum", "gold", "silver"),
    ("fct_reviews", "rating_category"): ("Poor", "Average", "Good"),
}

# The shop's departments.
DEPARTMENTS = (
    "workshop",
    "pantry",
    "trail & camp",
    "wardrobe",
    "playroom",
    "studio",
    "yard",
    "gadgetry",
)

EXPECTED_AVAILABLE = "quantity_on_hand - quantity_reserved"
MAX_COUNT_AGE_DAYS = 14

RAW_CHECKS = [
    *primary_key("raw_customers", "customer_id"),
    *primary_key("raw_customers", "email"),
    *primary_key("raw_orders", "order_id"),
    not_null("raw_orders", "customer_id"),
    *primary_key("raw_order_items", "order_item_id"),
    *primary_key("raw_products", "product_id"),
    *primary_key("raw_marketing_campaigns", "campaign_id"),
]

SILVER_CHECKS = [
    *primary_key("stg_customers", "customer_id"),
    *primary_key("stg_customers", "email"),
    *primary_key("stg_orders", "order_id"),
    not_null("stg_orders", "customer_id"),
    relationships("stg_orders", "customer_id", "stg_customers"),
    accepted_values("stg_orders", "order_status", ORDER_STATUSES),
    *primary_key("stg_order_items", "order_item_id"),
    not_null("stg_order_items", "order_id"),
    not_null("stg_order_items", "product_id"),
    relationships("stg_order_items", "order_id", "stg_orders"),
    relationships("stg_order_items", "product_id", "stg_products"),
    *primary_key("stg_products", "product_id"),
    not_null("stg_products", "price"),
    not_null("stg_products", "cost"),
    *primary_key("stg_marketing_campaigns", "campaign_id"),
    accepted_values("stg_marketing_campaigns", "campaign_type", CAMPAIGN_TYPES),
]

GOLD_CHECKS = [
    *primary_key("dim_customers", "customer_id"),
    *primary_key("dim_customers", "email"),
    accepted_values("dim_customers", "customer_segment", CUSTOMER_SEGMENTS),
    accepted_values("dim_customers", "value_tier", VALUE_TIERS),
    accepted_values("dim_customers", "activity_status", ACTIVITY_STATUSES),
    *primary_key("fct_orders", "order_id"),
    not_null("fct_orders", "customer_id"),
    relationships("fct_orders", "customer_id", "dim_customers"),
    *primary_key("fct_order_items", "order_item_id"),
    *(
        not_null("fct_order_items", column)
        for column in ("order_id", "product_id", "customer_id")
    ),
    not_null("rpt_customer_metrics", "customer_count"),
    *primary_key("rpt_product_performance", "product_id"),
    accepted_values("rpt_product_performance", "performance_tier", PERFORMANCE_TIERS),
    accepted_values("rpt_product_performance", "margin_tier", MARGIN_TIERS),
]

SHOP_CHECKS = [*RAW_CHECKS, *SILVER_CHECKS, *GOLD_CHECKS]

PRODUCT_CHECKS = primary_key("dim_products", "product_id")

CATEGORY_CHECKS = [
    *primary_key("stg_categories", "category_id"),
    not_null("stg_categories", "category_name"),
    *primary_key("dim_categories", "category_id"),
]

REVIEW_CHECKS = [
    *primary_key("stg_reviews", "review_id"),
    *(
        not_null("stg_reviews", column)
        for column in ("product_id", "customer_id", "rating", "review_date")
    ),
    accepted_values("stg_reviews", "rating", RATINGS),
    relationships("stg_reviews", "product_id", "stg_products"),
    relationships("stg_reviews", "customer_id", "stg_customers"),
    *primary_key("fct_reviews", "review_id"),
    *primary_key("rpt_product_ratings", "product_id"),
    *primary_key("rpt_customer_review_activity", "customer_id"),
]

# Checks on source values, before cleaning can repair or drop them.
RAW_VALUE_CHECKS = [
    accepted_values("raw_orders", "order_status", ORDER_STATUSES),
    accepted_values("raw_marketing_campaigns", "campaign_type", CAMPAIGN_TYPES),
    accepted_values(
        "raw_inventory_transactions", "transaction_type", TRANSACTION_TYPES
    ),
    accepted_values("raw_reviews", "rating", RATINGS),
]

# Maps each source foreign key to the table and column it references.
FOREIGN_KEYS = {
    ("raw_orders", "customer_id"): ("raw_customers", "customer_id"),
    ("raw_order_items", "order_id"): ("raw_orders", "order_id"),
    ("raw_order_items", "product_id"): ("raw_products", "product_id"),
    ("raw_categories", "parent_category_id"): ("raw_categories", "category_id"),
    ("raw_reviews", "product_id"): ("raw_products", "product_id"),
    ("raw_reviews", "customer_id"): ("raw_customers", "customer_id"),
    ("raw_product_suppliers", "product_id"): ("raw_products", "product_id"),
    ("raw_product_suppliers", "supplier_id"): ("raw_suppliers", "supplier_id"),
    ("raw_inventory_transactions", "product_id"): ("raw_products", "product_id"),
    ("raw_inventory_snapshots", "product_id"): ("raw_products", "product_id"),
}

# Inclusive (min, max) bounds, by table and column.
ACCEPTED_RANGES = {
    ("raw_reviews", "rating"): (min(RATINGS), max(RATINGS)),
    ("raw_suppliers", "reliability_score"): (0, 1),
    ("stg_order_items", "discount_percentage"): (0, 100),
    ("stg_product_suppliers", "margin_percentage"): (0, 100),
}

# The date or timestamp column used to measure the freshness of each source that receives updates.
FRESHNESS_COLUMNS = {
    "raw_customers": "updated_at",
    "raw_products": "updated_at",
    "raw_orders": "created_at",
    "raw_order_items": "created_at",
    "raw_marketing_campaigns": "created_at",
    "raw_reviews": "review_date",
    "raw_inventory_transactions": "loaded_at",
    "raw_inventory_snapshots": "snapshot_date",
}


def inventory_checks(as_of: date) -> list[Check]:
    """Return the checks for the inventory and supplier models. The recency check depends on the run date."""
    return [
        *primary_key("stg_suppliers", "supplier_id"),
        *primary_key("stg_product_suppliers", "product_supplier_id"),
        single_primary("stg_product_suppliers", "product_id", "is_primary_supplier"),
        *primary_key("stg_inventory_transactions", "transaction_id"),
        accepted_values(
            "stg_inventory_transactions", "transaction_type", TRANSACTION_TYPES
        ),
        relationships("stg_inventory_transactions", "product_id", "stg_products"),
        *primary_key("stg_inventory_snapshots", "snapshot_id"),
        relationships("stg_inventory_snapshots", "product_id", "stg_products"),
        expression(
            "stg_inventory_snapshots",
            "quantity_available",
            f"quantity_available = {EXPECTED_AVAILABLE}",
        ),
        recency("stg_inventory_snapshots", "snapshot_date", MAX_COUNT_AGE_DAYS, as_of),
        *primary_key("dim_suppliers", "supplier_id"),
        *primary_key("fct_inventory_movements", "transaction_id"),
        *primary_key("dim_inventory_history", "inventory_sk"),
        *primary_key("rpt_inventory_health", "product_id"),
        *primary_key("rpt_supplier_performance", "supplier_id"),
        *primary_key("rpt_inventory_anomalies", "transaction_id"),
    ]


def all_checks(as_of: date) -> list[Check]:
    """Return the shop, product, category, review and inventory checks."""
    return [
        *SHOP_CHECKS,
        *PRODUCT_CHECKS,
        *CATEGORY_CHECKS,
        *REVIEW_CHECKS,
        *inventory_checks(as_of),
    ]
