"""Declared schemas for all sources. The first column of a raw table is its id; all columns are nullable."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
MONEY = DecimalType(18, 2)
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "raw_customers": _schema(
        customer_id=BIGINT,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        phone=TEXT,
        date_of_birth=DATE,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
        customer_lifetime_value=MONEY,
        acquisition_channel=TEXT,
    ),
    "raw_orders": _schema(
        order_id=BIGINT,
        customer_id=BIGINT,
        order_date=DATE,
        order_status=TEXT,
        total_amount=MONEY,
        shipping_cost=MONEY,
        tax_amount=MONEY,
        discount_amount=MONEY,
        payment_method=TEXT,
        shipping_address=TEXT,
        created_at=TIMESTAMP,
    ),
    "raw_order_items": _schema(
        order_item_id=BIGINT,
        order_id=BIGINT,
        product_id=BIGINT,
        quantity=BIGINT,
        unit_price=MONEY,
        line_total=MONEY,
        discount_applied=MONEY,
        created_at=TIMESTAMP,
    ),
    "raw_products": _schema(
        product_id=BIGINT,
        product_name=TEXT,
        product_category=TEXT,
        product_subcategory=TEXT,
        brand=TEXT,
        price=MONEY,
        cost=MONEY,
        sku=TEXT,
        is_active=BOOLEAN,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
    "raw_marketing_campaigns": _schema(
        campaign_id=BIGINT,
        campaign_name=TEXT,
        campaign_type=TEXT,
        start_date=DATE,
        end_date=DATE,
        budget=MONEY,
        spend=MONEY,
        impressions=BIGINT,
        clicks=BIGINT,
        conversions=BIGINT,
        created_at=TIMESTAMP,
    ),
    "raw_categories": _schema(
        category_id=BIGINT,
        category_name=TEXT,
        department=TEXT,
        created_at=DATE,
        parent_category_id=BIGINT,
    ),
    "raw_reviews": _schema(
        review_id=BIGINT,
        product_id=BIGINT,
        customer_id=BIGINT,
        rating=INT,
        review_title=TEXT,
        review_text=TEXT,
        review_date=DATE,
    ),
    "raw_suppliers": _schema(
        supplier_id=BIGINT,
        supplier_name=TEXT,
        contact_email=TEXT,
        country=TEXT,
        lead_time_days=INT,
        reliability_score=DecimalType(3, 2),
        payment_terms_days=INT,
        is_preferred=BOOLEAN,
        contract_start_date=DATE,
        contract_end_date=DATE,
    ),
    "raw_product_suppliers": _schema(
        product_supplier_id=BIGINT,
        product_id=BIGINT,
        supplier_id=BIGINT,
        unit_cost=MONEY,
        minimum_order_quantity=BIGINT,
        is_primary_supplier=BOOLEAN,
        effective_date=DATE,
    ),
    "raw_inventory_transactions": _schema(
        transaction_id=BIGINT,
        product_id=BIGINT,
        transaction_type=TEXT,
        quantity=BIGINT,
        unit_cost=MONEY,
        transaction_date=DATE,
        reference_id=TEXT,
        notes=TEXT,
        loaded_at=TIMESTAMP,
    ),
    "raw_inventory_snapshots": _schema(
        snapshot_id=BIGINT,
        product_id=BIGINT,
        snapshot_date=DATE,
        quantity_on_hand=BIGINT,
        quantity_reserved=BIGINT,
        quantity_available=BIGINT,
        reorder_point=BIGINT,
        reorder_quantity=BIGINT,
    ),
    "raw_campaign_touches": _schema(
        touch_id=BIGINT,
        campaign_id=BIGINT,
        customer_id=BIGINT,
        touch_type=TEXT,
        touched_at=TIMESTAMP,
    ),
    "customer_export_lines": _schema(
        file_name=TEXT,
        line_no=BIGINT,
        line_text=TEXT,
        landed_at=TIMESTAMP,
    ),
}

SHOP_SOURCES = (
    "raw_customers",
    "raw_orders",
    "raw_order_items",
    "raw_products",
    "raw_marketing_campaigns",
)
