-- A fault is written as the column's name and the reason, with a space between.
WITH faults(table_name, row_id, fault) AS (
    SELECT 'raw_customers', customer_id, CASE
        WHEN customer_id ISNULL THEN 'customer_id missing'
        WHEN email ISNULL THEN 'email missing'
        WHEN created_at ISNULL THEN 'created_at missing'
    END FROM raw_customers
    UNION ALL
    SELECT 'raw_orders', order_id, CASE
        WHEN order_id ISNULL THEN 'order_id missing'
        WHEN customer_id ISNULL THEN 'customer_id missing'
        WHEN order_date ISNULL THEN 'order_date missing'
        WHEN order_status ISNULL THEN 'order_status missing'
        WHEN NOT regexp_full_match(lower(order_status), ' *(pending|processing|shipped|delivered|cancelled|returned) *')
            THEN 'order_status invalid'
        WHEN total_amount < 0 THEN 'total_amount invalid'
        WHEN created_at ISNULL THEN 'created_at missing'
    END FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items', order_item_id, CASE
        WHEN order_item_id ISNULL THEN 'order_item_id missing'
        WHEN order_id ISNULL THEN 'order_id missing'
        WHEN product_id ISNULL THEN 'product_id missing'
        WHEN quantity ISNULL THEN 'quantity missing'
        WHEN quantity <= 0 THEN 'quantity invalid'
        WHEN unit_price < 0 THEN 'unit_price invalid'
        WHEN line_total < 0 THEN 'line_total invalid'
    END FROM raw_order_items
    UNION ALL
    SELECT 'raw_products', product_id, CASE
        WHEN product_id ISNULL THEN 'product_id missing'
        WHEN price ISNULL THEN 'price missing'
        WHEN price <= 0 THEN 'price invalid'
        WHEN cost ISNULL THEN 'cost missing'
        WHEN is_active ISNULL THEN 'is_active missing'
        WHEN NOT is_active THEN 'is_active invalid'
    END FROM raw_products
    UNION ALL
    SELECT 'raw_marketing_campaigns', campaign_id, CASE
        WHEN campaign_id ISNULL THEN 'campaign_id missing'
        WHEN campaign_name ISNULL THEN 'campaign_name missing'
        WHEN campaign_type ISNULL THEN 'campaign_type missing'
        WHEN NOT regexp_full_match(lower(campaign_type), ' *(email|social|search|display|affiliate|influencer|other) *')
            THEN 'campaign_type invalid'
        WHEN start_date ISNULL THEN 'start_date missing'
        WHEN end_date ISNULL THEN 'end_date missing'
        WHEN end_date < start_date THEN 'end_date invalid'
    END FROM raw_marketing_campaigns
)
SELECT table_name, row_id, split_part(fault, ' ', 1) AS failed_column, split_part(fault, ' ', 2) AS reason
FROM faults
WHERE fault NOTNULL
