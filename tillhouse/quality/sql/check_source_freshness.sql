SELECT
    *,
    floor((epoch_us(TIMESTAMP '2025-07-01') - epoch_us(newest_at)) / 1000000)::BIGINT AS age_seconds,
    if(age_seconds ISNULL OR age_seconds > 7 * 86400, 'error', if(age_seconds > 86400, 'warn', 'pass')) AS status
FROM (
    SELECT 'raw_customers', 'updated_at', max(updated_at) FROM raw_customers
    UNION ALL SELECT 'raw_products', 'updated_at', max(updated_at) FROM raw_products
    UNION ALL SELECT 'raw_orders', 'created_at', max(created_at) FROM raw_orders
    UNION ALL SELECT 'raw_order_items', 'created_at', max(created_at) FROM raw_order_items
    UNION ALL SELECT 'raw_marketing_campaigns', 'created_at', max(created_at) FROM raw_marketing_campaigns
    UNION ALL SELECT 'raw_reviews', 'review_date', max(review_date) FROM raw_reviews
    UNION ALL SELECT 'raw_inventory_transactions', 'loaded_at', max(loaded_at) FROM raw_inventory_transactions
    UNION ALL SELECT 'raw_inventory_snapshots', 'snapshot_date', max(snapshot_date) FROM raw_inventory_snapshots
) AS newest(table_name, column_name, newest_at)
