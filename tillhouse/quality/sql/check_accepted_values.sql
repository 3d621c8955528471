SELECT 'raw_orders' AS table_name, 'order_status' AS column_name, order_status AS offending_value, count(*) AS row_count
FROM raw_orders
WHERE order_status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'returned')
GROUP BY ALL
UNION ALL
SELECT 'raw_marketing_campaigns', 'campaign_type', campaign_type, count(*)
FROM raw_marketing_campaigns
WHERE campaign_type NOT IN ('email', 'social', 'search', 'display', 'affiliate', 'influencer', 'other')
GROUP BY ALL
UNION ALL
SELECT 'raw_inventory_transactions', 'transaction_type', transaction_type, count(*)
FROM raw_inventory_transactions
WHERE transaction_type NOT IN ('restock', 'sale', 'adjustment', 'return', 'damaged')
GROUP BY ALL
UNION ALL
SELECT 'raw_reviews', 'rating', rating::TEXT, count(*) FROM raw_reviews WHERE rating NOT BETWEEN 1 AND 5 GROUP BY ALL
