SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (VALUES
    ('stg_customers', 'customer_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM stg_customers GROUP BY customer_id HAVING count(customer_id) > 1))),
    ('stg_customers', 'customer_id', 'not_null',
        (SELECT count(*) FROM stg_customers WHERE customer_id ISNULL)),
    ('stg_customers', 'email', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM stg_customers GROUP BY email HAVING count(email) > 1))),
    ('stg_customers', 'email', 'not_null',
        (SELECT count(*) FROM stg_customers WHERE email ISNULL)),
    ('stg_orders', 'order_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM stg_orders GROUP BY order_id HAVING count(order_id) > 1))),
    ('stg_orders', 'order_id', 'not_null',
        (SELECT count(*) FROM stg_orders WHERE order_id ISNULL)),
    ('stg_order_items', 'order_item_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM stg_order_items GROUP BY order_item_id HAVING count(order_item_id) > 1))),
    ('stg_order_items', 'order_item_id', 'not_null',
        (SELECT count(*) FROM stg_order_items WHERE order_item_id ISNULL)),
    ('stg_products', 'product_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM stg_products GROUP BY product_id HAVING count(product_id) > 1))),
    ('stg_products', 'product_id', 'not_null',
        (SELECT count(*) FROM stg_products WHERE product_id ISNULL)),
    ('stg_marketing_campaigns', 'campaign_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM stg_marketing_campaigns
            GROUP BY campaign_id HAVING count(campaign_id) > 1))),
    ('stg_marketing_campaigns', 'campaign_id', 'not_null',
        (SELECT count(*) FROM stg_marketing_campaigns WHERE campaign_id ISNULL)),
    ('stg_products', 'price', 'not_null',
        (SELECT count(*) FROM stg_products WHERE price ISNULL)),
    ('stg_products', 'cost', 'not_null',
        (SELECT count(*) FROM stg_products WHERE cost ISNULL)),
    ('stg_orders', 'customer_id', 'not_null',
        (SELECT count(*) FROM stg_orders WHERE customer_id ISNULL)),
    ('stg_orders', 'customer_id', 'relationships',
        (SELECT count(customer_id) FROM stg_orders ANTI JOIN stg_customers USING (customer_id))),
    ('stg_order_items', 'order_id', 'not_null',
        (SELECT count(*) FROM stg_order_items WHERE order_id ISNULL)),
    ('stg_order_items', 'order_id', 'relationships',
        (SELECT count(order_id) FROM stg_order_items ANTI JOIN stg_orders USING (order_id))),
    ('stg_order_items', 'product_id', 'not_null',
        (SELECT count(*) FROM stg_order_items WHERE product_id ISNULL)),
    ('stg_order_items', 'product_id', 'relationships',
        (SELECT count(product_id) FROM stg_order_items ANTI JOIN stg_products USING (product_id))),
    ('stg_orders', 'order_status', 'accepted_values',
        (SELECT count(DISTINCT order_status) FROM stg_orders
        WHERE order_status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'returned'))),
    ('stg_marketing_campaigns', 'campaign_type', 'accepted_values',
        (SELECT count(DISTINCT campaign_type) FROM stg_marketing_campaigns
        WHERE campaign_type NOT IN ('email', 'social', 'search', 'display', 'affiliate', 'influencer', 'other')))
) AS outcomes(table_name, column_name, check_name, failures)
