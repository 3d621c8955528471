SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (VALUES
    ('raw_customers', 'customer_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM raw_customers GROUP BY customer_id HAVING count(customer_id) > 1))),
    ('raw_customers', 'customer_id', 'not_null',
        (SELECT count(*) FROM raw_customers WHERE customer_id ISNULL)),
    ('raw_customers', 'email', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM raw_customers GROUP BY email HAVING count(email) > 1))),
    ('raw_customers', 'email', 'not_null',
        (SELECT count(*) FROM raw_customers WHERE email ISNULL)),
    ('raw_orders', 'order_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM raw_orders GROUP BY order_id HAVING count(order_id) > 1))),
    ('raw_orders', 'order_id', 'not_null',
        (SELECT count(*) FROM raw_orders WHERE order_id ISNULL)),
    ('raw_orders', 'customer_id', 'not_null',
        (SELECT count(*) FROM raw_orders WHERE customer_id ISNULL)),
    ('raw_order_items', 'order_item_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM raw_order_items GROUP BY order_item_id HAVING count(order_item_id) > 1))),
    ('raw_order_items', 'order_item_id', 'not_null',
        (SELECT count(*) FROM raw_order_items WHERE order_item_id ISNULL)),
    ('raw_products', 'product_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM raw_products GROUP BY product_id HAVING count(product_id) > 1))),
    ('raw_products', 'product_id', 'not_null',
        (SELECT count(*) FROM raw_products WHERE product_id ISNULL)),
    ('raw_marketing_campaigns', 'campaign_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM raw_marketing_campaigns
            GROUP BY campaign_id HAVING count(campaign_id) > 1))),
    ('raw_marketing_campaigns', 'campaign_id', 'not_null',
        (SELECT count(*) FROM raw_marketing_campaigns WHERE campaign_id ISNULL))
) AS outcomes(table_name, column_name, check_name, failures)
