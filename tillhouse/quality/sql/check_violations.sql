SELECT * FROM (
    SELECT 'raw_customers', 'customer_id', 'unique', customer_id::TEXT, count(*)
        FROM raw_customers GROUP BY customer_id HAVING count(customer_id) > 1
    UNION ALL SELECT 'raw_customers', 'customer_id', 'not_null', customer_id::TEXT, count(*)
        FROM raw_customers WHERE customer_id ISNULL GROUP BY customer_id
    UNION ALL SELECT 'raw_customers', 'email', 'unique', email::TEXT, count(*)
        FROM raw_customers GROUP BY email HAVING count(email) > 1
    UNION ALL SELECT 'raw_customers', 'email', 'not_null', email::TEXT, count(*)
        FROM raw_customers WHERE email ISNULL GROUP BY email
    UNION ALL SELECT 'raw_orders', 'order_id', 'unique', order_id::TEXT, count(*)
        FROM raw_orders GROUP BY order_id HAVING count(order_id) > 1
    UNION ALL SELECT 'raw_orders', 'order_id', 'not_null', order_id::TEXT, count(*)
        FROM raw_orders WHERE order_id ISNULL GROUP BY order_id
    UNION ALL SELECT 'raw_orders', 'customer_id', 'not_null', customer_id::TEXT, count(*)
        FROM raw_orders WHERE customer_id ISNULL GROUP BY customer_id
    UNION ALL SELECT 'raw_order_items', 'order_item_id', 'unique', order_item_id::TEXT, count(*)
        FROM raw_order_items GROUP BY order_item_id HAVING count(order_item_id) > 1
    UNION ALL SELECT 'raw_order_items', 'order_item_id', 'not_null', order_item_id::TEXT, count(*)
        FROM raw_order_items WHERE order_item_id ISNULL GROUP BY order_item_id
    UNION ALL SELECT 'raw_products', 'product_id', 'unique', product_id::TEXT, count(*)
        FROM raw_products GROUP BY product_id HAVING count(product_id) > 1
    UNION ALL SELECT 'raw_products', 'product_id', 'not_null', product_id::TEXT, count(*)
        FROM raw_products WHERE product_id ISNULL GROUP BY product_id
    UNION ALL SELECT 'raw_marketing_campaigns', 'campaign_id', 'unique', campaign_id::TEXT, count(*)
        FROM raw_marketing_campaigns GROUP BY campaign_id HAVING count(campaign_id) > 1
    UNION ALL SELECT 'raw_marketing_campaigns', 'campaign_id', 'not_null', campaign_id::TEXT, count(*)
        FROM raw_marketing_campaigns WHERE campaign_id ISNULL GROUP BY campaign_id
    UNION ALL SELECT 'stg_customers', 'customer_id', 'unique', customer_id::TEXT, count(*)
        FROM stg_customers GROUP BY customer_id HAVING count(customer_id) > 1
    UNION ALL SELECT 'stg_customers', 'customer_id', 'not_null', customer_id::TEXT, count(*)
        FROM stg_customers WHERE customer_id ISNULL GROUP BY customer_id
    UNION ALL SELECT 'stg_customers', 'email', 'unique', email::TEXT, count(*)
        FROM stg_customers GROUP BY email HAVING count(email) > 1
    UNION ALL SELECT 'stg_customers', 'email', 'not_null', email::TEXT, count(*)
        FROM stg_customers WHERE email ISNULL GROUP BY email
    UNION ALL SELECT 'stg_orders', 'order_id', 'unique', order_id::TEXT, count(*)
        FROM stg_orders GROUP BY order_id HAVING count(order_id) > 1
    UNION ALL SELECT 'stg_orders', 'order_id', 'not_null', order_id::TEXT, count(*)
        FROM stg_orders WHERE order_id ISNULL GROUP BY order_id
    UNION ALL SELECT 'stg_order_items', 'order_item_id', 'unique', order_item_id::TEXT, count(*)
        FROM stg_order_items GROUP BY order_item_id HAVING count(order_item_id) > 1
    UNION ALL SELECT 'stg_order_items', 'order_item_id', 'not_null', order_item_id::TEXT, count(*)
        FROM stg_order_items WHERE order_item_id ISNULL GROUP BY order_item_id
    UNION ALL SELECT 'stg_products', 'product_id', 'unique', product_id::TEXT, count(*)
        FROM stg_products GROUP BY product_id HAVING count(product_id) > 1
    UNION ALL SELECT 'stg_products', 'product_id', 'not_null', product_id::TEXT, count(*)
        FROM stg_products WHERE product_id ISNULL GROUP BY product_id
    UNION ALL SELECT 'stg_marketing_campaigns', 'campaign_id', 'unique', campaign_id::TEXT, count(*)
        FROM stg_marketing_campaigns GROUP BY campaign_id HAVING count(campaign_id) > 1
    UNION ALL SELECT 'stg_marketing_campaigns', 'campaign_id', 'not_null', campaign_id::TEXT, count(*)
        FROM stg_marketing_campaigns WHERE campaign_id ISNULL GROUP BY campaign_id
    UNION ALL SELECT 'stg_products', 'price', 'not_null', price::TEXT, count(*)
        FROM stg_products WHERE price ISNULL GROUP BY price
    UNION ALL SELECT 'stg_products', 'cost', 'not_null', cost::TEXT, count(*)
        FROM stg_products WHERE cost ISNULL GROUP BY cost
    UNION ALL SELECT 'stg_orders', 'customer_id', 'not_null', customer_id::TEXT, count(*)
        FROM stg_orders WHERE customer_id ISNULL GROUP BY customer_id
    UNION ALL SELECT 'stg_orders', 'customer_id', 'relationships', customer_id::TEXT, count(*)
        FROM stg_orders ANTI JOIN stg_customers USING (customer_id) WHERE customer_id NOTNULL GROUP BY customer_id
    UNION ALL SELECT 'stg_order_items', 'order_id', 'not_null', order_id::TEXT, count(*)
        FROM stg_order_items WHERE order_id ISNULL GROUP BY order_id
    UNION ALL SELECT 'stg_order_items', 'order_id', 'relationships', order_id::TEXT, count(*)
        FROM stg_order_items ANTI JOIN stg_orders USING (order_id) WHERE order_id NOTNULL GROUP BY order_id
    UNION ALL SELECT 'stg_order_items', 'product_id', 'not_null', product_id::TEXT, count(*)
        FROM stg_order_items WHERE product_id ISNULL GROUP BY product_id
    UNION ALL SELECT 'stg_order_items', 'product_id', 'relationships', product_id::TEXT, count(*)
        FROM stg_order_items ANTI JOIN stg_products USING (product_id) WHERE product_id NOTNULL GROUP BY product_id
) AS offenders(table_name, column_name, check_name, offending_value, row_count)
