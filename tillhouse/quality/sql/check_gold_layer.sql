SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (VALUES
    ('dim_customers', 'customer_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM dim_customers GROUP BY customer_id HAVING count(customer_id) > 1))),
    ('dim_customers', 'customer_id', 'not_null',
        (SELECT count(*) FROM dim_customers WHERE customer_id ISNULL)),
    ('dim_customers', 'email', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM dim_customers GROUP BY email HAVING count(email) > 1))),
    ('dim_customers', 'email', 'not_null',
        (SELECT count(*) FROM dim_customers WHERE email ISNULL)),
    ('fct_orders', 'order_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM fct_orders GROUP BY order_id HAVING count(order_id) > 1))),
    ('fct_orders', 'order_id', 'not_null',
        (SELECT count(*) FROM fct_orders WHERE order_id ISNULL)),
    ('fct_order_items', 'order_item_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM fct_order_items GROUP BY order_item_id HAVING count(order_item_id) > 1))),
    ('fct_order_items', 'order_item_id', 'not_null',
        (SELECT count(*) FROM fct_order_items WHERE order_item_id ISNULL)),
    ('rpt_product_performance', 'product_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM rpt_product_performance
            GROUP BY product_id HAVING count(product_id) > 1))),
    ('rpt_product_performance', 'product_id', 'not_null',
        (SELECT count(*) FROM rpt_product_performance WHERE product_id ISNULL)),
    ('fct_orders', 'customer_id', 'not_null',
        (SELECT count(*) FROM fct_orders WHERE customer_id ISNULL)),
    ('fct_order_items', 'order_id', 'not_null',
        (SELECT count(*) FROM fct_order_items WHERE order_id ISNULL)),
    ('fct_order_items', 'product_id', 'not_null',
        (SELECT count(*) FROM fct_order_items WHERE product_id ISNULL)),
    ('fct_order_items', 'customer_id', 'not_null',
        (SELECT count(*) FROM fct_order_items WHERE customer_id ISNULL)),
    ('rpt_customer_metrics', 'customer_count', 'not_null',
        (SELECT count(*) FROM rpt_customer_metrics WHERE customer_count ISNULL)),
    ('fct_orders', 'customer_id', 'relationships',
        (SELECT count(customer_id) FROM fct_orders ANTI JOIN dim_customers USING (customer_id))),
    ('dim_customers', 'customer_segment', 'accepted_values',
        (SELECT count(DISTINCT customer_segment) FROM dim_customers
        WHERE customer_segment NOT IN ('never_purchased', 'one_time', 'occasional', 'regular', 'champion'))),
    ('dim_customers', 'value_tier', 'accepted_values',
        (SELECT count(DISTINCT value_tier) FROM dim_customers
        WHERE value_tier NOT IN ('no_value', 'low_value', 'medium_value', 'high_value', 'vip'))),
    ('dim_customers', 'activity_status', 'accepted_values',
        (SELECT count(DISTINCT activity_status) FROM dim_customers
        WHERE activity_status NOT IN ('never_ordered', 'active', 'at_risk', 'churned'))),
    ('rpt_product_performance', 'performance_tier', 'accepted_values',
        (SELECT count(DISTINCT performance_tier) FROM rpt_product_performance
        WHERE performance_tier NOT IN ('top_performer', 'strong_performer', 'moderate_performer', 'low_performer'))),
    ('rpt_product_performance', 'margin_tier', 'accepted_values',
        (SELECT count(DISTINCT margin_tier) FROM rpt_product_performance
        WHERE margin_tier NOT IN ('high_margin', 'medium_margin', 'low_margin')))
) AS outcomes(table_name, column_name, check_name, failures)
