SELECT
    model_name,
    if(starts_with(model_name, 'stg_'), 'silver', 'gold') AS layer,
    if(starts_with(model_name, 'stg_'), 'view', 'table') AS materialization,
    row_count,
    ifnull(total, 0)::DECIMAL(18, 2) AS control_total
FROM (
    SELECT 'stg_customers', count(*), sum(customer_lifetime_value) FROM stg_customers
    UNION ALL SELECT 'stg_orders', count(*), sum(total_amount) FROM stg_orders
    UNION ALL SELECT 'stg_order_items', count(*), sum(line_total_after_discount) FROM stg_order_items
    UNION ALL SELECT 'stg_products', count(*), sum(price) FROM stg_products
    UNION ALL SELECT 'stg_marketing_campaigns', count(*), sum(spend) FROM stg_marketing_campaigns
    UNION ALL SELECT 'dim_customers', count(*), sum(lifetime_revenue) FROM dim_customers
    UNION ALL SELECT 'fct_orders', count(*), sum(net_revenue) FROM fct_orders
    UNION ALL SELECT 'fct_order_items', count(*), sum(estimated_profit) FROM fct_order_items
    UNION ALL SELECT 'rpt_customer_metrics', count(*), sum(total_revenue) FROM rpt_customer_metrics
    UNION ALL SELECT 'rpt_product_performance', count(*), sum(net_revenue) FROM rpt_product_performance
) AS measured(model_name, row_count, total)
