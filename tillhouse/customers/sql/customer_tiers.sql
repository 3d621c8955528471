SELECT
    customer_id,
    first_name || ' ' || last_name AS full_name,
    count(order_id) AS total_orders,
    sum(total_amount)::DECIMAL(18, 2) AS lifetime_revenue,
    if(lifetime_revenue > 1000, 'vip', if(lifetime_revenue > 500, 'high_value', 'standard')) AS customer_tier
FROM current_customers LEFT JOIN stg_orders USING (customer_id)
GROUP BY customer_id, first_name, last_name
