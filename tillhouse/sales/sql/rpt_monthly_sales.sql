SELECT
    order_year_month,
    count(DISTINCT order_id) AS order_count,
    sum(total_amount)::DECIMAL(18, 2) AS total_revenue,
    avg(total_amount)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_order_value
FROM stg_orders
GROUP BY ALL
