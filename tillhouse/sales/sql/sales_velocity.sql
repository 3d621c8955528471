SELECT
    product_id,
    sum(quantity)::BIGINT AS total_sold,
    count(DISTINCT order_date) AS days_with_sales,
    sum(quantity) / 30 AS avg_daily_units
FROM fct_order_items
WHERE order_date >= DATE '2025-06-01'
GROUP BY ALL
