SELECT
    category_name, department,
    date_trunc('month', order_date)::DATE AS month_start,
    count(DISTINCT order_id) AS total_orders,
    sum(quantity)::BIGINT AS total_units_sold,
    sum(line_total)::DECIMAL(18, 2) AS total_revenue
FROM (SELECT DISTINCT category_name, department, category_slug FROM dim_categories)
JOIN fct_order_items ON product_category = category_slug
GROUP BY ALL
