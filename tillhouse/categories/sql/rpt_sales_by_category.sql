SELECT
    category_name, department,
    count(DISTINCT order_id) AS total_orders,
    sum(quantity)::BIGINT AS total_units_sold,
    sum(line_total)::DECIMAL(18, 2) AS total_revenue,
    rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS category_rank
FROM (SELECT DISTINCT category_name, department, category_slug FROM dim_categories)
LEFT JOIN (SELECT * FROM stg_order_items JOIN current_products USING (product_id)) ON product_category = category_slug
GROUP BY category_name, department
