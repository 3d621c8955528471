SELECT
    order_item_id, order_id, product_id, customer_id,
    product_name, product_category, product_subcategory, brand,
    first_name AS customer_first_name, last_name AS customer_last_name,
    acquisition_channel AS customer_acquisition_channel,
    order_date, order_status, order_year, order_month, order_quarter,
    quantity, unit_price, line_total, discount_applied, line_total_after_discount, discount_percentage,
    (quantity * cost)::DECIMAL(18, 2) AS estimated_cost,
    (line_total_after_discount - estimated_cost)::DECIMAL(18, 2) AS estimated_profit,
    if(line_total_after_discount > 0, 100 * estimated_profit / line_total_after_discount, 0)
        ::DECIMAL(28, 9)::DECIMAL(18, 2) AS estimated_profit_margin_pct,
    (unit_price - price)::DECIMAL(18, 2) AS price_difference_from_current,
    CASE sign(unit_price - price)
        WHEN 1 THEN 'higher_than_current' WHEN -1 THEN 'lower_than_current' ELSE 'same_as_current'
    END AS price_vs_current,
    is_completed, is_cancelled, line.has_discount,
    quantity >= 3 AS is_bulk_purchase,
    (line_total_after_discount >= 100) IS TRUE AS is_high_value_line,
    line.created_at AS line_item_created_at
FROM stg_order_items AS line
JOIN stg_orders USING (order_id)
JOIN stg_products USING (product_id)
LEFT JOIN stg_customers USING (customer_id)
