SELECT
    product.product_id, product.product_name, product.product_category, product.product_subcategory, product.brand,
    price_category, price AS current_price, cost AS current_cost, profit_margin_pct AS current_profit_margin_pct,
    count(DISTINCT order_id) AS orders_containing_product,
    count(DISTINCT customer_id) AS unique_customers,
    sum(quantity)::BIGINT AS total_units_sold,
    sum(line_total)::DECIMAL(18, 2) AS gross_revenue,
    sum(discount_applied)::DECIMAL(18, 2) AS total_discounts_given,
    sum(line_total_after_discount)::DECIMAL(18, 2) AS net_revenue,
    sum(estimated_cost)::DECIMAL(18, 2) AS total_estimated_cost,
    sum(estimated_profit)::DECIMAL(18, 2) AS total_estimated_profit,
    avg(unit_price)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_selling_price,
    avg(line_total_after_discount)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_line_value,
    avg(quantity)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_quantity_per_order,
    avg(estimated_profit_margin_pct)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_profit_margin_pct,
    count(DISTINCT order_item_id) FILTER (has_discount) AS discounted_line_items,
    avg(discount_percentage)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_discount_percentage,
    avg(if(has_discount, 100, 0))::DECIMAL(28, 9)::DECIMAL(18, 2) AS pct_sales_with_discount,
    CASE
        WHEN net_revenue >= 10000 THEN 'top_performer' WHEN net_revenue >= 5000 THEN 'strong_performer'
        WHEN net_revenue >= 1000 THEN 'moderate_performer' ELSE 'low_performer'
    END AS performance_tier,
    if(avg(estimated_profit_margin_pct) >= 40, 'high_margin',
        if(avg(estimated_profit_margin_pct) >= 20, 'medium_margin', 'low_margin')) AS margin_tier,
    bool_or(is_bulk_purchase) IS TRUE AS has_bulk_purchases
FROM stg_products AS product
LEFT JOIN fct_order_items AS line ON line.product_id = product.product_id AND line.is_completed
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
