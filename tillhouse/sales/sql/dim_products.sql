SELECT
    product_id, product.product_name, product.product_category, product.product_subcategory, product.brand,
    sku, price, cost, price_category,
    ifnull(sum(quantity), 0)::BIGINT AS total_units_sold,
    ifnull(sum(line_total_after_discount), 0)::DECIMAL(18, 2) AS total_sales,
    avg(discount_percentage)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_discount_percentage
FROM current_products AS product LEFT JOIN fct_order_items USING (product_id)
GROUP BY ALL
