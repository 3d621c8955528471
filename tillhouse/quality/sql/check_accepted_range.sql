SELECT
    table_name, column_name, row_id,
    value::DECIMAL(18, 2) AS offending_value,
    if(value < lowest, 'below', 'above') AS side
FROM (
    SELECT 'raw_reviews', 'rating', review_id, rating, 1, 5 FROM raw_reviews
    UNION ALL
    SELECT 'raw_suppliers', 'reliability_score', supplier_id, reliability_score, 0, 1 FROM raw_suppliers
    UNION ALL
    SELECT 'stg_order_items', 'discount_percentage', order_item_id, discount_percentage, 0, 100 FROM stg_order_items
    UNION ALL
    SELECT 'stg_product_suppliers', 'margin_percentage', product_supplier_id, margin_percentage, 0, 100
    FROM stg_product_suppliers
) AS checked(table_name, column_name, row_id, value, lowest, highest)
WHERE value NOT BETWEEN lowest AND highest
