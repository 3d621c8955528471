SELECT
    product_id,
    (quantity_on_hand * cost)::DECIMAL(18, 2) AS inventory_value,
    row_number() OVER by_value AS value_position,
    (100 * (sum(inventory_value) OVER by_value - inventory_value)) / (100 * sum(inventory_value) OVER ())
        AS share_before,
    if(share_before < 0.2, 'A', if(share_before < 0.5, 'B', 'C')) AS abc_class
FROM dim_inventory_history JOIN current_products USING (product_id)
WHERE is_current AND quantity_on_hand > 0 AND cost > 0
WINDOW by_value AS (ORDER BY quantity_on_hand * cost DESC, product_id)
