SELECT
    snapshot.*,
    (quantity_available * 30 / total_sold)::DECIMAL(28, 9)::DECIMAL(18, 1) AS days_of_supply,
    (quantity_available < reorder_point) IS TRUE AS is_below_reorder_point,
    (quantity_available = 0) IS TRUE AS is_stockout,
    quantity_on_hand - lag(quantity_on_hand) OVER by_date AS wow_quantity_change,
    (100 * wow_quantity_change / nullif(lag(quantity_on_hand) OVER by_date, 0))::DECIMAL(28, 9)::DECIMAL(18, 2)
        AS wow_change_percentage,
    CASE
        WHEN is_stockout THEN 'critical'
        WHEN quantity_available ISNULL OR reorder_point ISNULL THEN NULL
        WHEN is_below_reorder_point THEN 'low'
        WHEN quantity_available > 3 * reorder_point THEN 'overstocked'
        ELSE 'healthy'
    END AS inventory_health
FROM raw_inventory_snapshots AS snapshot LEFT JOIN sales_velocity USING (product_id)
WHERE product_id NOTNULL AND snapshot_date NOTNULL
WINDOW by_date AS (PARTITION BY product_id ORDER BY snapshot_date, snapshot_id)
