SELECT
    product_id, product_name, snapshot_date, quantity_on_hand, quantity_available, reorder_point,
    inventory_health, is_below_reorder_point, supplier_id, supplier_tier, lead_time_days,
    ifnull(avg_daily_units, 0) AS avg_daily_units,
    days_of_supply,
    CASE
        WHEN quantity_available <= 0 THEN 100
        WHEN quantity_available > 0
            THEN greatest(0, 100 - 100 * days_of_supply / greatest(ifnull(lead_time_days, 14), 1))
    END AS stockout_risk_score,
    if(is_below_reorder_point, quantity_on_hand * cost, 0)::DECIMAL(18, 2) AS value_at_risk,
    if(is_below_reorder_point, greatest(0, reorder_quantity, minimum_order_quantity), 0)
        AS recommended_reorder_quantity
FROM (SELECT DISTINCT ON (product_id) * FROM stg_inventory_snapshots ORDER BY snapshot_date DESC, snapshot_id DESC)
JOIN current_products USING (product_id)
LEFT JOIN sales_velocity USING (product_id)
LEFT JOIN primary_links USING (product_id)
LEFT JOIN dim_suppliers USING (supplier_id)
